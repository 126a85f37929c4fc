"""The language model prefers text like that it learned from, and its probabilities add up to one."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tabforge.llm import language_model as L

SUBJECTS, VERBS, OBJECTS = (["miller", "sailor", "baker", "farmer"], ["sees", "buys", "paints"], ["boats", "bread", "horses", "clocks"])


def sentences(rng: random.Random, n: int) -> list[str]:
    return [w for _ in range(n) for w in ("the", rng.choice(SUBJECTS), rng.choice(VERBS), "many", rng.choice(OBJECTS), "today")]


def test_text_scores_above_shuffled_words_above_random_letters(spark):
    rng = random.Random(4)
    rows = [(k, " ".join([*sentences(rng, 12), "x".join(rng.choices(["ra", "to", "mi"], k=3))]), True) for k in range(400)]
    real = sentences(rng, 12)
    mixed = rng.sample(real, len(real))
    # Made-up noise in place of words.
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=len(w))) for w in real]
    rows += [(1000 + k, " ".join(words), False) for k, words in enumerate((real, mixed, noise))]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    score = {r.doc_id: r.score for r in L.score_texts(df, F.col("learn"), keep=["doc_id"]).where("doc_id >= 1000").collect()}
    assert score[1000] > score[1001] + 10 > score[1002] + 20


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    letters = 10 ** L.step_shares(rng.integers(0, 9, 1 << 16) * np.tile(~L.SPACES, 256)).reshape(256, 256)
    assert np.allclose(letters.sum(axis=1), 1)
    counts, classes, top = np.array([5, 3, 9, 2, 0]), np.array([0, 0, 1, 1, L.RARE]), np.array([2, 0])
    features = classes.copy()
    features[top] = L.CLASSES + 1 + np.arange(2)
    mass = np.bincount(classes, counts, minlength=L.CLASSES)
    known = L.Vocabulary(np.arange(4, dtype=np.uint64), counts, classes, features, top, mass, 19, 4, 1)
    model = L.Model(np.zeros(0), rng.normal(size=(L.CLASSES + 1, 2)), np.zeros(0))
    n, ties, totals = model.within(known)
    for before in (0, 1, L.CLASSES):
        share = 10 ** (n + ties[before, np.maximum(features - L.CLASSES, 0)] - totals[before, classes])[:4]
        assert np.isclose(share[:2].sum(), 1) and np.isclose(share[2:].sum(), 1)


def test_letters_of_words_stand_between_blanks():
    data = np.frombuffer(b"Ab c", np.uint8)
    word, step = L.letter_steps(data, np.array([[0, 0, 3], [2, 0, 4]]))
    assert word.tolist() == [0, 0, 0, 1, 2, 2]
    assert [divmod(s, 256) for s in step.tolist()] == [(32, 97), (97, 98), (98, 32), (32, 32), (32, 99), (99, 32)]
