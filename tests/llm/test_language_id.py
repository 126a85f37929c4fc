"""Language labels on texts made up for these tests: invented words with letters typical of each language."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tabforge.llm import language_id

PARTS = {"aa": ["ko", "mi", "ta", "su", "ré"], "bb": ["sch", "ung", "ein", "pf", "ö"], "cc": ["whe", "ly", "th", "ing", "mi"]}


def made_up(lang: str, seed: int, words: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(PARTS[lang], k=pick.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, made_up(lang, i, 60), lang) for i, lang in enumerate(list(PARTS) * 60)]
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, made_up("aa", 5000, 9), None), (None, "x", "cc")]
    return language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_marginals_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(2)
    likely, steps = draw.random((6, 2)), draw.random((2, 2))
    want, total = np.zeros((6, 2)), 0.0
    for labels in itertools.product(range(2), repeat=6):
        p = steps[:, labels[0]].sum() * likely[0, labels[0]]
        for i in range(1, 6):
            p *= steps[labels[i - 1], labels[i]] * likely[i, labels[i]]
        total += p
        want[range(6), labels] += p
    got = language_id.chain_marginals(likely, steps, np.array([0, 0, 6, 6]))
    assert np.allclose(got, want / total)


def test_blocks_do_not_change_the_marginals(monkeypatch):
    draw = np.random.default_rng(4)
    likely, steps, first = draw.random((150, 3)), draw.random((3, 3)), np.array([0, 70, 71, 150])
    many = language_id.chain_marginals(likely, steps, first)
    monkeypatch.setattr(language_id, "BLOCK", 200)
    assert np.allclose(many, language_id.chain_marginals(likely, steps, first))


def test_new_texts_and_odd_rows(spark, model):
    rows = [(i, made_up(lang, 900 + i, 30), lang) for i, lang in enumerate(list(PARTS) * 20)]
    rows += [(100, None, "und"), (101, "", "und"), (102, "12 — !? 3", "und"), (103, made_up("bb", 1, 30_000), "bb"), (103, made_up("bb", 1, 30_000), "bb")]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, want string, score double")
    got = language_id.identify_languages(df, model).collect()
    assert len(got) == len(rows)
    assert np.mean([r.lang_pred == r.want for r in got]) > 0.97
    assert all(0 <= r.score <= 1 and (r.lang_pred == "und") == (r.want == "und") for r in got)
    assert language_id.identify_languages(df.limit(0), model).count() == 0


def test_text_that_switches_language(spark, model):
    text = " ".join([made_up("aa", 7001, 20), made_up("bb", 7002, 30), made_up("aa", 7003, 20)])
    row = language_id.identify_languages(spark.createDataFrame([(text,)], "text string"), model, runs=True).first()
    labels = [r["lang"] for r in row.runs for _ in range(r["words"])]
    assert len(labels) == 70 and len(row.runs) <= 7
    assert np.mean(np.array(labels) == ["aa"] * 20 + ["bb"] * 30 + ["aa"] * 20) > 0.9


def test_without_labels_nothing_is_known(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    got = language_id.identify_languages(df, language_id.fit_languages(df), keep=["doc_id"], runs=True).first()
    assert (got.lang_pred, got.score) == ("und", 0.0)
