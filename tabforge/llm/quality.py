"""Text quality by logistic regression on hashed word n-grams.

Features are single words and pairs of neighbouring words, each as written and as a
shape (runs of capitals, small letters and digits become one sign, other signs stay),
hashed into a fixed number of places and scaled to unit length. Follow-the-regularised-
leader updates learn sparse weights from a bounded sample of labelled texts. A score is
a sparse dot product, so scoring is one pass over the rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.sampling import bounded_sample
from tabforge.llm.words import KEEP_CASE, LOWER_ASCII, WHITE_SPACE, Texts, Words, byte_table, chunks, find_words, hash_spans, map_texts, mix
from tabforge.sources.tables import load

SPACES = byte_table(WHITE_SPACE)
SHAPE = KEEP_CASE.copy()
SHAPE[48:58], SHAPE[65:91], SHAPE[97:123], SHAPE[128:] = 57, 65, 97, 97

PLACES_LOG2 = 18
#: Most labelled texts that a model is fitted on.
LABELLED_ROWS = 4096
GOOD = 0.3

SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
FEATURES = T.StructType([T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("amounts", T.ArrayType(T.FloatType()))])


def shapes(texts: Texts, words: Words) -> np.ndarray:
    """Hashes of the words' shapes."""
    kinds = SHAPE[texts.data]
    first = np.zeros(len(kinds), bool)
    first[words.starts] = True
    kept = ~SPACES[texts.data]
    kept[1:] &= first[1:] | (kinds[1:] != kinds[:-1])
    place = np.concatenate([[0], np.cumsum(kept)])
    return hash_spans(kinds[kept], place[words.starts], place[words.ends])


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, amount) of every text's features, in order of text."""
    words = find_words(texts, SPACES, LOWER_ASCII)
    shape, text = shapes(texts, words), words.text
    follows = text[1:] == text[:-1]
    same = np.r_[False, follows & (words.hashes[1:] == words.hashes[:-1])][: len(text)]
    shape[same] = np.uint64(1)  # a word written again at once has a shape of its own
    owner, found = [text, text], [words.hashes, mix(shape)]
    for k, x in enumerate((words.hashes, shape)):
        owner.append(text[1:][follows])
        found.append(mix(mix(x[:-1] + np.uint64(k + 3)) + x[1:])[follows])
    place = np.concatenate(found) >> np.uint64(64 - PLACES_LOG2)
    key, n = np.unique(np.concatenate(owner).astype(np.uint64) << np.uint64(PLACES_LOG2) | place, return_counts=True)
    owner, place = (key >> np.uint64(PLACES_LOG2)).astype(np.int64), (key & np.uint64((1 << PLACES_LOG2) - 1)).astype(np.int64)
    length = np.sqrt(np.bincount(owner, n.astype(float) ** 2, minlength=len(texts)))
    return owner, place, n / length[owner]


@dataclass
class QualityModel:
    """Weights by feature place, and the constant."""

    weights: np.ndarray
    constant: float

    def scores(self, column: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for texts in chunks(column):
            owner, place, amount = features(texts)
            parts.append(np.bincount(owner, self.weights[place] * amount, minlength=len(texts)) + self.constant)
        return 1 / (1 + np.exp(-np.concatenate(parts).clip(-30, 30)))


def train(
    rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 8, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> QualityModel:
    """Follow-the-regularised-leader updates over (places, amounts, label) rows, in a fixed random order.

    Without rows, or with one label only, the score is that label's smoothed share everywhere.
    """
    labels = np.array([y for *_, y in rows])
    share = (labels.sum() + 1) / (len(labels) + 2)
    constant = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(1 << PLACES_LOG2), constant)
    leader, squares = np.zeros((1 << PLACES_LOG2) + 1), np.zeros((1 << PLACES_LOG2) + 1)

    def weigh(at):
        z = leader[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            place, amount, label = rows[i]
            at, x = np.r_[place, 1 << PLACES_LOG2], np.r_[amount, 1.0]
            weight = weigh(at)
            slope = (1 / (1 + np.exp(-np.clip(weight @ x + constant, -30, 30))) - label) * x
            grown = np.sqrt(squares[at] + slope**2)
            leader[at] += slope - (grown - np.sqrt(squares[at])) / rate * weight
            squares[at] += slope**2
    weights = weigh(np.arange((1 << PLACES_LOG2) + 1))
    return QualityModel(weights[:-1], constant + float(weights[-1]))


def fit_quality(df: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int = LABELLED_ROWS) -> QualityModel:
    """A model of the 0/1 column ``label``, from at most ``rows`` of the labelled texts.

    ``labels`` gives the label by key; of several, the largest counts. The tasks turn
    texts into features; only those come to the driver, which makes the updates.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    sample = df.select(key, text).join(F.broadcast(bounded_sample(known, key, rows)), key).limit(rows)

    def sparse(column: pa.Array) -> dict:
        places: list[np.ndarray] = []
        amounts: list[np.ndarray] = []
        for texts in chunks(column):
            owner, place, amount = features(texts)
            cut = np.searchsorted(owner, np.arange(1, len(texts)))
            places += np.split(place.astype(np.int32), cut)
            amounts += np.split(amount.astype(np.float32), cut)
        return {"places": pa.array(places, pa.list_(pa.int32())), "amounts": pa.array(amounts, pa.list_(pa.float32()))}

    made = map_texts(sample, text, [key, "label"], FEATURES, sparse).toArrow().sort_by([(key, "ascending")])
    columns = (made.column(c).combine_chunks() for c in ("places", "amounts", "label"))
    return train([(np.asarray(p.values), np.asarray(a.values), y.as_py()) for p, a, y in zip(*columns)])


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None, good: float = GOOD) -> DataFrame:
    """The columns ``keep`` (all but the text by default) with score and prediction.

    A null or empty text has no features and scores what the model's constant says.
    Columns named as a result give way to it.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in SCORE.names and (c != text or keep is not None)]

    def work(column: pa.Array) -> dict:
        score = sent.value.scores(column)
        return {"score": score, "predicted": (score >= good).astype(np.int32)}

    return map_texts(df, text, keep, SCORE, work)


def fold(key: str, folds: int):
    """The row's fold by CRC-32 of its key as text; a null key is that of an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fifth."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(fold("doc_id", 5) != 0), "doc_id", "text", "quality")
    return score_quality(documents, model, keep=["doc_id"]).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
