"""A maximum-entropy language model of words, trained and scored by Spark tasks.

A word's probability is that of its class after the words before, times its share of
the class. The class softmax has hashed features: the word before, the word before that
(a skip feature), and the pair of both. Rare words stand in features as their class.
Within a class a second softmax has the word itself as a feature, whose best weight is
known (its count), and for the most frequent words the pair of the word and the class
before it. Classes hold frequent words that are typical of similar texts; one more class
holds the rare words and all words that training never saw. An unseen word takes its part
of their common share by its spelling: letter by letter, as in training's rare words.

Each task makes gradient updates over its own rows. The tasks' weights are averaged a
few at a time, so neither the driver nor a task ever holds many of them. Counts cover
all training texts. Frequent words, bounded in number, are sent to the tasks; counts of
rare ones reach the texts by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.near_copies import COUNT_PLACES_LOG2, word_counts
from tabforge.llm.quality import fold
from tabforge.llm.tables import stored
from tabforge.llm.words import LOWER_ASCII, WHITE_SPACE, Texts, byte_table, chunks, find_words, map_texts, mix
from tabforge.sources.tables import load

SPACES = byte_table(WHITE_SPACE)
END = np.uint64(0x9E3779B97F4A7C15)

CLASSES = 32
RARE = CLASSES - 1
#: Most words whose counts are sent to the tasks.
FREQUENT_WORDS = 1 << 19
#: Most words that stand for themselves in features.
FEATURE_WORDS = 4096
FEATURE_PLACES_LOG2 = 13
FAMILIES = 3
MINI_BATCH = 4096
RATE = 0.3
#: Weights that one task averages.
AVERAGED = 16
ADDED = 0.1
#: Stands before and after a word's letters; no word holds it.
BLANK = 32

SCORES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")]
    + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]
    + [T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("spelling", T.ArrayType(T.FloatType()))]
)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, token, span of bytes) with an end, which has no bytes, after each text's words."""
    words, ends = find_words(texts, SPACES, LOWER_ASCII), np.arange(len(texts))
    after = words.first[1:]
    return np.insert(words.text, after, ends), np.insert(words.hashes, after, END), np.insert(np.stack([words.starts, words.ends]), after, 0, axis=1)


def letter_steps(data: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, step) for each byte of the words and the blank after it; a step is 256 times the byte before, plus the byte."""
    lengths = spans[1] - spans[0] + 1
    first = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(word)) + np.repeat(spans[0] - first, lengths)
    letters = np.append(LOWER_ASCII[data], BLANK).astype(np.int64)
    before, after = letters[at - 1], letters[at]
    before[first], after[first + lengths - 1] = BLANK, BLANK
    return word, 256 * before + after


def step_shares(counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each step from its byte before, with one added to each possible step."""
    possible = ~SPACES
    possible[BLANK] = True
    counts = counts.reshape(256, 256) + possible
    with np.errstate(divide="ignore"):
        return np.log10(counts / counts.sum(axis=1, keepdims=True)).ravel()


@dataclass
class Vocabulary:
    """Frequent words in order of hash, with count, class and place in features; totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    features: np.ndarray
    top: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_words: int
    n_once: int

    def find(self, token: np.ndarray) -> np.ndarray:
        """Place of each token among the frequent words, or their number."""
        if not len(self.words):
            return np.zeros(len(token), np.int64)
        at = np.searchsorted(self.words, token)
        return np.where(self.words[np.minimum(at, len(self.words) - 1)] == token, at, len(self.words))


def _themes(owner: np.ndarray, token: np.ndarray, n: int, theme: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Each text's theme: the very frequent word that it has most in excess of the corpus."""
    which = theme[(token >> np.uint64(64 - COUNT_PLACES_LOG2)).astype(np.int64)]
    has = which >= 0
    found = np.bincount(owner[has] * RARE + which[has], minlength=n * RARE).reshape(n, RARE)
    return np.argmax(found / share, axis=1)


def count_words(df: DataFrame, text: str) -> DataFrame:
    """(word, n, theme) of every word by hash: its count, and the theme of the texts that it is most common in."""
    often = word_counts(df, text)
    top = np.argsort(-often, kind="stable")[:RARE]
    theme = np.full(len(often), -1, np.int8)
    theme[top] = np.arange(len(top))
    share = np.maximum(often[top], 1).astype(float)
    sent = df.sparkSession.sparkContext.broadcast((theme, share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, themes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for texts in chunks(batch.column(0)):
                owner, token, _ = tokens(texts)
                words.append(token)
                themes.append(_themes(owner, token, len(texts), *sent.value)[owner])
            token, kind = np.concatenate(words), np.concatenate(themes)
            order = np.lexsort((kind, token))
            token, kind = token[order], kind[order]
            first = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (kind[1:] != kind[:-1])][: len(token)])
            n = np.diff(np.r_[first, len(token)])
            yield pa.RecordBatch.from_arrays([pa.array(token[first].view(np.int64)), pa.array(kind[first].astype(np.int8)), pa.array(n)], names=["word", "theme", "n"])

    found = df.select(F.col(text).cast("string")).mapInArrow(count, "word long, theme byte, n long")
    by_theme = found.repartition("word").groupBy("word", "theme").agg(F.sum("n").alias("n"))
    return by_theme.groupBy("word").agg(F.sum("n").alias("n"), F.max(F.struct("n", "theme"))["theme"].alias("theme"))


def frequent_words(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The vocabulary, and the least count of its frequent words: the lowest power of two that keeps them few enough."""
    sizes = counts.groupBy(F.floor(F.log2("n") + 1e-9).cast("int").alias("power")).agg(
        F.count("*").alias("words"), F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once")
    )
    sizes = sorted(sizes.collect(), reverse=True)
    power, total = (sizes[0].power + 1 if sizes else 0), 0
    for row in sizes:
        total += row.words
        if total > FREQUENT_WORDS or row.power < 1:
            break
        power = row.power
    found = counts.where(F.col("n") >= 1 << power).toArrow()
    words, n, theme = (found[c].to_numpy() for c in ("word", "n", "theme"))
    order = np.argsort(words.view(np.uint64))
    words, n, theme = words.view(np.uint64)[order], n[order], theme[order].astype(np.int64)
    classes = np.append(theme, RARE)
    features = classes.copy()
    top = np.argsort(-n, kind="stable")[:FEATURE_WORDS]
    features[top] = CLASSES + 1 + np.arange(len(top))
    n_tokens = sum(r.n for r in sizes)
    mass = np.bincount(theme, n, minlength=CLASSES)
    mass[RARE] = n_tokens - n.sum()
    return Vocabulary(words, np.append(n, 0), classes, features, top, mass, n_tokens, sum(r.words for r in sizes), max(1, sum(r.once for r in sizes))), 1 << power


def contexts(owner: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Places of each token's features, a row for each family."""
    start = np.full(len(owner), CLASSES)
    one, two = start.copy(), start.copy()
    one[1:] = np.where(owner[1:] == owner[:-1], feature[:-1], CLASSES)
    two[2:] = np.where(owner[2:] == owner[:-2], feature[:-2], CLASSES)
    pair = mix((one * 8192 + two).astype(np.uint64)) >> np.uint64(64 - FEATURE_PLACES_LOG2)
    return np.stack([one, two, pair.astype(np.int64)]).astype(np.uint16)  # numpy sorts short integers in linear time


def class_shares(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Probability of each class for each token."""
    z = weights[0][places[0]]
    for family in range(1, FAMILIES):
        z += weights[family][places[family]]
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= (z @ np.ones(CLASSES, z.dtype))[:, None]
    return z


def update(weights: np.ndarray, squares: np.ndarray, places: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on a mini-batch, with a rate for each weight that falls as it is used."""
    error = class_shares(weights, places)
    error[np.arange(len(classes)), classes] -= 1
    for family in range(FAMILIES):
        order = np.argsort(places[family], kind="stable")
        sorted_places = places[family][order]
        first = np.flatnonzero(np.r_[True, sorted_places[1:] != sorted_places[:-1]])
        slope, at = np.add.reduceat(error[order], first, axis=0), sorted_places[first]
        squares[family][at] += slope**2
        weights[family][at] -= RATE * slope / np.sqrt(squares[family][at])


def classes_before(owner: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Class of the token before each one; the first of a text has a class of its own."""
    before = np.full(len(owner), CLASSES)
    before[1:] = np.where(owner[1:] == owner[:-1], classes[:-1], CLASSES)
    return before


def class_totals(known: Vocabulary, ties: np.ndarray) -> np.ndarray:
    """Summed weight of each class's words after each class."""
    more = np.expm1(ties) * known.counts[known.top]
    return known.mass + np.stack([np.bincount(known.classes[known.top], row, minlength=CLASSES) for row in more])


def update_ties(ties: np.ndarray, squares: np.ndarray, known: Vocabulary, before: np.ndarray, at: np.ndarray) -> None:
    """One gradient step on the pairs of a top word and the class before it."""
    classes, place = known.classes[known.top], known.features[at] - CLASSES - 1
    seen = np.bincount(before * CLASSES + known.classes[at], minlength=ties.shape[0] * CLASSES).reshape(-1, CLASSES)
    is_top = place >= 0
    found = np.bincount(before[is_top] * len(classes) + place[is_top], minlength=ties.size).reshape(ties.shape)
    slope = (seen / np.maximum(class_totals(known, ties), 1e-9))[:, classes] * np.exp(ties) * known.counts[known.top] - found
    squares += slope**2
    ties -= RATE * slope / np.sqrt(squares)


@dataclass
class Model:
    """Class weights, weights of top words after each class, and log10 probabilities of letters."""

    weights: np.ndarray
    ties: np.ndarray
    letters: np.ndarray

    def within(self, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 of word counts, of top words' factors after each class (0 for other words), and of class totals."""
        totals = np.maximum(class_totals(known, self.ties), 1e-9)
        totals[:, RARE] = 1  # the join brings the shares of rare words
        return np.log10(np.maximum(known.counts, 1)), np.pad(self.ties / math.log(10), ((0, 0), (1, 0))), np.log10(totals)


def train(df: DataFrame, text: str, vocabulary: Vocabulary) -> Model:
    """The model after one pass of updates over all rows."""
    shape, tied = (FAMILIES, 1 << FEATURE_PLACES_LOG2, CLASSES), (CLASSES + 1, len(vocabulary.top))
    sent = df.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, squares, n = sent.value, np.zeros(shape, np.float32), np.full(shape, 1.0, np.float32), 0
        ties, tie_squares, letters = np.zeros(tied), np.ones(tied), np.zeros(1 << 16)
        weights[0] += np.log((known.mass + ADDED) / (known.n_tokens + ADDED * CLASSES))  # the classes' shares before any context
        for batch in batches:
            for texts in chunks(batch.column(0)):
                owner, token, spans = tokens(texts)
                at = known.find(token)
                places, classes = contexts(owner, known.features[at]), known.classes[at]
                update_ties(ties, tie_squares, known, classes_before(owner, classes), at)
                letters += np.bincount(letter_steps(texts.data, spans[:, at == len(known.words)])[1], minlength=1 << 16)
                for k in range(0, len(token), MINI_BATCH):
                    update(weights, squares, places[:, k : k + MINI_BATCH], classes[k : k + MINI_BATCH])
                n += len(token)
        if n:
            learned = np.concatenate([weights.ravel(), ties.ravel(), letters / n]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([float(n)]), pa.array([learned.tobytes()], pa.binary())], names=["part", "n", "w"])

    def average(key: tuple, table: pa.Table) -> pa.Table:
        n = table["n"].to_numpy()
        total = sum((np.frombuffer(w.as_buffer(), np.float32) * (m / n.sum()) for w, m in zip(table["w"], n)), np.float32(0))
        return pa.table({"part": [key[0].as_py()], "n": [n.sum()], "w": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    parts = stored(df.select(F.col(text).cast("string")).mapInArrow(learn, "part long, n double, w binary"), "weights")
    most = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while most > 1:
        parts = parts.groupBy(F.floor(F.col("part") / AVERAGED).alias("part_of")).applyInArrow(average, "part long, n double, w binary")
        parts, most = stored(parts, "weights"), math.ceil(most / AVERAGED)
    row = parts.first()
    sizes = [math.prod(shape), math.prod(shape) + math.prod(tied)]
    learned = np.frombuffer(row.w, np.float32) if row else np.zeros(sizes[1] + (1 << 16), np.float32)
    weights, ties, letters = np.split(learned, sizes)
    return Model(weights.reshape(shape), ties.reshape(tied).astype(float), step_shares(letters * (row.n if row else 0.0)))


def score_texts(df: DataFrame, training: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` with token counts and log10 probabilities of each text.

    The rows where ``training`` holds are learned from. ``base_score`` is that of single words with
    0.1 added to each count. ``score`` shares the mass of unseen words among all possible ones by
    their spelling; the little of it that falls to words seen in training stays unused.
    A null or empty text is its end alone. Repeated rows count each time.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in SCORES.names and c not in (text, "train_tokens")]
    learned = df.where(training).select(text)
    counts = stored(count_words(learned, text), "counts")
    vocabulary, least = frequent_words(counts)
    sent = df.sparkSession.sparkContext.broadcast((vocabulary, train(learned, text, vocabulary)))
    whole = vocabulary.n_tokens + ADDED * (vocabulary.n_words + 1)
    rare_mass = float(vocabulary.mass[RARE] + vocabulary.n_once)

    def score(column: pa.Array) -> dict:
        known, model = sent.value
        base = np.log10((known.counts + ADDED) / whole)
        base[-1] = 0  # rare words follow by the join
        counts, ties, totals = model.within(known)
        made: dict[str, list] = {c: [] for c in SCORES.names}
        for texts in chunks(column):
            owner, token, spans = tokens(texts)
            at = known.find(token)
            features, classes, chosen = known.features[at], known.classes[at], np.empty(len(token))
            places, before = contexts(owner, features), classes_before(owner, classes)
            for k in range(0, len(token), MINI_BATCH):
                some = classes[k : k + MINI_BATCH]
                chosen[k : k + MINI_BATCH] = class_shares(model.weights, places[:, k : k + MINI_BATCH])[np.arange(len(some)), some]
            within = counts[at] + ties[before, np.maximum(features - CLASSES, 0)] - totals[before, classes]
            rare, n = at == len(known.words), len(texts)
            word, step = letter_steps(texts.data, spans[:, rare])
            spelling = np.bincount(word, model.letters[step], minlength=rare.sum()).astype(np.float32)
            made["n_tokens"].append(np.bincount(owner, minlength=n))
            made["n_known"].append(np.bincount(owner[~rare], minlength=n))
            made["base_score"].append(np.bincount(owner, base[at], minlength=n))
            made["score"].append(np.bincount(owner, within + np.log10(np.maximum(chosen, 1e-30)), minlength=n))
            borders = np.searchsorted(owner[rare], np.arange(1, n))
            made["rare"] += np.split(token[rare].view(np.int64), borders)
            made["spelling"] += np.split(spelling, borders)
        lists = {"rare": pa.array(made.pop("rare"), pa.list_(pa.int64())), "spelling": pa.array(made.pop("spelling"), pa.list_(pa.float32()))}
        done = {c: np.concatenate(x or [np.zeros(0)]) for c, x in made.items()}
        return {c: pa.array(done[c], pa.int64() if c[0] == "n" else pa.float64()) for c in done} | lists

    scored = stored(map_texts(df, text, keep, SCORES, score).withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("_row", F.inline(F.arrays_zip(F.col("rare").alias("word"), "spelling"))).join(counts.where(F.col("n") < least).select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    added = rare.groupBy("_row").agg(
        F.sum((n > 0).cast("long")).alias("_known"),
        F.sum(F.log10((n + ADDED) / whole)).alias("_base"),
        F.sum(F.log10(F.when(n > 0, n).otherwise(vocabulary.n_once) / rare_mass) + F.when(n > 0, 0.0).otherwise(F.col("spelling"))).alias("_score"),
    )
    both = scored.drop("rare", "spelling").join(added, "_row", "left")
    return both.select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 10) == 0)
    return score_texts(documents, ~F.col("held_out"), keep=["doc_id", "held_out"])
