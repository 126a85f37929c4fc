"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A document's five-word shingles fall into bins by hash, and each bin keeps its
smallest. Documents are partitioned by how many shingles they have, in powers of
two, and each partition has several bins for every shingle of its largest
documents. So the share of an item's minima that a document holds follows how
much of the item the document contains, however long the document is. Items with
few shingles take further independent signatures, so that each item is missed with
a probability below one in a million. Candidates are verified on the exact shingle
sets.

The items are the stated query set: blocks of at most ``BLOCK_BYTES`` of item text
are sent to the tasks, one after another, and every document is searched for each.
Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.words import LOWER_ASCII, PUNCTUATION, Texts, byte_table, chunks, find_words, map_texts, mix, shingles
from tabforge.sources.tables import load

SHINGLE_WORDS = 5
CONTAINED = 0.8
BLOCK_BYTES = 4 << 20

#: Bins for each shingle that the largest document of a size partition has.
BINS_PER_SHINGLE = 4
#: Probability that a shingle is not the smallest of its bin, at that load.
HIDDEN = 1 - BINS_PER_SHINGLE * (1 - math.exp(-1 / BINS_PER_SHINGLE))
MISSED = 1e-6

BETWEEN = byte_table(PUNCTUATION)

LEAKS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_shingles", T.LongType()),
        T.StructField("shared_shingles", T.LongType()),
        T.StructField("containment", T.DoubleType()),
    ]
)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    owner, grams = shingles(find_words(texts, BETWEEN, LOWER_ASCII), size)
    return [np.unique(part) for part in np.split(grams, np.searchsorted(owner, np.arange(1, len(texts))))]


def signature(grams: np.ndarray, size_class: int, number: int) -> np.ndarray:
    """Smallest hash of each bin, with bins for documents of up to 2 ** size_class shingles."""
    hashes = np.sort(mix(grams ^ mix(np.array([number + 1], np.uint64)))) if number else grams
    bins = hashes >> np.uint64(64 - size_class - int(math.log2(BINS_PER_SHINGLE)))
    return hashes[np.r_[True, bins[1:] != bins[:-1]]] if len(hashes) else hashes


class ItemIndex:
    """Signatures and shingle sets of some benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]], size: int, contained: float):
        self.size, self.contained = size, contained
        found = [s for texts in chunks(pa.array([t for _, t in items], pa.string())) for s in shingle_sets(texts, size)]
        kept = [(i, s) for (i, _), s in zip(items, found) if len(s)]
        self.ids, self.sets = [i for i, _ in kept], [s for _, s in kept]
        needed = [math.ceil(math.log(MISSED) / math.log(HIDDEN) / max(1, math.floor(contained * len(s)))) for s in self.sets]
        self.signatures = needed
        self.by_class: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def minima(self, size_class: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The items' minima, sorted, and the item of each."""
        key = (size_class, number)
        if key not in self.by_class:
            own = [(k, signature(s, size_class, number)) for k, s in enumerate(self.sets) if self.signatures[k] > number]
            hashes = np.concatenate([s for _, s in own])
            item = np.concatenate([np.full(len(s), k) for k, s in own])
            order = np.argsort(hashes, kind="stable")
            self.by_class[key] = hashes[order], item[order]
        return self.by_class[key]

    def search(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, shared shingles) for each item that the document's shingles contain."""
        if not len(grams) or not self.sets:
            return
        size_class = max(1, math.ceil(math.log2(len(grams))))
        found: set[int] = set()
        for number in range(max(self.signatures)):
            hashes, item = self.minima(size_class, number)
            mine = signature(grams, size_class, number)
            left = np.searchsorted(hashes, mine)
            hit = np.flatnonzero(hashes[np.minimum(left, len(hashes) - 1)] == mine)
            for value in mine[hit]:
                found.update(item[np.searchsorted(hashes, value) : np.searchsorted(hashes, value, side="right")].tolist())
        for k in sorted(found):
            wanted = self.sets[k]
            at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
            shared = int((grams[at] == wanted).sum())
            if shared >= self.contained * len(wanted):
                yield k, shared


def item_blocks(items: DataFrame, item_id: str, text: str, size: int, contained: float) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size."""
    chosen = items.select(F.col(item_id).cast("long").alias("i"), F.col(text).cast("string").alias("t")).where("t IS NOT NULL").distinct()
    n_bytes = chosen.agg(F.sum(F.octet_length("t") + 16)).first()[0] or 0
    blocks = math.ceil(2 * n_bytes / BLOCK_BYTES) if n_bytes > BLOCK_BYTES else 1
    for b in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == b).collect()
        if rows:
            yield ItemIndex([(r.i, r.t) for r in rows], size, contained)


def find_leaks(
    df: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None, item_id: str = "item_id", item_text: str = "text",
    size: int = SHINGLE_WORDS, contained: float = CONTAINED,
) -> DataFrame:
    """A row for each pair of a document and an item of which it holds ``contained`` or more.

    Words are runs of letters and digits, compared without regard to A-Z's case.
    Texts and items with fewer than ``size`` words, null ones among them, hold
    nothing. Repeated documents or items give a row each; so do different texts
    under one item id. ``keep`` names the document columns to return, by default
    all but the text and those that LEAKS has.
    """
    made = set(LEAKS.names)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in made and c != text]
    found = T.StructType([T.StructField("_leaks", T.ArrayType(LEAKS))])
    result = df.select(*keep).limit(0).select(*keep, *(F.lit(None).cast(f.dataType).alias(f.name) for f in LEAKS.fields))
    for index in item_blocks(items, item_id, item_text, size, contained):
        sent = df.sparkSession.sparkContext.broadcast(index)

        def search(column: pa.Array, sent=sent) -> dict:
            index, rows = sent.value, []
            for texts in chunks(column):
                for grams in shingle_sets(texts, index.size):
                    rows.append([{"item_id": index.ids[k], "item_shingles": len(index.sets[k]), "shared_shingles": n, "containment": n / len(index.sets[k])} for k, n in index.search(grams)])
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("item_shingles", pa.int64()), ("shared_shingles", pa.int64()), ("containment", pa.float64())]))
            return {"_leaks": pa.array(rows, kind), None: np.array([len(r) > 0 for r in rows], bool)}

        part = map_texts(df, text, keep, found, search)
        result = result.unionAll(part.select(*keep, F.inline("_leaks")))
    return result


def drop_leaks(
    df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    size: int = SHINGLE_WORDS, contained: float = CONTAINED,
) -> DataFrame:
    """The rows that hold no item, with all their columns."""
    for index in item_blocks(items, item_id, item_text, size, contained):
        sent = df.sparkSession.sparkContext.broadcast(index)

        def clean(column: pa.Array, sent=sent) -> dict:
            index = sent.value
            free = [next(index.search(grams), None) is None for texts in chunks(column) for grams in shingle_sets(texts, index.size)]
            return {None: np.array(free, bool)}

        df = map_texts(df, text, df.columns, T.StructType([]), clean)
    return df


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that the document contains."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), keep=["doc_id"])
