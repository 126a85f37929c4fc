"""Words of whole texts as numpy arrays, found over the UTF-8 bytes of Arrow columns.

A task sees its rows as Arrow batches. Texts are taken in chunks of about a
megabyte (one text at least, never part of one), so memory follows the longest
text and not the batch. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 20
#: Most rows that a task has results of in memory.
BATCH_ROWS = 1024

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: White space and every other ASCII character that is no letter or digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def byte_table(chosen: bytes) -> np.ndarray:
    """A table of 256 flags that are true for the chosen bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chosen)] = True
    return table


KEEP_CASE = np.arange(256, dtype=np.uint8)
LOWER_ASCII = KEEP_CASE.copy()
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_weights = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _weights_to(n: int) -> np.ndarray:
    global _weights
    if len(_weights) < n:
        _weights = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)) | np.uint64(1)
    return _weights


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, each at least one byte long."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(first[-1] + lengths[-1]))
    body = data[place + np.repeat(starts - first, lengths)].astype(np.uint64)
    body += np.uint64(1)
    body *= _weights_to(int(lengths.max()))[place - np.repeat(first, lengths)]
    return mix(np.add.reduceat(body, first))


@dataclass
class Texts:
    """Some consecutive rows' texts: text i is data[offsets[i]:offsets[i + 1]]."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts; those of text i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's whole texts in order."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1)
        to = min(to, len(column))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def find_words(texts: Texts, between: np.ndarray, case: np.ndarray = KEEP_CASE) -> Words:
    """Runs of bytes that aren't flagged in ``between``; hashes are those after ``case``."""
    inside = ~between[texts.data]
    n = len(inside)
    borders = texts.offsets[texts.offsets < n]
    fresh = np.ones(n + 1, dtype=bool)
    fresh[1:n] = ~inside[:-1]
    fresh[borders] = True
    starts = np.flatnonzero(inside & fresh[:n])
    last = np.ones(n, dtype=bool)
    last[: n - 1] = ~inside[1:]
    last[borders[borders > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    first = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, first, hash_spans(case[texts.data], starts, ends))


def shingles(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words within a text.

    With ``short``, a text of fewer words gives its whole sequence as one run.
    """
    text, n = words.text, len(words.hashes)
    grams = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        grams = mix(grams + np.uint64(k + 1)) + words.hashes[k : k + len(grams)]
    whole = text[: len(grams)] == text[size - 1 :] if len(grams) else np.zeros(0, bool)
    owner, grams = text[: len(grams)][whole], mix(grams[whole])
    if short:
        few = np.flatnonzero((words.counts > 0) & (words.counts < size))
        one = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            has = words.counts[few] > k
            one[has] = mix(one[has] + np.uint64(k + 1)) + words.hashes[words.first[few[has]] + k]
        owner = np.concatenate([owner, few])
        grams = np.concatenate([grams, mix(one ^ np.uint64(0x5DEECE66D))])
        order = np.argsort(owner, kind="stable")
        owner, grams = owner[order], grams[order]
    return owner, grams


def code_points(data: np.ndarray) -> np.ndarray:
    """Flags the bytes that begin a character."""
    return (data & 0xC0) != 0x80


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring offsets."""
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(running[offsets])


def map_texts(
    df: DataFrame, text: str, keep: list[str], schema: T.StructType, work: Callable[[pa.Array], dict[str, object]]
) -> DataFrame:
    """Add to the columns ``keep`` what ``work`` makes of each batch of texts.

    ``work`` returns one array of the batch's length for each field of
    ``schema``; a boolean array under None says which rows to keep.
    """
    fields = [f for f in df.select(*keep).schema.fields]
    inner = [f"c{i}" for i in range(len(keep))]
    out = T.StructType(
        [T.StructField(n, f.dataType) for n, f in zip(inner, fields)] + [T.StructField(f"r{i}", f.dataType) for i, f in enumerate(schema.fields)]
    )
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, whole.num_rows, BATCH_ROWS)):
            made = work(batch.column(0))
            columns = [*batch.columns[1:], *(made[n] for n in names)]
            columns = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in columns]
            result = pa.RecordBatch.from_arrays(columns, names=out.names)
            yield result.filter(pa.array(made[None])) if None in made else result
        pa.default_memory_pool().release_unused()  # the process stays for later tasks

    chosen = df.select(F.col(text).cast("string").alias("t"), *(F.col(c).alias(n) for c, n in zip(keep, inner)))
    return chosen.mapInArrow(run, out).toDF(*keep, *names)
