"""Quality rules on repetition within a text, from its suffix array.

The suffixes of a text, as sequences of words, are sorted by prefix doubling.
Neighbours in that order share the longest prefixes: the innermost
longest-common-prefix interval around a suffix gives the longest passage that
begins there and occurs elsewhere in the text. The union of these spans is the
repeated part. A text fails when that part, or its longest repeated passage,
takes too much of it.

Texts are independent, so one pass over the rows does it without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabforge.llm.words import WHITE_SPACE, Texts, byte_table, chunks, code_points, find_words, hash_spans, map_texts, mix, totals
from tabforge.sources.tables import load

SPACES = byte_table(WHITE_SPACE)
SYMBOLS = byte_table(b"#*$%&|<>")
NEWLINE = byte_table(b"\n")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The shortest passage, in words, that counts as repeated for the suffix-array rule.
PASSAGE_WORDS = 5
MAX_COVERED = 0.4
MAX_LONGEST = 0.3

RESULT = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField("covered_fraction", T.DoubleType()), T.StructField("longest_repeat", T.LongType())]
)


def longest_shared(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere in its text.

    ``words`` holds several texts, of which text i is first[i]:first[i + 1].
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    _, group, size = np.unique(mix(words + mix(text + 1)), return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - size)[group]  # where the suffix's group begins in sorted order
    active = np.flatnonzero(size[group] > 1)
    levels, span = [rank], 1
    while len(active):
        after = active + span
        second = np.where(after < end[active], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[active]))
        active, second = active[order], second[order]
        old = rank[active]
        place = np.arange(len(active))
        group_start = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        fresh = np.r_[True, (old[1:] != old[:-1]) | (second[1:] != second[:-1])]
        new_start = np.maximum.accumulate(np.where(fresh, place, 0))
        rank = rank.copy()
        rank[active] = old + new_start - group_start
        levels.append(rank)
        alone = fresh & np.r_[fresh[1:], True]
        active, span = active[~alone], span * 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)

    a, b = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[near], b[near]
    shared = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < end[a]
        same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        shared += same * (1 << level)
    lcp = np.zeros(n + 1, np.int64)
    lcp[near + 1] = shared
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, by text."""
    lines = find_words(texts, NEWLINE)
    worded = np.searchsorted(word_starts, lines.ends) > np.searchsorted(word_starts, lines.starts)
    owner = lines.text[worded]
    _, at = np.unique(mix(lines.hashes[worded] + mix(owner + 1)), return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[at], minlength=len(texts))


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The figures and verdicts of some texts."""
    words = find_words(texts, SPACES)
    n, n_words = len(words.hashes), words.counts
    longest = longest_shared(words.hashes, words.first)
    triple = np.flatnonzero(longest >= 3)
    passage = np.flatnonzero(longest >= PASSAGE_WORDS)
    repeated = totals(_covered(triple, np.full(len(triple), 3), n), words.first)
    covered = totals(_covered(passage, longest[passage], n), words.first) / np.maximum(n_words, 1)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.text[passage], longest[passage])
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": totals(code_points(texts.data) & ~SPACES[texts.data], texts.offsets),
        "n_symbols": totals(SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": _repeated_lines(texts, words.starts),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & (covered <= MAX_COVERED) & (most <= MAX_LONGEST * n_words),
        "covered_fraction": covered,
        "longest_repeat": most,
    }


def _measure_column(column: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure(texts) for texts in chunks(column)]
    return {f.name: np.concatenate([p[f.name] for p in parts] or [np.zeros(0, bool if f.dataType == T.BooleanType() else float if f.dataType == T.DoubleType() else np.int64)]) for f in RESULT.fields}


def repetition_rules(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the text by default) and the figures of RESULT for each row.

    A null or empty text has no words and fails the word count. Repeated rows are
    judged alike, each for itself. Columns named as one of RESULT's give way to it.
    """
    names = {f.name for f in RESULT.fields}
    chosen = [c for c in (keep if keep is not None else df.columns) if c not in names and (keep is not None or c != text)]
    return map_texts(df, text, chosen, RESULT, _measure_column)


def keep_unrepetitive(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns."""

    def verdict(column: pa.Array) -> dict:
        return {None: _measure_column(column)["kept"]}

    return map_texts(df, text, df.columns, T.StructType([]), verdict)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and the verdict for every document."""
    return repetition_rules(load(spark, data_dir, "documents"), keep=["doc_id"])
