"""Token counts of whole texts under a byte-level BPE vocabulary, without the tokens.

A word's bytes form a linked list, and its adjacent pairs a heap by merge rank. The
lowest pair is merged again and again, the leftmost first among equals. The count is
the number of bytes less the number of merges; no token identifier is ever made.

Every text is counted for itself, so one pass over the rows does it without a shuffle.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabforge.llm.bpe import Memory, Splitter, byte_letters
from tabforge.llm.words import map_texts
from tabforge.sources.tables import load

BYTE_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

RESULT = T.StructType(
    [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]
)


class TokenCounter:
    """Counts tokens by a tokenizer's merges. A symbol is a byte, or 256 + the rank of the merge that made it."""

    def __init__(self, merges: list[list[str]], special: list[str]):
        symbol = {letter: b for b, letter in enumerate(byte_letters())}
        self.rank = {}
        for rank, (a, b) in enumerate(merges):
            self.rank[symbol[a] << 20 | symbol[b]] = rank
            symbol.setdefault(a + b, 256 + rank)
        self.words = Splitter(WORDS)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.memory = Memory(self.count_word, most=1 << 19, longest=64)  # counts are small

    def count_word(self, word: str) -> int:
        symbols = list(word.encode())
        n = count = len(symbols)
        get = self.rank.get
        heap = [r << 32 | i for i in range(n - 1) if (r := get(symbols[i] << 20 | symbols[i + 1])) is not None]
        if not heap:
            return count
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            least = heappop(heap)
            rank, i = least >> 32, least & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbols[i] < 0 or get(symbols[i] << 20 | symbols[j]) != rank:
                continue  # a neighbour has been merged since
            symbols[i], symbols[j] = 256 + rank, -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := get(symbols[i] << 20 | symbols[k])) is not None:
                    heappush(heap, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := get(symbols[h] << 20 | symbols[i])) is not None:
                heappush(heap, r << 32 | h)
        return count

    def count(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return sum(map(self.memory.__getitem__, self.words(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.memory.__getitem__, self.words(p))) for p in parts)


@lru_cache(2)
def _loaded(spec: str) -> TokenCounter:
    return TokenCounter(*json.loads(spec))


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The columns ``keep`` (all but the text by default) with each text's bytes and tokens.

    ``tokenizer`` is the path of the JSON file on the submitting machine; its merges
    travel with the job. Its special strings count as one token each. A null or empty
    text has none. Repeated rows stay. Columns named as a result give way to it.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["normalizer"] is not None or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError("only byte-level files without a normalizer are supported")
    sent = df.sparkSession.sparkContext.broadcast(json.dumps([spec["model"]["merges"], [t["content"] for t in spec["added_tokens"]]]))
    keep = [c for c in (keep if keep is not None else df.columns) if c not in RESULT.names and (c != text or keep is not None)]

    def work(column: pa.Array) -> dict:
        counter = _loaded(sent.value)
        sizes, counts = [], []
        for value in column:
            whole = value.as_py() or ""
            sizes.append(len(whole.encode()))
            counts.append(counter.count(whole))
        n = np.array(counts, np.int64)
        return {"n_bytes": np.array(sizes, np.int64), "n_tokens": n, "over_limit": n > limit}

    return map_texts(df, text, keep, RESULT, work)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes, tokens and whether they exceed the context length, for every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE)
    return count_tokens(load(spark, data_dir, "documents"), tokenizer, keep=["doc_id"])
