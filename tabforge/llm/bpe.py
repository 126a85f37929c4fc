"""Byte-pair encoding of whole texts and its decoding, by a tokenizer's JSON file.

A text's encoding is the only sequence of tokens in which each neighbouring pair is
compatible: merging the pair's symbols gives the pair back. The encoder takes the
longest token that an Aho-Corasick automaton finds at a place, checks it against the
one before, and falls back to shorter ones or the place before when it doesn't fit.
A place that failed is never tried again, so the work is linear in the text. Decoding
copies each token's string out of one buffer by a table of offsets.

Every text is encoded for itself, so one pass over the rows does it without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.words import map_texts
from tabforge.sources.tables import load

WORD_FILE = "word_bpe_49k.json"
#: Words whose encoding a task remembers before it forgets those not met lately.
REMEMBERED = 1 << 17
NEVER = 1 << 60

IDS = T.StructType(
    [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
)
DIGEST = T.StructType(
    [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
)


@lru_cache(1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {b: chr(b) for b in shown}
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


class Memory(dict):
    """What ``make`` gives for a key, remembered for at most ``most`` keys (texts only up to a length).

    When half of them are new, the other half goes, but for those met again since.
    """

    def __init__(self, make, most: int = REMEMBERED, longest: int | None = None):
        super().__init__()
        self.make, self.half, self.longest, self.older = make, most // 2, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


@lru_cache(1)
def _numerals() -> re.Pattern:
    """Holds all characters that ``re`` and Unicode's classes of letters, numbers and white space sort differently."""
    return re.compile("[\x1c-\x1f\U00010000-\U0010ffff" + "".join(c for c in map(chr, range(0x10000)) if c.isalnum() and not c.isalpha() and not c.isdecimal()) + "]")


class Splitter:
    r"""Finds a pattern's matches; ``re`` is faster than ``regex`` and agrees but for a few characters.

    The pattern may hold the classes \p{L}, \p{N} and [^\s\p{L}\p{N}].
    """

    def __init__(self, pattern: str):
        self.exact, self.unusual = regex.compile(pattern), _numerals()
        same = pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\w\s]|_)").replace(r"[\p{L}]", r"[^\W\d_]").replace(r"\p{L}", r"[^\W\d_]")
        same = same.replace(r"[\p{N}]", r"\d").replace(r"\p{N}", r"\d")
        self.quick = self.exact if r"\p" in same else re.compile(same)

    def __call__(self, text: str) -> list[str]:
        return (self.exact if self.unusual.search(text) else self.quick).findall(text)


class Normalizer:
    """The file's steps that change a text before it is split into words."""

    def __init__(self, spec: dict | None):
        steps = [] if spec is None else spec["normalizers"] if spec["type"] == "Sequence" else [spec]
        self.steps = [self._step(s) for s in steps]

    @staticmethod
    def _step(spec: dict):
        kind = spec["type"]
        if kind in ("NFC", "NFD", "NFKC", "NFKD"):
            return lambda text: unicodedata.normalize(kind, text)
        if kind == "Lowercase":  # letter by letter: a final sigma is as any other
            return lambda text: text.replace("Σ", "σ").lower()
        if kind == "Replace" and "Regex" in spec["pattern"]:
            if spec["pattern"]["Regex"] == r"\s+" and spec["content"] == " ":
                return lambda text: text  # words hold no white space
            pattern, content = regex.compile(spec["pattern"]["Regex"]), spec["content"].replace("\\", r"\\")
            return lambda text: pattern.sub(content, text)
        raise ValueError(f"unsupported normalizer {kind!r}")

    def __call__(self, text: str) -> str:
        for step in self.steps:
            text = step(text)
        return text


class WordBpe:
    """Encoder and decoder of a byte-level BPE file whose words end in a suffix, or in none."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.normalize = Normalizer(spec["normalizer"])
        self.words = Splitter(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""

        # A symbol is one character: a byte, or a byte that ends its word.
        letters, self.symbols = byte_letters(), {}
        symbol_ids = {}
        for b, letter in enumerate(letters):
            symbol_ids[vocab[letter]] = chr(b)
            if suffix:
                symbol_ids[vocab[letter + suffix]] = chr(256 + b)
        self.ending = 256 if suffix else 0
        text_of = dict(symbol_ids)
        self.rank, self.parts = {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, made = vocab[a], vocab[b], vocab[a + b]
            self.rank[a, b] = rank
            self.parts.setdefault(made, (a, b, rank))
            text_of.setdefault(made, text_of[a] + text_of[b])
        self.left = {t: self._edge(t, 0) for t in text_of}
        self.right = {t: self._edge(t, 1) for t in text_of}
        self.automaton = ahocorasick.Automaton()
        self.whole = {}
        for token, text in text_of.items():
            if token not in self.parts or self.compatible(*self.parts[token]):
                self.automaton.add_word(text, token)
                self.whole[text] = token
        self.automaton.make_automaton()
        self.length = {token: len(text) for text, token in self.whole.items()}
        self.shorter = {
            token: next((self.whole[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.whole), -1)
            for text, token in self.whole.items()
        }
        self.fits = Memory(lambda pair: self.compatible(pair >> 32, pair & 0xFFFFFFFF))
        self.memory = Memory(self._encode_word, longest=64)

        strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        pieces = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at this edge while the token was merged, and the rank that ended each."""
        edge = [(token, NEVER)]
        while edge[-1][0] in self.parts:
            parts = self.parts[edge[-1][0]]
            edge.append((parts[side], parts[2]))
        return edge[::-1]

    def compatible(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge joins the two across their border, among those before rank ``until``."""
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            rank = self.rank.get((x, y), NEVER)
            if rank < until and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        text = data[:-1].decode("latin-1") + chr(data[-1] + self.ending)
        if text in self.whole:
            return self.whole[text].to_bytes(4, "little")
        longest = [-1] * len(text)
        for end, token in self.automaton.iter(text):  # a place's longer matches end later
            longest[end - self.length[token] + 1] = token
        ends, path, place = [0], [], 0
        failed, token = set(), longest[0]
        while place < len(text):
            while token >= 0:
                end = place + self.length[token]
                if end not in failed and (not path or self.fits[path[-1] << 32 | token]):
                    break
                token = self.shorter[token]
            else:
                failed.add(place)
                ends.pop()
                place, token = ends[-1], self.shorter[path.pop()]
                continue
            path.append(token)
            ends.append(end)
            place = end
            token = longest[place] if place < len(text) else -1
        return np.array(path, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append(self.special[part].to_bytes(4, "little"))
            elif part:
                found.extend(map(self.memory.__getitem__, self.words(self.normalize(part))))
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' strings with a blank between them, in UTF-8."""
        token = np.frombuffer(ids, "<u4")
        if not len(token):
            return b""
        start = self.offsets[token]
        length = self.offsets[token + 1] - start
        ahead = np.cumsum(length) - length
        return self.buffer[np.arange(ahead[-1] + length[-1]) + np.repeat(start - ahead, length)][:-1].tobytes()


@lru_cache(2)
def _loaded(spec: str) -> WordBpe:
    return WordBpe(json.loads(spec))


def _tokenizer_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["decoder"] is not None or spec["model"]["type"] != "BPE" or spec["model"]["continuing_subword_prefix"]:
        raise ValueError("only BPE files without a decoder and a prefix for inner tokens are supported")
    return json.dumps(spec)


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, digest: bool = False) -> DataFrame:
    """The columns ``keep`` (all but the text by default) with each text's ids and their decoding.

    ``tokenizer`` is the path of the JSON file on the submitting machine; its content
    travels with the job. With ``digest``, SHA-256 sums stand for ids and decoded text.
    A null or empty text has no tokens and decodes to an empty text. Repeated rows stay.
    Columns named as a result give way to it.
    """
    schema = DIGEST if digest else IDS
    keep = [c for c in (keep if keep is not None else df.columns) if c not in schema.names and (c != text or keep is not None)]
    sent = df.sparkSession.sparkContext.broadcast(_tokenizer_spec(tokenizer))

    def work(column: pa.Array) -> dict:
        bpe, counts, first, second = _loaded(sent.value), [], [], []
        for value in column:
            ids = bpe.encode(value.as_py() or "")
            decoded = bpe.decode(ids)
            counts.append(len(ids) // 4)
            first.append(hashlib.sha256(ids).hexdigest() if digest else ids)
            second.append(hashlib.sha256(decoded).hexdigest() if digest else decoded.decode())
        kind = pa.string() if digest else pa.binary()
        return dict(zip(schema.names, (pa.array(counts, pa.int64()), pa.array(first, kind), pa.array(second, pa.string()))))

    return map_texts(df, text, keep, schema, work)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    return encode_texts(load(spark, data_dir, "documents").select(F.col("doc_id"), F.col("text")), tokenizer, keep=["doc_id"], digest=True)
