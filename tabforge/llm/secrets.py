"""Secrets in whole texts: known patterns, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A run of characters that secrets are
made of is one when the random model explains it better by a margin. The patterns
name their spans by kind; what only the models find is of kind ``random``.

Scanning is one pass over the rows without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.sampling import bounded_sample
from tabforge.llm.words import map_texts
from tabforge.sources.tables import load

#: By kind: the pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = [*PATTERNS, "random"]

#: Runs that the models judge.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Ordinary strings to learn from.
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
PLACE = np.full(128, len(ALPHABET))
PLACE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

#: Most texts that labelled samples are taken from.
SAMPLE_TEXTS = 4096
#: Log-likelihood ratio for each character beyond which a run is random.
MARGIN = 0.5

SAMPLES = T.StructType([T.StructField("value", T.StringType()), T.StructField("random", T.BooleanType())])
FOUND = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
)
DIGEST = T.StructType([T.StructField(f"n_{k}", T.LongType()) for k in PATTERNS] + [T.StructField(c, T.StringType()) for c in ("base_sha256", "spans")])


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of the patterns' matches, in order."""
    return sorted(
        (m.start(), k, m.end())
        for k, (pattern, group, least) in enumerate(PATTERNS.values())
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    )


@dataclass
class StringModels:
    """Log-likelihood ratio, random to ordinary, of each character after another."""

    ratio: np.ndarray

    def score(self, value: str) -> float:
        """Mean ratio of the string's characters; above zero it is likelier random."""
        place = PLACE[np.frombuffer(value.encode("ascii"), np.uint8)]
        return float(self.ratio[np.r_[len(ALPHABET), place[:-1]], place].mean())


def fit_models(samples: DataFrame, smoothing: float = 0.5) -> StringModels:
    """Models from rows (value, random): Spark counts the pairs of characters, at most 9,000 of them.

    Values of other characters than ALPHABET, and null ones, are left out. Unseen pairs count as ``smoothing``
    times what their characters' own frequency makes likely; without samples every string scores zero.
    """
    value = F.concat(F.lit(" "), "value")
    pairs = F.transform(F.sequence(F.lit(1), F.length("value")), lambda i: F.substring(value, i, F.lit(2)))
    usable = samples.where(F.col("value").rlike(f"^[{re.escape(ALPHABET)}]+$") & F.col("random").isNotNull())
    rows = usable.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    n = len(ALPHABET)
    counts = np.zeros((2, n + 1, n))
    for r in rows:
        counts[int(r.random), PLACE[ord(r.pair[0])], PLACE[ord(r.pair[1])]] += r["count"]
    alone = counts.sum(1, keepdims=True) + 1
    alone /= alone.sum(2, keepdims=True)
    likely = (counts + smoothing * n * alone) / (counts.sum(2, keepdims=True) + smoothing * n)
    return StringModels(np.log(likely[1] / likely[0]))


def labelled_strings(df: DataFrame, text: str = "text") -> DataFrame:
    """Strings labelled by the patterns: the values that they match are random, long runs elsewhere ordinary."""

    def work(column: pa.Array) -> dict:
        rows = []
        for value in column:
            whole, found = value.as_py() or "", []
            for pattern, group, least in PATTERNS.values():
                found += [(m.group(group), True) for m in pattern.finditer(whole) if m.end(group) - m.start(group) >= least]
            secret = {v for v, _ in found}
            found += [(v, False) for v in set(ORDINARY.findall(whole)) if not any(v in s or s in v for s in secret)]
            rows.append([{"value": v, "random": r} for v, r in found])
        return {"samples": pa.array(rows, pa.list_(pa.struct([("value", pa.string()), ("random", pa.bool_())])))}

    found = map_texts(df, text, [], T.StructType([T.StructField("samples", T.ArrayType(SAMPLES))]), work)
    return found.select(F.inline("samples"))


def spans(text: str, models: StringModels, margin: float = MARGIN) -> list[tuple[int, int, int]]:
    """The patterns' spans and those random runs that overlap none of them, in order."""
    found = known_spans(text)
    runs = [(m.start(), len(PATTERNS), m.end()) for m in RUN.finditer(text) if models.score(m.group()) > margin]
    return sorted(found + [r for r in runs if not any(s < r[2] and r[0] < e for s, _, e in found)])


def _joined(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in found)


def find_secrets(df: DataFrame, models: StringModels, text: str = "text", keep: list[str] | None = None, digest: bool = False) -> DataFrame:
    """The columns ``keep`` (all but the text by default) with the list ``secrets`` of (kind, start, end).

    Places count characters, the end excluded. With ``digest``, counts by pattern, the SHA-256 sum of the
    patterns' spans and all spans as text stand for the list. A null or empty text has none. Columns named as
    a result give way to it.
    """
    schema = DIGEST if digest else T.StructType([T.StructField("secrets", T.ArrayType(FOUND))])
    keep = [c for c in (keep if keep is not None else df.columns) if c not in schema.names and (c != text or keep is not None)]
    sent = df.sparkSession.sparkContext.broadcast(models)

    def work(column: pa.Array) -> dict:
        found = [spans(value.as_py() or "", sent.value) for value in column]
        if not digest:
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            return {"secrets": pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in f] for f in found], kind)}
        known = [[x for x in f if x[1] < len(PATTERNS)] for f in found]
        made = {f"n_{kind}": pa.array([sum(x[1] == k for x in f) for f in known], pa.int64()) for k, kind in enumerate(PATTERNS)}
        return made | {
            "base_sha256": pa.array([hashlib.sha256(_joined(f).encode()).hexdigest() for f in known], pa.string()),
            "spans": pa.array([_joined(f) for f in found], pa.string()),
        }

    return map_texts(df, text, keep, schema, work)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with models trained on strings from a bounded sample of documents."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    chosen = bounded_sample(documents.select("doc_id"), "doc_id", SAMPLE_TEXTS).distinct()
    sample = documents.join(F.broadcast(chosen), "doc_id", "left_semi").limit(SAMPLE_TEXTS)
    return find_secrets(documents, fit_models(labelled_strings(sample)), keep=["doc_id"], digest=True)
