"""Passages repeated line by line, removed wherever they occur again.

Texts are cut into pieces: lines, and the sentences of lines of over 50 words. Three
consecutive pieces form a window, as do one or two that hold over 50 words together;
windows overlap. A window that occurs more than once anywhere keeps its first occurrence,
by document id and place; the pieces under all later ones go. Runs of repeated pieces are
covered by their windows together. Windows are shuffled as hashes and places; the texts
move once, to meet the places to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.sources.tables import load

WINDOW_PIECES = 3
LONG_WORDS = 50
COMMON_SHARE = 10_000
SENTENCE_END = r"(?<=[.!?]\s)(?=\S)"


def _words(text: Column) -> Column:
    """Number of words parted by single spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def _pieces(text: str) -> Column:
    """(line, text) of each piece in order; the pieces of a line make up the whole line."""
    def cut(line: Column, i: Column) -> Column:
        parts = F.when(_words(line) > LONG_WORDS, F.split(line, SENTENCE_END, -1)).otherwise(F.array(line))
        return F.transform(parts, lambda part: F.struct(i.alias("line"), part.alias("text")))

    return F.flatten(F.transform(F.split(text, "\n", -1), cut))


def _runs(n: int) -> Column:
    """All runs of ``n`` pieces that form a window, from the columns ``h`` (hashes) and ``words``.

    ``run`` holds a window's first piece and its length in one number, in the order of the pieces.
    """
    starts = F.when(F.size("h") >= n, F.sequence(F.lit(0), F.size("h") - n)).otherwise(F.array().cast("array<int>"))
    if n < WINDOW_PIECES:
        starts = F.filter(starts, lambda i: sum((F.get("words", i + k) for k in range(n)), F.lit(0)) > LONG_WORDS)
    return F.transform(starts, lambda i: F.struct(F.slice("h", i + 1, n).alias("h"), (i * WINDOW_PIECES + n - 1).alias("run")))


def _windows(df: DataFrame, key: str, text: str) -> DataFrame:
    """(w, v, at): two hashes of each window and where it is. Windows of blank pieces are left out."""
    trimmed = F.transform(_pieces(text), lambda p: F.trim(F.replace(F.replace(p["text"], F.lit("\r"), F.lit(" ")), F.lit("\t"), F.lit(" "))))
    pieces = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("body"), trimmed.alias("p"))
    hashes = pieces.select("key", "body", F.transform("p", lambda p: F.xxhash64(p)).alias("h"), F.transform("p", _words).alias("words"))
    blank = F.array(*[F.xxhash64(F.lit(""))] * WINDOW_PIECES)
    found = hashes.select("key", "body", F.explode(F.concat(*map(_runs, range(1, WINDOW_PIECES + 1)))).alias("x"))
    found = found.where(F.col("x.h") != blank)
    return found.select(F.xxhash64("x.h").alias("w"), F.hash("x.h").alias("v"), F.struct("key", "body", "x.run").alias("at"))


def _later_places(windows: DataFrame) -> DataFrame:
    """The windows whose first occurrence is elsewhere.

    A window that makes up more than one in ``COMMON_SHARE`` of all repeated places finds its first
    one by broadcast, and its places are spread over all tasks. There are fewer than
    ``COMMON_SHARE`` such windows, however many rows there are.
    """
    found = windows.groupBy("w", "v").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    found = stored(found, "windows")
    places = found.agg(F.sum("times")).first()[0] or 0
    is_common = F.col("times") * COMMON_SHARE > places
    common = F.broadcast(found.where(is_common).select("w", "v", F.col("first").alias("known")))
    others = found.where(~is_common).select("w", "v", "first")

    met = windows.join(common, ["w", "v"], "left").where("known IS NULL OR at <> known")
    later = F.col("known").isNotNull()
    spread = met.select(F.when(later, F.xxhash64("at")).otherwise(F.col("w")).alias("w"), "v", "at", later.alias("later"))
    return spread.join(others, ["w", "v"], "left").where("later OR at <> first").select("at")


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns, the text without repeated passages, and ``lines_removed``: how many
    lines went, in whole or in part.

    Pieces are equal when they are but for white space at their ends. Null texts stay. Rows
    without a key come first. Rows equal in key and text are one document: they get the same
    text. A column named ``lines_removed`` gives way.
    """
    columns = [c for c in df.columns if c != "lines_removed"]
    later = _later_places(_windows(df, key, text))
    covered = later.groupBy(F.col("at.key").alias("_key"), F.col("at.body").alias("_body")).agg(F.collect_set("at.run").alias("_runs"))
    marked = df.select(*columns).join(
        covered.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_body")), "left"
    )
    # Each step is a column of its own, so that the functions over pieces don't compute it again for every piece.
    changed = F.col("_runs").isNotNull()

    def places_of(run: Column) -> Column:
        start = F.floor(run / WINDOW_PIECES).cast("int")
        return F.sequence(start, start + run % WINDOW_PIECES)

    gone = F.array_distinct(F.flatten(F.transform("_runs", places_of)))
    cut = marked.select(*columns, F.when(changed, _pieces(text)).alias("_pieces"), gone.alias("_gone"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "_gone")
    kept = cut.select(
        *columns,
        F.when(F.col("_pieces").isNotNull(), F.transform(places, lambda i: F.get("_pieces", i))).alias("_kept"),
        F.size(F.array_distinct(F.transform("_gone", lambda i: F.get("_pieces", i)["line"]))).alias("_lines"),
    )

    def with_break(p: Column, i: Column) -> Column:
        return F.concat(F.when((i > 0) & (F.get("_kept", i - 1)["line"] != p["line"]), "\n").otherwise(""), p["text"])

    left = F.array_join(F.transform("_kept", with_break), "")
    changed = F.col("_kept").isNotNull()
    return kept.select(
        *(F.when(changed, left).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in columns),
        F.when(changed, F.col("_lines")).otherwise(0).cast("long").alias("lines_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id, its text without repeated lines, and how many went."""
    return drop_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
