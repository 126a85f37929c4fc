"""Documents linked by the Jaccard similarity of their shingles: a grouped prefix join.

Shingles have one order for all texts, those with rare words first. Two sets that are
similar enough share one of their first shingles, so only these prefixes are joined.
Equal sets count once, and sets of one size with identical prefixes form a group:

1. Groups that share a prefix shingle are found by shingle, where copies of one text
   don't count; groups that share none are done.
2. The other groups are expanded, and every set is held against a few sets of each shingle. Pairs
   whose sizes differ too much are dropped at once; of the rest, those that a set resembles most
   are verified. Such pairs are links, and links join components.
3. What is left are pairs across components that share a prefix shingle. A bitmap of
   each set bounds the pair's difference from below; what passes is verified too.

So a large group of near copies costs about one comparison each, while no link between
two components is missed. Verification intersects the exact sets. Sets are known by
64-bit hashes throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.components import components
from tabforge.llm.tables import stored
from tabforge.llm.words import LOWER_ASCII, WHITE_SPACE, Texts, byte_table, chunks, find_words, map_texts, mix, shingles
from tabforge.session import maybe_broadcast
from tabforge.sources.tables import load

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

SPACES = byte_table(WHITE_SPACE)
#: Places of the table of word counts: a word counts as often as all words of its place.
COUNT_PLACES_LOG2 = 20
BITMAP_WORDS = 16
#: Sets of each prefix shingle that all others with it are held against first.
PIVOTS = 6
#: Pairs whose sets a task holds in memory together.
PAIRS_AT_ONCE = 64
BITMAP = [f"bits{i}" for i in range(BITMAP_WORDS)]

LONG = T.LongType()
PLAN = T.StructType(
    [T.StructField("n_shingles", LONG), T.StructField("set_id", LONG), T.StructField("group_id", LONG)]
    + [T.StructField("prefix", T.ArrayType(LONG)), T.StructField("bits", T.ArrayType(LONG))]
)
SETS = T.StructType([T.StructField("set_id", LONG), T.StructField("text", T.StringType())])


def word_counts(df: DataFrame, text: str) -> np.ndarray:
    """How often the words of each place occur; at most a million numbers, whatever the rows."""
    shift = np.uint64(64 - COUNT_PLACES_LOG2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_PLACES_LOG2, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                places = (find_words(texts, SPACES, LOWER_ASCII).hashes >> shift).astype(np.int64)
                total += np.bincount(places, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["place", "n"])

    found = df.select(F.col(text).cast("string")).mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_PLACES_LOG2, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _sets(texts: Texts, size: int, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, rarity) of the texts' distinct shingles, in order of text and shingle."""
    words = find_words(texts, SPACES, LOWER_ASCII)
    owner, grams = shingles(words, size, short=True)
    rare = np.zeros(len(grams), np.int64)
    if counts is not None and len(grams):
        often = counts[(words.hashes >> np.uint64(64 - COUNT_PLACES_LOG2)).astype(np.int64)]
        first = words.first[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
        rare = often[first]
        for k in range(1, size):
            rare = np.minimum(rare, often[np.minimum(first + k, words.first[owner + 1] - 1)])
    order = np.lexsort((grams, owner))
    owner, grams, rare = owner[order], grams[order], rare[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    return owner[fresh], grams[fresh], rare[fresh]


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return running[cuts[1:]] - running[cuts[:-1]]


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(np.ascontiguousarray(values).view(np.int64)))


def _set_ids(grams: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return mix(_sums(mix(grams), cuts) + np.diff(cuts).astype(np.uint64)).view(np.int64)


def _plan(texts: Texts, size: int, percent: int, counts: np.ndarray) -> dict[str, pa.Array]:
    owner, grams, rare = _sets(texts, size, counts)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    n = np.diff(cuts)
    order = np.lexsort((grams, np.frexp(rare.astype(float))[1], owner))  # rarity by powers of two
    length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
    within = np.arange(len(grams)) - cuts[owner]
    prefix = grams[order][within < length[owner]]
    ends = np.concatenate([[0], np.cumsum(length)])
    place = mix(grams ^ np.uint64(0xB175)) >> np.uint64(54)
    parity = np.bincount(owner * 1024 + place.astype(np.int64), minlength=len(texts) * 1024) & 1
    bits = np.packbits(parity.astype(np.uint8).reshape(len(texts), 1024), axis=1).view(np.int64)
    return {
        "n_shingles": pa.array(n),
        "set_id": pa.array(_set_ids(grams, cuts)),
        "group_id": pa.array(mix(_sums(mix(prefix + np.uint64(1)), ends) + n.astype(np.uint64)).view(np.int64)),
        "prefix": _lists(prefix, ends),
        "bits": _lists(bits.reshape(-1), np.arange(len(texts) + 1) * BITMAP_WORDS),
    }


def _text_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' sets chunk by chunk: that of a chunk's text i is grams[cuts[i]:cuts[i + 1]]."""
    for texts in chunks(column):
        owner, grams, _ = _sets(texts, size)
        yield grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def _set_rows(column: pa.Array, size: int) -> dict[str, pa.Array]:
    ids = [_set_ids(grams, cuts) for grams, cuts in _text_sets(column, size)]
    return {"set_id": pa.array(np.concatenate([np.zeros(0, np.int64), *ids])), "text": column}


def _sets_by_id(ids: pa.Array, column: pa.Array, size: int) -> dict[int, np.ndarray]:
    """The set of each id's text; an id's texts have one set, which is made once."""
    once, first = np.unique(ids.to_numpy(), return_index=True)
    sets = (grams[a:b] for grams, cuts in _text_sets(column.take(pa.array(first)), size) for a, b in zip(cuts[:-1], cuts[1:]))
    return dict(zip(once.tolist(), sets))


def _verified(pairs: DataFrame, df: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose exact sets are similar enough.

    One text of each set in these pairs is shuffled, and its set made again where the pair meets:
    a text takes less than half the room of its shingles.
    """
    pairs = stored(pairs, "pairs")
    involved = maybe_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
    texts = map_texts(df, text, [], SETS, lambda column: _set_rows(column, size)).join(involved, "set_id", "left_semi")
    texts = stored(texts.groupBy("set_id").agg(F.first("text").alias("text")), "texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, PAIRS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, PAIRS_AT_ONCE)):
            a, b, text_a, text_b = batch.columns
            left, right = _sets_by_id(a, text_a, size), _sets_by_id(b, text_b, size)
            linked = []
            for x, y in zip(a.to_pylist(), b.to_pylist()):
                x, y = left[x], right[y]
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    left, right = (texts.select(F.col("set_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _difference(x: str, y: str):
    """At least so many shingles are in one of the two sets only."""
    return sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in BITMAP), F.lit(0))


def _alike_in_size(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return (100 * n >= percent * m) & (100 * m >= percent * n)


def _may_link(x: str, y: str, percent: int) -> Column:
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return _alike_in_size(n, m, percent) & ((100 + percent) * _difference(x, y) <= (100 - percent) * (n + m))


def link_sets(df: DataFrame, text: str, planned: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_id, root) of the sets with links; ``planned`` has PLAN for each text."""
    members = stored(
        planned.where("n_shingles > 0").groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("group_id", "n_shingles", "bits"))), "members"
    )
    bitmaps = members.select("set_id", F.col("n_shingles").alias("n"), *(F.col("bits")[i].alias(b) for i, b in enumerate(BITMAP)))
    groups = planned.where("n_shingles > 0").select("group_id", F.explode("prefix").alias("gram"))
    shared = maybe_broadcast(groups.groupBy("gram").agg(F.min("group_id").alias("l"), F.max("group_id").alias("h")).where("l <> h").select("gram"))
    crowded = members.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1").select("group_id", F.col("group_id").alias("gram"))
    met = groups.join(shared, "gram").select("group_id", "gram").distinct().unionAll(crowded)
    places = stored(met.join(members.select("group_id", "set_id", F.col("n_shingles").alias("n")), "group_id").select("gram", "set_id", "n"), "places")
    pivots = places.groupBy("gram").agg(*(F.min(F.struct(F.xxhash64("set_id", F.lit(k)), "set_id", "n")).alias(f"b{k}") for k in range(PIVOTS)))
    pivots = pivots.select("gram", F.explode(F.array_distinct(F.array(*(F.struct(f"b{k}.set_id", f"b{k}.n") for k in range(PIVOTS))))).alias("p"))
    pivots = pivots.select("gram", F.col("p.set_id").alias("b"), F.col("p.n").alias("m"))

    stars = places.join(pivots, "gram").where((F.col("set_id") != F.col("b")) & _alike_in_size(F.col("n"), F.col("m"), percent))
    stars = stars.select(F.col("set_id").alias("a"), "b").distinct()
    x, y = bitmaps.alias("x"), bitmaps.alias("y")
    near = stars.join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id")).where(_may_link("x", "y", percent))
    near = near.select("a", "b", _difference("x", "y").alias("d"))
    closest = near.groupBy("a").agg(F.min(F.struct("d", "b")).alias("s")).select("a", "s.b")
    lowest = near.groupBy("a").agg(F.min("b").alias("b"))  # joins the pivots' own components
    best = closest.unionAll(lowest).distinct()
    links = stored(_verified(best, df, text, size, percent), "links")
    roots = components(links).withColumnRenamed("node", "set_id")

    rooted = places.drop("n").join(roots, "set_id", "left").select("gram", "set_id", F.coalesce("root", "set_id").alias("root"))
    mixed = rooted.groupBy("gram").agg(F.min(F.struct("set_id", "root")).alias("s"), F.min("root").alias("l"), F.max("root").alias("h"))
    mixed = mixed.where("l <> h").select("gram", F.col("s.root").alias("main"))
    open_places = stored(rooted.join(mixed, "gram").join(bitmaps, "set_id"), "open")
    x, y = open_places.where("root <> main").alias("x"), open_places.alias("y")
    across = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.root") != F.col("y.root")) & _may_link("x", "y", percent))
    pairs = across.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    more = _verified(pairs, df, text, size, percent)
    return components(links.unionAll(more)).withColumnRenamed("node", "set_id")


def _planned(df: DataFrame, text: str, keep: list[str], size: int, percent: int) -> DataFrame:
    sent = df.sparkSession.sparkContext.broadcast(word_counts(df, text))

    def plan(column: pa.Array) -> dict:
        parts = [_plan(texts, size, percent, sent.value) for texts in chunks(column)]
        return {f: pa.chunked_array([p[f] for p in parts]).combine_chunks() for f in PLAN.names}

    return stored(map_texts(df, text, keep, PLAN, plan), "planned")


def near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row.

    Words are runs without white space, compared without regard to A-Z's case; a text of fewer
    than ``size`` words is one shingle. Two rows link when their sets' Jaccard similarity is
    ``percent`` per cent or more, and a component's id is its smallest key. Null and empty texts
    link with nothing. Rows without a key take part, and only a component of such rows has no id.
    """
    planned = _planned(df, text, [key], size, percent)
    roots = link_sets(df, text, planned, size, percent)
    rows = planned.where("n_shingles > 0").select(key, "n_shingles", "set_id").join(roots, "set_id", "left")
    rows = rows.select(key, "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = rows.groupBy("root").agg(F.min(key).alias("component_id"))
    empty = planned.where("n_shingles = 0").select(key, "n_shingles", F.col(key).alias("component_id"))
    return rows.join(least, "root").select(key, "n_shingles", "component_id").unionAll(empty)


def drop_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows with all their columns, but of each component only one with the smallest key."""
    planned = _planned(df, text, [key], size, percent)
    roots = link_sets(df, text, planned, size, percent)
    sets = planned.where("n_shingles > 0").groupBy("set_id").agg(F.count("*").alias("n"), F.min(key).alias("key"))
    sets = sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    kept = sets.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "set_id")).alias("kept"), F.sum("n").alias("n"))
    crowded = sets.select("set_id", "root").join(kept.where("n > 1"), "root")
    crowded = stored(crowded.select(F.col("set_id").alias("_set"), (F.col("kept.set_id") == F.col("set_id")).alias("_kept"), F.col("kept.key").alias("_key")), "crowded")

    with_set = map_texts(df, text, df.columns, T.StructType([T.StructField("_set", LONG)]), lambda column: {"_set": _set_rows(column, size)["set_id"]})
    marked = with_set.join(maybe_broadcast(crowded), "_set", "left")
    alone = marked.where("_kept IS NULL").select(*df.columns)
    one = marked.where(F.col("_kept") & F.col(key).eqNullSafe(F.col("_key"))).dropDuplicates(["_set"]).select(*df.columns)
    return alone.unionAll(one)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document, linked at 90 % of three-word shingles."""
    return near_copies(load(spark, data_dir, "documents"), size=3, percent=90)
