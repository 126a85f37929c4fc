"""A Merkle tree over a table's rows, with each row's proof of membership.

Rows are the leaves of one binary tree per group, in the order of their keys; the groups'
roots are the leaves of one more tree, whose root stands for the whole table. Trees are
built from aligned blocks of leaves, so a group of any size is spread over many tasks.

Proofs are found by pointer jumping. At first every node holds its own sibling, the way to
its parent. A join with the node that a pointer leads to appends that node's siblings and
doubles the distance, so all leaves reach their root after as many joins as the tree's
height has binary digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.operators.ordering import number_rows
from tabforge.session import maybe_broadcast
from tabforge.sources.tables import load

#: Levels built at once; a block holds two to this power of leaves.
STEP = 8
#: Most nodes that are broadcast to meet the leaves.
SENT_NODES = 50_000

MADE = ["leaf", "subroot", "root", "proof"]


def row_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it; nulls are a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the stored one if either was changed."""
    def up(node: Column, step: Column) -> Column:
        return F.sha2(F.when(step["before"], F.concat(step["hash"], node)).otherwise(F.concat(node, step["hash"])), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def _sibling(layer: Column, i: Column) -> Column:
    """The other node of the pair; the last of an odd number has none, which is an empty text."""
    return F.coalesce(F.get(layer, i + 1 - 2 * (i % 2)), F.lit(""))


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Aligned runs of nodes (tree, depth, pos, hash, row) of one level, with the layers built on them."""
    def layer_above(layers: Column, _: Column) -> Column:
        last = F.element_at(layers, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / 2).cast("int"))
        return F.concat(layers, F.array(F.transform(pairs, lambda i: F.sha2(F.concat(F.get(last, 2 * i), F.coalesce(F.get(last, 2 * i + 1), F.lit(""))), 256))))

    # By position alone, as rows may hold types without an order.
    run = F.array_sort(F.collect_list(F.struct("pos", "hash", "row")), lambda a, b: (a["pos"] - b["pos"]).cast("int")).alias("run")
    runs = nodes.groupBy("tree", "depth", F.shiftright("pos", STEP).alias("block")).agg(run)
    steps = F.slice(F.sequence(F.lit(0), F.lit(STEP)), F.lit(2), F.least(F.lit(STEP), F.col("depth") - level))
    return runs.withColumn("layers", F.aggregate(steps, F.array(F.transform("run", lambda x: x["hash"])), layer_above))


def _upper(blocks: DataFrame, level: int) -> DataFrame:
    """The nodes built above ``level``, each with its sibling: (tree, depth, level, pos, hash, up)."""
    layers = blocks.select("tree", "depth", "block", F.posexplode("layers").alias("step", "layer")).where("step > 0")
    # The topmost layer of a full block is one node, whose sibling stands in the next block.
    nodes = layers.select("tree", "depth", "block", "step", "layer", F.posexplode("layer").alias("i", "hash"))
    first = F.call_function("shiftleft", F.col("block"), F.lit(STEP) - F.col("step"))
    return nodes.select("tree", "depth", (F.col("step") + level).alias("level"), (first + F.col("i")).alias("pos"), "hash", F.array(_sibling(F.col("layer"), F.col("i"))).alias("up"))


def _jump(nodes: DataFrame, ahead: DataFrame, distance: int) -> DataFrame:
    """Append to the siblings in ``up`` those of the node ``distance`` levels higher, if it has any."""
    to = ahead.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("pos").alias("_pos"), F.col("up").alias("_up"))
    meet = (F.col("tree") == F.col("_tree")) & (F.col("level") + distance == F.col("_level")) & (F.shiftright("pos", distance) == F.col("_pos"))
    small = to.limit(SENT_NODES + 1).count() <= SENT_NODES
    joined = nodes.join(F.broadcast(to) if small else to, meet, "left")
    return joined.withColumn("up", F.when(F.col("_up").isNull(), F.col("up")).otherwise(F.concat("up", "_up"))).drop("_tree", "_level", "_pos", "_up")


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves (tree, depth, pos, hash, row) with all siblings on their way up, and (tree, hash) of the roots."""
    height = leaves.agg(F.max("depth")).first()[0] or 0
    bottom = blocks = stored(_blocks(leaves, 0), "merkle")
    layers = [_upper(blocks, 0)]
    for level in range(STEP, height, STEP):
        tops = layers[-1].where((F.col("level") == level) & (F.col("depth") > level)).select("tree", "depth", "pos", "hash", F.lit(None).cast("int").alias("row"))
        blocks = stored(_blocks(tops, level), "merkle")
        # A block's layer 0 is the layer below's top one, now beside its siblings.
        beside = blocks.select("tree", "depth", F.lit(level).alias("level"), F.posexplode("run").alias("i", "x"), F.col("layers")[0].alias("layer"))
        layers[-1] = layers[-1].where((F.col("level") < level) | (F.col("depth") == level))
        layers.append(beside.select("tree", "depth", "level", "x.pos", "x.hash", F.array(_sibling(F.col("layer"), F.col("i"))).alias("up")))
        layers.append(_upper(blocks, level))
    upper = layers[0]
    for more in layers[1:]:
        upper = upper.unionByName(more)
    upper = stored(upper, "merkle")

    at = bottom.select("tree", "depth", F.col("layers")[0].alias("layer"), F.posexplode("run").alias("i", "x"))
    below = at.select("tree", "depth", F.lit(0).alias("level"), "x.pos", "x.hash", "x.row", F.when(F.col("depth") > 0, F.array(_sibling(F.col("layer"), F.col("i")))).otherwise(F.array().cast("array<string>")).alias("up"))
    alone = below.where("depth = 0").select("tree", "hash")
    roots = upper.where("level = depth").select("tree", "hash").unionByName(alone)
    pointers, distance = upper.where("level < depth").drop("hash"), 1
    while distance < height:
        near = F.col("level") % (2 * distance) == distance
        below = _jump(below, pointers.where(F.col("level") == distance), distance)
        if 2 * distance < height:
            pointers = stored(_jump(pointers.where(F.col("level") % (2 * distance) == 0), pointers.where(near), distance), "merkle")
        distance *= 2
    return below, roots


def _height(leaves: str) -> Column:
    """Levels above so many leaves: the binary digits of their number less one."""
    return F.when(F.col(leaves) > 1, F.length(F.bin(F.col(leaves) - 1))).otherwise(0).cast("int")


def merkle_manifest(df: DataFrame, key: str = "doc_id", group: str = "lang", columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of every row with its place in the tree.

    ``leaf`` is the hash of ``columns`` (all by default), ``subroot`` that of the row's group,
    ``root`` that of the table. ``proof`` lists the siblings on the way from the leaf to the root:
    ``hash`` (empty for a node without a sibling) and ``before``, whether it comes first. Groups
    and keys ascend, nulls first; rows with equal keys ascend by hash. A null is a value of its
    own, unlike an empty text. Columns named as a result give way to it.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in MADE]
    # The hashes are stored first, so that sorting doesn't read the rows themselves.
    hashes = stored(df.select(F.col(group).alias("g"), F.col(key).alias("k"), row_hash(columns or df.columns).alias("hash"), F.struct(F.lit(0).alias("_"), *keep).alias("row")), "leaves")
    numbered = number_rows(hashes, [F.col("g").asc_nulls_first(), F.col("k").asc_nulls_first(), F.col("hash")], "no")
    groups = numbered.groupBy("g").agg(F.min("no").alias("tree"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.withColumn("depth", _height("n")), "groups")
    near = maybe_broadcast(groups.select(F.col("g").alias("_g"), "tree", "depth"))
    leaves = numbered.join(near, F.col("g").eqNullSafe(F.col("_g"))).select("tree", "depth", (F.col("no") - F.col("tree")).alias("pos"), "hash", "row")
    rows, subroots = _trees(leaves)

    subroots = stored(subroots, "subroots")
    height = max(0, subroots.count() - 1).bit_length()
    ranked = number_rows(subroots.withColumnRenamed("tree", "row"), ["row"], "pos")
    tops, roots = _trees(ranked.select(F.lit(0).cast("long").alias("tree"), F.lit(height).alias("depth"), "pos", "hash", "row"))
    root = roots.first()
    tops = tops.select(F.col("row").alias("_tree"), F.col("hash").alias("subroot"), F.lit(root and root["hash"]).cast("string").alias("root"), F.col("pos").alias("_pos"), F.col("up").alias("_up"))
    tops = maybe_broadcast(stored(tops, "tops"))

    def sides(up: str, pos: str) -> Column:
        return F.transform(up, lambda h, i: F.struct(h.alias("hash"), (F.call_function("shiftright", F.col(pos), i) % 2 == 1).alias("before")))

    made = rows.join(tops, F.col("tree") == F.col("_tree"))
    return made.select(*[F.col("row")[c].alias(c) for c in keep], F.col("hash").alias("leaf"), "subroot", "root", F.concat(sides("up", "pos"), sides("_up", "_pos")).alias("proof"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked against changed copies.

    One document in seven, by a hash of its id, is checked with a length that is off by one:
    its proof must then lead to another root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    documents = load(spark, data_dir, "documents").select(*columns)
    seen = documents.withColumn("seen", row_hash([changed if c == "n_chars" else c for c in columns]))
    made = merkle_manifest(seen, columns=columns, keep=["doc_id", "seen"]).withColumn("folded_root", folded("seen", F.col("proof")))
    proof = F.sha2(F.array_join(F.transform("proof", lambda x: x["hash"]), ""), 256)
    return made.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
