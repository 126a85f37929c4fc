"""The manifest against a tree built in plain Python, on small rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabforge.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf on its way up (empty where a node has none)."""
    proofs: list[list[str]] = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, below in enumerate(under):
            other = i + 1 if i % 2 == 0 else i - 1
            for k in below:
                proofs[k].append(nodes[other] if other < len(nodes) else "")
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # One group is higher than a block, one has a single row; keys and texts may be null or repeat.
    large = [(i * 3, "en", f"text é {i}") for i in range(600)]
    return [*large, (5, None, "a"), (7, None, None), (1, "fr", ""), (None, "de", "x"), (4, "de", None), (4, "de", "twice"), (4, "de", "twice")]


def test_every_proof_leads_to_the_root(spark, rows):
    want = {}
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, g or ""))
    made = {}
    for g in groups:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        made[g] = (own, *tree([leaf(r) for r in own]))
    root, above = tree([made[g][1] for g in groups])
    for g, up in zip(groups, above):
        own, subroot, proofs = made[g]
        for row, proof in zip(own, proofs):
            want.setdefault(leaf(row), []).append((subroot, root, [*proof, *up]))

    df = spark.createDataFrame([(*r, "clash", {"a": 1}) for r in rows], "doc_id long, lang string, text string, root string, more map<string,int>").repartition(5)
    found = manifest.merkle_manifest(df, columns=COLUMNS)
    assert found.columns == ["doc_id", "lang", "text", "more", "leaf", "subroot", "root", "proof"]
    got: dict = {}
    for r in found.withColumn("end", manifest.folded("leaf", F.col("proof"))).collect():
        assert r.end == root
        assert r.leaf == leaf((r.doc_id, r.lang, r.text))
        got.setdefault(r.leaf, []).append((r.subroot, r.root, [x["hash"] for x in r.proof]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_a_changed_row_misses_the_root(spark, rows):
    df = spark.createDataFrame(rows[:9], "doc_id long, lang string, text string")
    changed = df.withColumn("seen", manifest.row_hash(["doc_id", "lang", F.concat("text", F.lit("!"))]))
    found = manifest.merkle_manifest(changed, columns=COLUMNS, keep=["seen"])
    assert found.where(manifest.folded("seen", F.col("proof")) == F.col("root")).count() == 0


def test_nothing_and_a_single_row(spark, rows):
    schema = "doc_id long, lang string, text string"
    assert manifest.merkle_manifest(spark.createDataFrame([], schema)).count() == 0
    one = manifest.merkle_manifest(spark.createDataFrame(rows[:1], schema)).first()
    assert one.leaf == one.subroot == one.root == leaf(rows[0]) and one.proof == []
