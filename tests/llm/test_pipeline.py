"""The corpus pipeline from end to end, on documents made up for this test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghiklmnoprstu", k=pick.randrange(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    shared = "\n".join(prose(s, 20) for s in range(5))
    long = "\n".join(prose(1000 + s, 12) for s in range(400))
    item = prose(77, 40)
    texts = {
        1: prose(1001, 200),
        2: long + "\n" + shared,
        3: prose(1003, 120) + "\n" + shared + "\n" + prose(1004, 90),  # loses the shared lines
        4: prose(1001, 200) + " more",  # a near copy of 1
        5: prose(1005, 90) + " " + item + " " + prose(1006, 90),  # holds a benchmark item
        6: "too short",
        7: "again and again " * 80,
        8: "",
        9: None,
    }
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_all_stages(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == {1, 2, 3, 4, 5}
    deduplicated = kept["line dedup"]
    assert deduplicated[2].text == texts[2]
    assert deduplicated[3].text == texts[3].split("\n")[0] + "\n" + texts[3].split("\n")[-1]
    assert all(r.n_chars == len(r.text) for r in deduplicated.values())
    assert set(kept["near duplicates"]) == {1, 2, 3, 5}
    assert set(kept["benchmark decontamination"]) == {1, 2, 3}
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == {1, 2, 3}
