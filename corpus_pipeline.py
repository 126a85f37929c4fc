"""Raw documents to a clean, encoded training corpus.

Each stage takes the session, the documents that the stage before has kept, and the
folder of the input tables. Its result is written as Parquet and read again for the
next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.bpe import WORD_FILE, encode_texts
from tabforge.llm.contamination import drop_leaks
from tabforge.llm.line_dedup import drop_repeated_lines
from tabforge.llm.near_copies import drop_near_copies
from tabforge.llm.repetition import keep_unrepetitive
from tabforge.llm.tables import stored
from tabforge.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't too short or too repetitive."""
    return keep_unrepetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines repeated from earlier ones; those of repeated lines only go.

    The texts are stored before they are filtered: Spark would move the filter into the steps that
    make them and compute those again for every line.
    """
    found = stored(drop_repeated_lines(docs), "deduplicated")
    left = found.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids in place of the text, and the text that the ids decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents after all stages."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
