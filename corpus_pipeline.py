"""Preparing a document collection for training: from raw documents to packed token windows.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame;
every step but the last keeps the columns of ``documents``. ``run`` writes each
step's result as a table and gives it to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from teamscore.llm import near_duplicates, quality_rules, repeated_passages, toxicity, window_packing
from teamscore.llm.queries import read_table
from teamscore.llm.scratch import save
from teamscore.llm.word_ids import tokenizer_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying documents."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    kept = quality_rules.judge(keyed.select("row_key", "text", "lang", "source")).where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, as a ``doc_id`` may be null or occur twice.
    """
    keyed = save(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur more than once, with letters that a cut splits."""
    cut = repeated_passages.remove_repeats(docs)
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # marks half letters
    text = F.when(F.size("removed") > 0, F.replace(text, F.lit("\ufffd"), F.lit(""))).otherwise(text)
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 2048."""
    return window_packing.pack(docs, os.path.join(tokenizer_folder(), "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of an archive folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = save(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
