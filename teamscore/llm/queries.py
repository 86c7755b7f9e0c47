"""The operators applied to the tables of an archive folder: ``(spark, path) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (balanced_shards, near_duplicates, piece_encoding, quality_rules, reference_factors, repeated_passages, similar_vectors,
               source_divergence, text_likelihood, toxicity, web_archives, window_packing)
from .scratch import new_folder
from .word_ids import tokenizer_folder


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table of an archive folder."""
    # Python workers on this machine find the package where the driver program found it;
    # on a cluster, submit it with --py-files.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{path}/{table}.parquet")


def passages_removed(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the passages of 200 bytes that occur elsewhere too."""
    return repeated_passages.digest(repeated_passages.remove_repeats(read_table(spark, path, "documents")))


def packed_windows(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into windows of 2048 token ids."""
    tokenizer = os.path.join(tokenizer_folder(), "word_bpe_49k.json")
    return window_packing.digest(window_packing.pack(read_table(spark, path, "documents"), tokenizer))


def piece_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """All documents encoded to pieces and decoded again."""
    model = os.path.join(tokenizer_folder(), "piece_bpe_32k.model")
    back = piece_encoding.decode(piece_encoding.encode(read_table(spark, path, "documents"), model), model)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their shingles, weighted or not."""
    return near_duplicates.near_duplicates(read_table(spark, path, "documents"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = read_table(spark, path, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies together."""
    return balanced_shards.shard_documents(read_table(spark, path, "documents"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, read_table(spark, path, "labels")), "score")
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """All pages written to archive files and read back."""
    folder = new_folder(spark, "archives")
    folder = folder if "://" in folder else Path(folder).resolve().as_uri()
    records = web_archives.read(web_archives.write(read_table(spark, path, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_links(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of all embedding vectors with a cosine of at least 0.9."""
    return similar_vectors.link_vectors(read_table(spark, path, "embeddings"))


def text_scores(spark: SparkSession, path: str) -> DataFrame:
    """How probable every document is to a language model of nine tenths of them."""
    return text_likelihood.score_texts(read_table(spark, path, "documents"), os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken"))


def repeated_words_removed(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the passages of 35 words that occur elsewhere too."""
    return reference_factors.digest(reference_factors.remove_repeats(read_table(spark, path, "documents")))


def source_audit(spark: SparkSession, path: str) -> DataFrame:
    """How far each source's vocabulary lies from the others of its language, and its marked terms."""
    return source_divergence.audit_sources(read_table(spark, path, "documents"))
