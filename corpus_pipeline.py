"""From raw documents to training sequences: clean, deduplicate, decontaminate and pack a corpus.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with all their columns; the last one returns packed pieces. Stages are
stored one after another, so a failed run loses one stage, and each stage works
on what the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import decontamination, exact_dedup, packing, queries, simhash, toxicity
from flowlake.storage import fresh_dir, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.keep_harmless(docs, queries.learn_toxicity(spark, data_dir, docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group: three-word shingles, at most three differing bits.

    Documents are told apart by id and text, so ids may be null or repeat. The smallest id stays.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), text_hash.alias("kept_hash"))
    kept = simhash.near_duplicates(docs.select("text", key.alias("key")), words=3, max_bits=3, id_col="key").select("component_id.*").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["kept_hash"]), "left_semi")


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.drop_quoting(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each stored as Parquet under the checkpoint directory."""
    root = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
