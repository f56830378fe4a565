"""Jobs over the tables of a data folder, each one operator on a whole table.

Every function takes (spark, data_dir) and returns a DataFrame. Tables are read
from <data_dir>/<name>.parquet. Tokenizers are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import chat, decontamination, exact_dedup, grammar, merkle, packing, pii, sharding, simhash, token_counts, toxicity, warc, whitening
from flowlake.llm.ordering import stored
from flowlake.storage import fresh_dir, table_path

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id; never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_path())


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards with equally many rows, equal texts together."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the texts: turns, loss mask and lengths."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, learned in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = chat.read_turns(text)
                loss = "".join(chat.unescape(text[place["from"]:place["to"]]) for place in learned)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)]],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat.format_conversations(conversations)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(describe, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal ones as revisits, and list what the archives hold."""
    pages = _table(spark, data_dir, "pages")
    path = fresh_dir(spark, "archives")
    warc.write_archives(pages, path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast(pages.schema["page_id"].dataType)
    return warc.read_archives(spark, path, payloads=False).where("problem IS NULL").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their SimHash fingerprint and group: three-word shingles, three bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which are over 1024 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_path(), limit=1024)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of their text and whether they stay."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def learn_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Model:
    """A model from the labelled documents that are not held out."""
    return toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that has not seen the held-out ones."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score(docs, learn_toxicity(spark, data_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the benchmark items that they quote."""
    return decontamination.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The key is the session's setting spark.flowlake.pseudonym.key: whoever knows it can undo the pseudonyms, and runs with
    the same key give the same ones. Where none is set, a random key is drawn for this run and not kept.
    """
    key = spark.conf.get("spark.flowlake.pseudonym.key", None) or secrets.token_hex(32)
    return pii.pseudonymise(_table(spark, data_dir, "documents"), key)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the digest of the whole table, and show that changed texts no longer fit it.

    For one document in five the leaf is taken again with the text's A-Z in lower case, as if it had been tampered with.
    """
    def leaf(text: Column) -> Column:
        return merkle.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(held_out(F.col("doc_id")), leaf(lowered))
    leaves = _table(spark, data_dir, "documents").select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proved = merkle.prove(stored(leaves, "leaves")).withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids, each ended by id 2, and describe what the files give back."""
    path = fresh_dir(spark, "token-ids")
    grammar.write_ids(_table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=2)
    return grammar.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whose entries are finite numbers, rounded to 1/64 and whitened to 16 components."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = _table(spark, data_dir, "embeddings").where(F.forall("embedding", finite))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    whitened = whitening.whiten(rows.select("vec_id", steps.alias("vector")))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
