"""Exact deduplication: documents with identical texts, found without gathering a group.

A digest that occurs once has no copy, so digests are counted first and only
the texts behind repeated ones are compared. These copies are merged in three
steps, and every step groups by the full text next to its digest, so that two
texts with one digest never merge:

1. each task merges the copies that it reads (partial aggregation);
2. groups are merged per salt, so that a text with millions of copies is
   spread over many tasks;
3. the salts' winners, a few rows for each text, are combined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.rows import spread, texts
from flowlake.sizing import row_count_at_most

SALTS = 16
LISTED = 500_000  # repeated digests, about 50 MB, that are sent to every task


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _merge(rows: DataFrame, salts: int, carry: bool) -> DataFrame:
    """One row per text: digest, text, keep_id, group_size and, with carry, the kept row's other columns."""
    # A struct is never null, so a group without any id keeps a row, too.
    kept = [F.max_by("row", F.struct("doc_id")).alias("row")] if carry else []
    salted = rows.groupBy("digest", "text", spread("doc_id", salts).alias("salt")).agg(
        F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"), *kept)
    return salted.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"), *kept)


def _repeated(rows: DataFrame) -> DataFrame | None:
    """The digests that occur more than once, for a broadcast; None if they are too many for one."""
    found = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest").checkpoint()
    return F.broadcast(found) if row_count_at_most(found, LISTED) else None


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each document with the group of its text: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when identical, byte for byte; a null text is empty. Of
    equal texts the one with the largest id is kept. Rows that repeat an id are
    counted and returned each. An id may be null; it is kept only when no
    equal text has an id. An empty table gives no rows.
    """
    rows = texts(docs, id_col, text_col).withColumn("digest", digest(F.col("text")))
    repeated = _repeated(rows.select("digest"))
    groups = _merge(rows if repeated is None else rows.join(repeated, "digest", "left_semi"), salts, carry=False)
    # The groups are read twice below; without their texts they are small.
    found = groups.select("digest", "keep_id", "group_size").checkpoint()
    shared = found.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count()
    # Where each digest stands for one text, it finds the document's group; else the text must match, too.
    joined = rows.join(groups, ["digest", "text"], "left") if shared else rows.drop("text").join(found, "digest", "left")
    alone = F.col("group_size").isNull()
    joined = joined.withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")))
    return joined.select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The documents without exact copies, all columns kept; of equal texts the row with the largest id stays.

    The kept row travels with its group, so no join brings it back. Repeated
    rows count as copies. Texts that are null stay null and count as empty.
    """
    others = F.struct(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("columns"), F.col(text_col).isNull().alias("missing"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       others.alias("row")).withColumn("digest", sha256(F.col("text")))
    repeated = _repeated(rows.select("digest"))
    suspects = rows if repeated is None else rows.join(repeated, "digest", "left_semi")
    kept = _merge(suspects, salts, carry=True).select("text", "row")
    if repeated is not None:
        kept = kept.unionByName(rows.join(repeated, "digest", "left_anti").select("text", "row"))
    text = F.when(~F.col("row.missing"), F.col("text")).alias(text_col)
    return kept.select(*[text if c == text_col else F.col("row.columns")[c].alias(c) for c in docs.columns])
