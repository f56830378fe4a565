"""Analysts' label corrections: pick the winning correction, merge it into flows, audit sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import normalized_label
from flowlake.schema import ATTACK_LABEL

_KEYS = ["flow_id", "flow_start"]


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One row per (flow_id, flow_start): the correction with the latest corrected_at, ties to the larger id.

    An aggregation (max_by on the ordering pair), so it merges partially per task.
    """
    order = F.struct("corrected_at", "correction_id")
    return corrections.groupBy(*_KEYS).agg(
        F.max_by("new_label", order).alias("_new_label"),
        F.max(order).alias("_winner"),
    ).select(*_KEYS, "_new_label",
             F.col("_winner.corrected_at").alias("_corrected_at"),
             F.col("_winner.correction_id").alias("_correction_id"))


def apply_corrections(flows: DataFrame, corrections: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Every flow row, with label replaced by its winning correction's label (null included) and `corrected`.

    Rows matched by no correction keep their label; `corrected` is true exactly
    where a correction matches. Applying the same corrections twice changes nothing.
    With keep_provenance the winner's corrected_at and correction_id are kept,
    so a later batch can be merged against them.
    """
    winners = latest_corrections(corrections)
    joined = flows.join(winners, _KEYS, "left")
    matched = F.col("_correction_id").isNotNull()
    cols = [F.when(matched, F.col("_new_label")).otherwise(F.col("label")).alias("label")
            if c == "label" else F.col(c) for c in flows.columns if c != "corrected"]
    out = joined.select(*cols, matched.alias("_matched"), "_corrected_at", "_correction_id")
    if "corrected" in flows.columns:
        out = out.withColumn("corrected", F.col("_matched") | F.coalesce(F.col("corrected"), F.lit(False)))
    else:
        out = out.withColumn("corrected", F.col("_matched"))
    out = out.drop("_matched")
    if not keep_provenance:
        out = out.drop("_corrected_at", "_correction_id")
    return out


def merge_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge a new batch of corrections into a stored, already-corrected flow table.

    The stored table carries the winning correction's `_corrected_at` and
    `_correction_id`; a new correction replaces a row's label only when it is
    later (ties to the larger id), so batches can arrive in any order.
    """
    winners = latest_corrections(corrections).select(
        *_KEYS, F.col("_new_label").alias("_b_label"),
        F.col("_corrected_at").alias("_b_at"), F.col("_correction_id").alias("_b_id"))
    joined = stored.join(winners, _KEYS, "left")
    newer = F.col("_b_id").isNotNull() & (
        F.col("_correction_id").isNull()
        | (F.struct("_b_at", "_b_id") > F.struct("_corrected_at", "_correction_id")))
    repl = {
        "label": F.when(newer, F.col("_b_label")).otherwise(F.col("label")),
        "corrected": F.col("corrected") | F.col("_b_id").isNotNull(),
        "_corrected_at": F.when(newer, F.col("_b_at")).otherwise(F.col("_corrected_at")),
        "_correction_id": F.when(newer, F.col("_b_id")).otherwise(F.col("_correction_id")),
    }
    return joined.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in stored.columns])


def _is_ddos_loose(label: Column) -> Column:
    return F.coalesce(normalized_label(label) == F.lit(ATTACK_LABEL), F.lit(False))


def correction_audit(corrections: DataFrame, flows: DataFrame) -> DataFrame:
    """Per correction source: corrections, orphans, matched (correction, row) pairs and class changes.

    Flows are first reduced to one row per (flow_id, flow_start) with their
    row count and attack-row count, so the join never multiplies flow rows.
    """
    per_key = flows.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(_is_ddos_loose(F.col("label"))).alias("_ddos_rows"))
    j = corrections.join(per_key, _KEYS, "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    ddos_rows = F.coalesce(F.col("_ddos_rows"), F.lit(0))
    changes = F.when(_is_ddos_loose(F.col("new_label")), rows - ddos_rows).otherwise(ddos_rows)
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(F.col("_rows").isNull()).alias("orphans"),
        F.sum(rows).cast("bigint").alias("matched_rows"),
        F.sum(changes).cast("bigint").alias("class_changes"),
    )
