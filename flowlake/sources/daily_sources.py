"""Daily summaries of who sent traffic, small enough to keep for good and to combine over any range of days.

A summary holds two HyperLogLog sketches: of all sources and of the attacking
ones. Sketches of the same flows merge into themselves, so adding an export
again, or again after a stop, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions.columns import is_attack, utc_date
from flowlake.sources.layers import write_layer
from flowlake.storage import if_written

SUMMARY = "flow_date date, sources binary, attack_sources binary"
PRECISION = 14  # bits: 16 KB for a sketch at most, and a standard error of 0.8%


def summarise(flows: DataFrame) -> DataFrame:
    """One row for each UTC date of flow_start, in the columns of SUMMARY."""
    attacker = F.when(is_attack(F.col("label")), F.col("src_ip"))
    return flows.groupBy(utc_date(F.col("flow_start")).alias("flow_date")).agg(
        F.hll_sketch_agg("src_ip", PRECISION).alias("sources"), F.hll_sketch_agg(attacker, PRECISION).alias("attack_sources"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def add_flows(spark: SparkSession, path: str, flows: DataFrame) -> None:
    """Bring the stored summaries up to date with new flows; only the dates on which these start are rewritten."""
    rows = summarise(flows).checkpoint()
    held = if_written(lambda: read_summaries(spark, path))
    if held is not None:
        rows = rows.unionByName(held.join(rows.select("flow_date"), "flow_date", "left_semi"))
    merged = rows.groupBy("flow_date").agg(*[F.hll_union_agg(c).alias(c) for c in ("sources", "attack_sources")])
    write_layer(merged.checkpoint(), path, partition_by=["flow_date"], replace_partitions_only=True)


def sources_in_periods(summaries: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct sources in the given numbers of days up to each summarised date, that date included."""
    ends = summaries.select(F.col("flow_date").alias("last_day"))
    covered = summaries.withColumn("days", F.explode(F.array(*map(F.lit, periods)))).withColumn(
        "last_day", F.explode(F.sequence("flow_date", F.date_add("flow_date", F.col("days") - 1))))
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("bigint").alias(c)
    return covered.join(ends, "last_day").groupBy("last_day", "days").agg(estimate("sources"), estimate("attack_sources"))
