"""Number rows across the cluster in the order of their keys, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.rows import partitions
from flowlake.storage import fresh_dir

_PART_BITS = 33  # Spark's growing ids hold the task above this bit and the row's place in the task below it


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the shared scratch folder and read back: later steps neither repeat nor lose the work."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_parts(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to tasks by ranges of their keys and sort each task's; rows with equal keys may be divided between tasks.

    Spark reads the rows once before that, to choose the ranges.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    return tied.repartitionByRange(partitions(df), *keys, "_tie").sortWithinPartitions(*keys, "_tie").drop("_tie")


def numbered(df: DataFrame, group: str, *keys: str) -> DataFrame:
    """Add `pos`, a row's place in its group from 0 in the order of the keys, and `total`, the group's number of rows.

    Nulls come first. Rows that are equal in all keys get places next to each other. Null groups are not allowed.
    """
    rows = sorted_parts(df, group, *keys).withColumn("_at", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("_part", F.shiftright("_at", _PART_BITS)), "ordered")
    runs = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    own = Window.partitionBy(group)
    before = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(own).alias("total"))
    placed = rows.join(runs, [group, "_part"])
    pos: Column = F.col("_at") - F.col("_first") + F.col("_before")
    return placed.select(*df.columns, pos.alias("pos"), "total")
