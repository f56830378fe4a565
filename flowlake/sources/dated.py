"""Flow tables partitioned by UTC flow date, of which a change rewrites only the dates that it touches.

Rows to write back are checkpointed first, as they come from the files that
they replace. Spark writes the new files beside the table and swaps them in at
the end, date by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlake.functions.columns import utc_date
from flowlake.sources.layers import write_layer
from flowlake.storage import if_written


def read_dates(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's rows with their flow_date; None if nothing was written yet."""
    return if_written(lambda: spark.read.parquet(root))


def add_exports(root: str, rows: DataFrame, files: DataFrame) -> None:
    """Append the rows of some exports, listed by file_id, to their dates. Every export leaves files of its own."""
    numbered = files.select("file_id", (F.row_number().over(Window.orderBy("file_id")) - 1).alias("task")).checkpoint()  # one row for each export
    dated = rows.join(F.broadcast(numbered), "file_id").withColumn("flow_date", utc_date(F.col("flow_start")))
    apart = dated.select(*rows.columns, "flow_date", "task").repartitionById(max(1, numbered.count()), F.col("task").cast("int")).drop("task")
    apart.write.mode("append").partitionBy("flow_date").parquet(root)


def replace_dates(root: str, rows: DataFrame) -> None:
    """Put rows in place of all that their dates held."""
    dated = rows.withColumn("flow_date", utc_date(F.col("flow_start"))).checkpoint()
    write_layer(dated, root, partition_by=["flow_date"], replace_partitions_only=True)


def _files(table: DataFrame) -> DataFrame:
    """Rows, files and bytes of each date. Reads no column of the data."""
    files = table.groupBy("flow_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"))
    return files.groupBy("flow_date").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"))


def compact(spark: SparkSession, root: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each date into as few as the target size allows.

    Returns flow_date, rows, files_before and files_after. A date that has no
    more files than it needs is left alone, so compacting again rewrites nothing.
    """
    table = spark.read.parquet(root)
    before = _files(table).withColumn("parts", F.ceil(F.col("size") / target_bytes)).checkpoint()
    split = {r.flow_date: r.parts for r in before.where("files > parts").collect()}  # one row for each date
    if split:
        days = spark.createDataFrame(list(split.items()), "day date, parts long")
        rows = table.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")).where(_on(list(split)))
        rows = rows.join(F.broadcast(days), F.col("flow_date").eqNullSafe(F.col("day")))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.select(*table.columns, F.pmod("place", "parts").alias("part")).checkpoint().repartition(tasks, "flow_date", "part")
        dealt.drop("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flow_date").parquet(root)
    after = _files(spark.read.parquet(root)).select(F.col("flow_date").alias("day"), "rows", F.col("files").alias("files_after"))
    return before.drop("rows").join(after, F.col("flow_date").eqNullSafe(F.col("day"))).select(
        "flow_date", "rows", F.col("files").alias("files_before"), "files_after")


def _on(days: list[dt.date | None]) -> Column:
    """A filter for some dates, null among them, by which Spark skips the other dates' files."""
    named = F.col("flow_date").isin([d for d in days if d is not None])
    return named | F.col("flow_date").isNull() if None in days else named


def on_dates(table: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of the dates that `days`, a column of dates, lists."""
    return table.where(_on([r[0] for r in days.distinct().collect()]))
