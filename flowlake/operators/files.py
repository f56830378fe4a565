"""Export-file bookkeeping: announced versus delivered rows, and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import col
from flowlake.sources.export_lines import data_line_counts


def latest_announcements(capture_files: DataFrame) -> DataFrame:
    """Per file: the file_format and claimed_rows of its latest announcement (by delivered_at)."""
    return capture_files.groupBy("file_id").agg(
        F.max_by(F.struct("file_format", "claimed_rows"), F.col("delivered_at")).alias("_last")
    ).select("file_id", F.col("_last.file_format").alias("file_format"),
             F.col("_last.claimed_rows").alias("claimed_rows"))


def manifest_reconciliation(capture_files: DataFrame, flows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per announced file: claimed rows, rows actually delivered, and whether they match.

    Parquet files count their flow rows; CSV files count data lines (header,
    blank and repeated header lines excluded). Repeated rows count each time.
    """
    latest = latest_announcements(capture_files)
    parquet_rows = flows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_pq"))
    csv_rows = data_line_counts(lines).withColumnRenamed("actual_rows", "_csv")
    j = latest.join(parquet_rows, "file_id", "left").join(csv_rows, "file_id", "left")
    actual = F.when(F.col("file_format") == "csv", F.coalesce(F.col("_csv"), F.lit(0))).otherwise(
        F.coalesce(F.col("_pq"), F.lit(0))).cast("bigint")
    out = j.select("file_id", "file_format", F.col("claimed_rows").cast("bigint"), actual.alias("actual_rows"))
    return out.withColumn("matches", F.when(F.col("claimed_rows").isNotNull(),
                                            F.col("claimed_rows") == F.col("actual_rows")))


def redelivered_files(capture_files: DataFrame) -> DataFrame:
    """Files announced more than once: announcements, verbatim repeats, first and last delivery.

    Identical announcements are merged first (null equals null), then counted per file.
    """
    distinct_rows = capture_files.groupBy(*[col(c) for c in capture_files.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))
    per = distinct_rows.groupBy("file_id").agg(
        F.sum("_copies").alias("announcements"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )
    return per.where(F.col("announcements") > 1).select(
        "file_id", F.col("announcements").cast("bigint"),
        (F.col("announcements") - F.col("_distinct")).cast("bigint").alias("verbatim_repeats"),
        "first_delivered", "last_delivered")
