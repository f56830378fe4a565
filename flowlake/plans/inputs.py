"""Load the input tables of a data directory (one parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators.clean import silver_from_flows, to_bronze
from flowlake.storage import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow records."""
    return table(spark, data_dir, "flow_records")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports, one row per line."""
    return table(spark, data_dir, "flow_export_lines")


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-file announcements."""
    return table(spark, data_dir, "capture_files")


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "label_corrections")


def ip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ip_blocks")


def port_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "port_services")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records without file id, export index and flow id."""
    return to_bronze(flows(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated flows, computed from the flow records on each use (the means run now)."""
    return silver_from_flows(flows(spark, data_dir))
