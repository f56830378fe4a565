"""Jobs that write stored tables, as (spark, data_dir) entry points.

Each takes an optional `out_root` URI for its outputs; without one, a fresh
folder under the session's checkpoint directory is used, so every call starts
from an empty location on shared storage. Each returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.columns import utc_date
from flowlake.operators import clean, corrections, models
from flowlake.operators.enrichment import label_drift
from flowlake.operators.reports import combined_report_aggregate, compare_reports, gold_report_tables, require_report_columns
from flowlake.plans import inputs
from flowlake.plans.refresh import (LayerPaths, build_gold, gold_row_counts, input_fingerprint, read_gold_rows, rebuild_gold,
                                    refresh, refresh_layers, write_committed)
from flowlake.schema import BRONZE_SCHEMA, ColumnRoles
from flowlake.sources import dated
from flowlake.sources import export_lines as lines_src
from flowlake.sources.layers import committed_layer, read_commit, read_layer, write_layer
from flowlake.storage import fresh_dir, if_written, table_path


def _root(spark: SparkSession, out_root: str | None, purpose: str) -> str:
    return out_root or fresh_dir(spark, purpose)


def bronze_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Parse every CSV export into typed bronze rows and write the bronze layer; return it."""
    paths = LayerPaths(_root(spark, out_root, "bronze"))
    lines = inputs.export_lines(spark, data_dir)
    bronze = lines_src.bronze_from_export_lines(lines)
    write_committed(spark, paths.root, "bronze", bronze, paths.bronze,
                    input_fingerprint(spark, table_path(data_dir, "flow_export_lines")), fmt)
    return committed_layer(spark, paths.root, "bronze", paths.bronze)


def _write_bronze_from_flows(spark: SparkSession, data_dir: str, paths: LayerPaths, fmt: str) -> str:
    flows = inputs.flows(spark, data_dir)
    fp = input_fingerprint(spark, table_path(data_dir, "flow_records"))
    write_committed(spark, paths.root, "bronze", clean.to_bronze(flows), paths.bronze, fp, fmt)
    return fp


def silver_clean(spark: SparkSession, data_dir: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write bronze from the flow records, read it back with its schema, clean it and write silver; return silver."""
    paths = LayerPaths(_root(spark, out_root, "silver"))
    fp = _write_bronze_from_flows(spark, data_dir, paths, fmt)
    bronze = committed_layer(spark, paths.root, "bronze", paths.bronze)
    write_committed(spark, paths.root, "silver", clean.clean_to_silver(bronze), paths.silver, fp, fmt)
    return committed_layer(spark, paths.root, "silver", paths.silver)


def gold_reports(spark: SparkSession, data_dir: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build silver from the flow records, then write the four gold tables from one read of it.

    Returns table_name and rows for each gold table as stored.
    """
    require_report_columns(inputs.flows(spark, data_dir))  # before the first write
    paths = LayerPaths(_root(spark, out_root, "gold"))
    fp = _write_bronze_from_flows(spark, data_dir, paths, fmt)
    bronze = committed_layer(spark, paths.root, "bronze", paths.bronze)
    write_committed(spark, paths.root, "silver", clean.clean_to_silver(bronze), paths.silver, fp, fmt)
    build_gold(spark, paths, fp, fmt)
    return gold_row_counts(spark, paths.root)


def full_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Bronze, silver and gold from the CSV exports, replacing every earlier output; gold row counts."""
    root = _root(spark, out_root, "refresh")
    return refresh(spark, table_path(data_dir, "flow_export_lines"), root, fmt=fmt, reuse=False)


def _all_bronze(spark: SparkSession, data_dir: str, keep_file_id: bool = False) -> DataFrame:
    """Bronze rows of every delivered flow, typed and CSV exports together."""
    typed = inputs.flows(spark, data_dir)
    typed = clean.drop_columns(typed) if keep_file_id else clean.to_bronze(typed)
    return typed.unionByName(lines_src.bronze_from_export_lines(inputs.export_lines(spark, data_dir), keep_file_id))


def mixed_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One refresh over typed and CSV exports together; the rows of the four gold tables.

    The means and the deduplication cover both kinds, so a flow that was
    delivered in both formats counts once.
    """
    root = _root(spark, out_root, "mixed-refresh")
    origin = " ".join(input_fingerprint(spark, table_path(data_dir, name)) for name in ("flow_records", "flow_export_lines"))
    refresh_layers(spark, _all_bronze(spark, data_dir), origin, root, fmt)
    return read_gold_rows(spark, root)


def rebuild_reports(spark: SparkSession, data_dir: str, out_root: str | None = None, attack_label: str = "Benign") -> DataFrame:
    """The gold reports for another attack label, rebuilt from stored silver; the rows of the four gold tables.

    Without a stored silver layer under out_root, the refresh runs first.
    """
    root = _root(spark, out_root, "rebuilt-reports")
    if read_commit(spark, root, "silver") is None:
        gold_reports(spark, data_dir, root)
    rebuild_gold(spark, root, ColumnRoles(attack_label=attack_label))
    return read_gold_rows(spark, root)


def report_changes(spark: SparkSession, data_dir: str, out_root: str | None = None, refresh_hour: int = 2) -> DataFrame:
    """Entries of the gold reports that are new, gone or changed since the last nightly refresh.

    The refresh runs at `refresh_hour` UTC. The reports of the files delivered by
    the last one before the latest delivery are compared with those of all
    announced files. Bronze is stored once, so that exports are parsed once.
    """
    path = _root(spark, out_root, "report-changes") + "/bronze"
    first = inputs.capture_files(spark, data_dir).groupBy("file_id").agg(F.min("delivered_at").alias("delivered"))
    day, shift = 86_400_000_000, refresh_hour * 3_600_000_000
    latest = first.agg(F.unix_micros(F.max("delivered"))).first()[0] or 0
    cutoff = (latest - 1 - shift) // day * day + shift  # the last refresh strictly before the latest delivery
    known = first.select("file_id", (F.unix_micros("delivered") <= cutoff).alias("early"))
    write_layer(_all_bronze(spark, data_dir, keep_file_id=True).join(known, "file_id").drop("file_id"), path)
    stored = spark.read.parquet(path)

    def reports(bronze: DataFrame) -> dict[str, DataFrame]:
        return gold_report_tables(combined_report_aggregate(clean.clean_to_silver(bronze.drop("early"))).checkpoint())

    return compare_reports(reports(stored.where("early")), reports(stored))


def label_drift_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, capture day and label spelling: its share of flows, and the day before's."""
    labels = _all_bronze(spark, data_dir, keep_file_id=True).select("file_id", "label")
    return label_drift(labels, inputs.capture_files(spark, data_dir))


def layer_roundtrip(spark: SparkSession, data_dir: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write all flow records to a layer and read them back with the writer's schema."""
    path = _root(spark, out_root, "roundtrip") + "/flows"
    flows = inputs.flows(spark, data_dir)
    write_layer(flows, path, fmt)
    return read_layer(spark, path, flows.schema, fmt)


def json_layer_roundtrip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all flow records as a JSON Lines layer and read them back with the writer's schema.

    JSON keeps no types of its own; reading with the written schema keeps them,
    along with column order, all-null columns and non-finite doubles.
    """
    return layer_roundtrip(spark, data_dir, out_root or fresh_dir(spark, "json-roundtrip"), fmt="json")


def partitioned_bronze_write(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write bronze (with file_id) partitioned by UTC flow date; rows per date as stored.

    Written with dynamic partition overwrite, so writing a day's rows again
    replaces that day's partition and leaves every other day as it was.
    """
    path = _root(spark, out_root, "bronze-by-date") + "/bronze"
    write_bronze_by_date(clean.drop_columns(inputs.flows(spark, data_dir)), path)
    stored = spark.read.parquet(path)
    return stored.groupBy("flow_date").agg(F.count(F.lit(1)).alias("rows"))


def write_bronze_by_date(bronze: DataFrame, path: str) -> None:
    """Write bronze rows under flow_date=<UTC date>, replacing only the dates present in `bronze`."""
    dated = bronze.withColumn("flow_date", utc_date(F.col("flow_start")))
    write_layer(dated, path, "parquet", partition_by=["flow_date"], replace_partitions_only=True)


def ingest_announced_files(spark: SparkSession, announcements: DataFrame, flows: DataFrame, root: str) -> None:
    """Append the flow rows of newly announced parquet export files to bronze, each file once.

    Bronze is partitioned by file_id and written with dynamic partition
    overwrite, so re-ingesting a file after a stop replaces its partition
    instead of doubling it. The ingest log records each file after its rows
    are written; files already in the log are skipped, so redeliveries and
    reruns add nothing.
    """
    bronze_path, log_path = f"{root}/bronze", f"{root}/ingest_log"
    first = announcements.where(F.col("file_format") == "parquet").groupBy("file_id").agg(
        F.min("delivered_at").alias("first_delivered"))
    done = if_written(lambda: spark.read.parquet(log_path).select("file_id"))
    new = first if done is None else first.join(done, "file_id", "left_anti")
    new = new.checkpoint()  # fixes the set of files this run ingests
    rows = clean.drop_columns(flows).join(new.select("file_id"), "file_id", "left_semi")
    write_layer(rows, bronze_path, "parquet", partition_by=["file_id"], replace_partitions_only=True)
    write_layer(new, log_path, "parquet", mode="append")


def incremental_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest every announced parquet export into bronze once, in delivery order; return bronze."""
    root = _root(spark, out_root, "incremental")
    ingest_announced_files(spark, inputs.capture_files(spark, data_dir), inputs.flows(spark, data_dir), root)
    return read_incremental_bronze(spark, root)


def read_incremental_bronze(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("file_id", T.LongType(), True)])
    bronze = spark.read.schema(schema).parquet(f"{root}/bronze")
    return bronze.select("file_id", *[f.name for f in BRONZE_SCHEMA.fields if f.name != "file_id"])


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write malformed CSV lines with reasons to a quarantine table and good lines to bronze; return the quarantine.

    Each table is written from its own pass over the lines, so nothing is held in between.
    """
    root = _root(spark, out_root, "quarantine")
    lines = inputs.export_lines(spark, data_dir)
    write_layer(lines_src.quarantined_lines(lines), f"{root}/quarantine")
    write_layer(lines_src.good_bronze_lines(lines), f"{root}/bronze")
    return spark.read.parquet(f"{root}/quarantine")


def ingest_by_date(spark: SparkSession, announcements: DataFrame, flows: DataFrame, root: str) -> None:
    """Add the flows of announced parquet exports to a bronze stored by flow date, each export once.

    Exports whose rows are there are skipped, so redeliveries and reruns add nothing.
    However many are new, the flows are read once, and every export leaves files of its own.
    """
    files = announcements.where(F.col("file_format") == "parquet").select("file_id").distinct()
    if (held := dated.read_dates(spark, root)) is not None:
        files = files.join(held.select("file_id").distinct(), "file_id", "left_anti")
    dated.add_exports(root, clean.drop_columns(flows), files)


def merge_corrections_into_table(spark: SparkSession, table_root: str, new_corrections: DataFrame,
                                 flows: DataFrame | None = None) -> DataFrame:
    """Merge a batch of corrections into the stored flow table, rewriting only the dates that it touches.

    The first merge starts from `flows`. Merging the same corrections again
    changes nothing, so a stopped merge is simply repeated. Returns the table as
    it now stands.
    """
    held = dated.read_dates(spark, table_root)
    if held is None:
        if flows is None:
            raise ValueError("the first merge needs the flow table")
        dated.replace_dates(table_root, corrections.apply_corrections(flows, new_corrections, keep_provenance=True))
    else:
        touched = dated.on_dates(held, new_corrections.select(utc_date(F.col("flow_start"))))
        dated.replace_dates(table_root, corrections.merge_corrections(touched, new_corrections))
    return dated.read_dates(spark, table_root)


def apply_label_corrections(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge all label corrections into a stored copy of the flow table; return it with `corrected`."""
    root = _root(spark, out_root, "corrected-flows")
    flows = inputs.flows(spark, data_dir)
    merged = merge_corrections_into_table(spark, root, inputs.label_corrections(spark, data_dir), flows)
    return merged.select(*flows.columns, "corrected")


def attack_classifier_train(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            seed: int = 7) -> DataFrame:
    """Train the attack classifier on 80% of silver, save it, and report held-out quality per class."""
    root = _root(spark, out_root, "classifier")
    bronze = inputs.bronze(spark, data_dir)
    model, held_out = models.train_attack_classifier(clean.clean_to_silver(bronze), seed=seed)
    models.save_classifier(spark, model, root, models.training_means(bronze), seed)
    quality = models.per_class_quality(held_out)
    write_layer(quality, f"{root}/quality")
    return spark.read.parquet(f"{root}/quality")


def attack_classifier_score(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Score every flow row with the saved classifier (training it first when none is saved there)."""
    root = _root(spark, out_root, "classifier")
    saved = if_written(lambda: models.load_classifier(spark, root))
    if saved is None:
        attack_classifier_train(spark, data_dir, root)
        saved = models.load_classifier(spark, root)
    model, meta = saved
    scores = models.score_flows(inputs.flows(spark, data_dir), model, meta["means"])
    write_layer(scores, f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of silver flows, summarised per cluster with their label mix."""
    return models.flow_clusters(inputs.silver(spark, data_dir))


def flow_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-free scores of every flow row: how unusual it is, and how large the flood that it is part of."""
    return models.flow_anomaly_scores(inputs.flows(spark, data_dir))
