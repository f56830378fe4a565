"""The layered refresh: raw CSV exports -> bronze -> silver -> gold.

Every layer is written whole with overwrite, so a rerun replaces all earlier
outputs. Each layer has a commit record (see flowlake.sources.layers) that is
invalidated before its data is replaced and completed after, carrying a
fingerprint of the input it was built from. A resumed refresh reuses a layer
only when its record is complete and its fingerprint matches the current
input; a failed stage is retried, and nothing partly written is ever read as
complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators.clean import clean_to_silver
from flowlake.operators.reports import GOLD_TABLES, combined_report_aggregate, gold_report_tables, gold_rows, require_report_columns
from flowlake.schema import DEFAULT_ROLES, ColumnRoles
from flowlake.sources.csv_files import bronze_from_csv_files
from flowlake.sources.export_lines import bronze_from_export_lines
from flowlake.sources.layers import Commit, committed_layer, mark_writing, read_commit, write_commit, write_layer

# Called as on_step(stage, step) at each point where a refresh could be stopped;
# step is "start", "written" or "committed".
StepHook = Callable[[str, str], None]


@dataclass(frozen=True)
class LayerPaths:
    """Where each layer of one refresh lives under a root URI."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver"

    def gold(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/gold/{table}"


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of the files under a path: names, sizes and modification times.

    One row per file, not per record, and aggregated by Spark: the binary-file
    source reads no content when the content column is not selected.
    """
    meta = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length", "modificationTime")
    row = meta.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h")).first()
    return f"{row.n}:{row.h or 0}"


def _derived(fingerprint: str, stage: str) -> str:
    return hashlib.sha256(f"{stage}<-{fingerprint}".encode()).hexdigest()


def _run_stage(name: str, action: Callable[[], None], retries: int, on_step: StepHook | None) -> None:
    for attempt in range(retries + 1):
        try:
            if on_step:
                on_step(name, "start")
            action()
            return
        except Exception:
            if attempt == retries:
                raise


def _is_current(spark: SparkSession, root: str, layer: str, fingerprint: str) -> bool:
    c = read_commit(spark, root, layer)
    return c is not None and c.complete and c.fingerprint == fingerprint


def write_committed(spark: SparkSession, root: str, layer: str, df: DataFrame, path: str,
                    fingerprint: str, fmt: str, on_step: StepHook | None = None) -> None:
    """Invalidate the layer's record, write its data, then record it complete."""
    mark_writing(spark, root, layer, df.schema, fmt)
    write_layer(df, path, fmt)
    if on_step:
        on_step(layer, "written")
    write_commit(spark, root, Commit(layer, fingerprint, df.schema, fmt, True))
    if on_step:
        on_step(layer, "committed")


def build_bronze(spark: SparkSession, bronze: DataFrame, paths: LayerPaths, fingerprint: str,
                 fmt: str = "parquet", on_step: StepHook | None = None) -> None:
    """Write typed bronze rows (parsed from the CSV exports) as the bronze layer."""
    write_committed(spark, paths.root, "bronze", bronze, paths.bronze, fingerprint, fmt, on_step)


def build_silver(spark: SparkSession, paths: LayerPaths, fingerprint: str, fmt: str = "parquet",
                 on_step: StepHook | None = None) -> None:
    """Read bronze with its written schema, clean it and write the silver layer."""
    bronze = committed_layer(spark, paths.root, "bronze", paths.bronze)
    write_committed(spark, paths.root, "silver", clean_to_silver(bronze), paths.silver, fingerprint, fmt, on_step)


def build_gold(spark: SparkSession, paths: LayerPaths, fingerprint: str, fmt: str = "parquet",
               roles: ColumnRoles = DEFAULT_ROLES, on_step: StepHook | None = None) -> None:
    """Write the four gold tables from one read of silver.

    The report columns are checked first, so a mistyped measure stops the job
    before any gold write. Silver is scanned once into a small combined
    aggregate, which is persisted while the four tables are cut from it.
    """
    silver = committed_layer(spark, paths.root, "silver", paths.silver)
    require_report_columns(silver, roles)
    combined = combined_report_aggregate(silver, roles).persist()
    try:
        tables = gold_report_tables(combined, roles)
        mark_writing(spark, paths.root, "gold", silver.schema, fmt)
        for name in GOLD_TABLES:
            write_layer(tables[name], paths.gold(name), fmt)
            if on_step:
                on_step("gold", "written")
        parts = [Commit(gold_layer(name), fingerprint, tables[name].schema, fmt, True) for name in GOLD_TABLES]
        write_commit(spark, paths.root, Commit("gold", fingerprint, silver.schema, fmt, True), parts)
        if on_step:
            on_step("gold", "committed")
    finally:
        combined.unpersist()


def gold_layer(table: str) -> str:
    """Commit-record name of one gold table (records its schema for typed reads)."""
    return f"gold.{table}"


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The refresh's bronze layer, typed as written; raises unless the layer is complete."""
    return committed_layer(spark, root, "bronze", LayerPaths(root).bronze)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The refresh's silver layer, typed as written; raises unless the layer is complete.

    Any operator in flowlake.operators that takes silver can run on it, instead
    of cleaning the flow records again.
    """
    return committed_layer(spark, root, "silver", LayerPaths(root).silver)


def read_gold(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A gold table read back with the schema it was written with; only once the gold layer is complete."""
    return committed_layer(spark, root, gold_layer(table), LayerPaths(root).gold(table))


def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per gold table: table_name and the rows it holds as stored."""
    parts = [
        read_gold(spark, root, name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all four stored gold tables, as `gold_rows` puts them together."""
    return gold_rows({name: read_gold(spark, root, name) for name in GOLD_TABLES})


SOURCES = ("lines", "csv")


def refresh(spark: SparkSession, source_path: str, root: str, fmt: str = "parquet", reuse: bool = False,
            retries: int = 2, roles: ColumnRoles = DEFAULT_ROLES, on_step: StepHook | None = None,
            source: str = "lines") -> DataFrame:
    """Run bronze, silver and gold from CSV exports and return the gold row counts.

    `source` says what source_path holds: "lines", a table of export lines
    (file_id, line_no, line) with a header per file, or "csv", a folder of CSV
    files, whose headers may differ. With reuse=False every layer is rebuilt and
    replaced. With reuse=True (a restart after a stop) a layer is skipped when
    its commit is complete and was built from the same input with the same settings. Each stage is
    retried up to `retries` times.
    """
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; use one of {SOURCES}")
    if source == "csv":
        bronze = bronze_from_csv_files(spark, source_path)
    else:
        bronze = bronze_from_export_lines(spark.read.parquet(source_path))
    return refresh_layers(spark, bronze, input_fingerprint(spark, source_path), root, fmt, reuse, retries, roles, on_step)


def refresh_layers(spark: SparkSession, bronze: DataFrame, origin: str, root: str, fmt: str = "parquet", reuse: bool = False,
                   retries: int = 2, roles: ColumnRoles = DEFAULT_ROLES, on_step: StepHook | None = None) -> DataFrame:
    """The refresh from any bronze rows; `origin` is the fingerprint of the input that they come from."""
    paths = LayerPaths(root)
    require_report_columns(bronze, roles)
    origin = f"{origin} as {fmt}"
    silver_fp = _derived(origin, "silver")
    fp = {"bronze": _derived(origin, "bronze"), "silver": silver_fp, "gold": _derived(f"{silver_fp} {roles}", "gold")}
    stages = [
        ("bronze", lambda: build_bronze(spark, bronze, paths, fp["bronze"], fmt, on_step)),
        ("silver", lambda: build_silver(spark, paths, fp["silver"], fmt, on_step)),
        ("gold", lambda: build_gold(spark, paths, fp["gold"], fmt, roles, on_step)),
    ]
    rebuilt = not reuse
    for name, action in stages:
        if not rebuilt and _is_current(spark, root, name, fp[name]):
            continue
        rebuilt = True  # every later layer depends on this one
        _run_stage(name, action, retries, on_step)
    return gold_row_counts(spark, root)


def rebuild_gold(spark: SparkSession, root: str, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Replace the four gold tables after a change of settings, from the stored silver alone; gold row counts.

    Bronze and silver stay as they are. A later refresh that resumes with the
    same input and settings finds these tables current.
    """
    silver = read_commit(spark, root, "silver")
    if silver is None or not silver.complete:
        raise FileNotFoundError(f"no complete silver layer under {root!r}")
    build_gold(spark, LayerPaths(root), _derived(f"{silver.fingerprint} {roles}", "gold"), silver.fmt, roles)
    return gold_row_counts(spark, root)
