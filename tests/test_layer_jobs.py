"""Stored layers and the jobs that write them: round trips, refresh, resume, incremental ingest, merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from data_paths import data_dir
from flowlake.operators import corrections
from flowlake.plans import layer_jobs
from flowlake.plans.refresh import LayerPaths, read_bronze, read_silver, refresh
from flowlake.schema import EXPORT_HEADER
from flowlake.sources import dated
from flowlake.sources.layers import read_commit, read_layer, write_layer

INF = float("inf")


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_layer_round_trip_keeps_types_and_values(spark, tmp_path, fmt):
    df = spark.createDataFrame(
        [(1.5, None, 1, dt.datetime(2026, 3, 2, 1, 2, 3)), (INF, None, None, None),
         (None, None, 3, None), (-INF, None, 4, None), (float("nan"), None, 5, None)],
        "z double, all_null string, k int, ts timestamp")
    path = str(tmp_path / "layer")
    write_layer(df, path, fmt)
    back = read_layer(spark, path, df.schema, fmt)
    assert back.schema == df.schema
    assert_same(spark_rows(back), spark_rows(df))
    write_layer(back, str(tmp_path / "again"), fmt)
    assert_same(spark_rows(read_layer(spark, str(tmp_path / "again"), df.schema, fmt)), spark_rows(df))


def test_flow_records_round_trip(spark, tmp_path):
    back = layer_jobs.layer_roundtrip(spark, data_dir("odd"), str(tmp_path))
    flows = spark.read.parquet(f"{data_dir('odd')}/flow_records.parquet")
    assert back.schema == flows.schema
    assert back.exceptAll(flows).count() == 0 and flows.exceptAll(back).count() == 0


HEADER = ",".join(h for h, _ in EXPORT_HEADER)


def _export(spark, tmp_path, name, data_rows):
    """Write made-up CSV export lines for the test as a lines table; return its path."""
    rows = [(1, 0, HEADER)] + [(1, i + 1, line) for i, line in enumerate(data_rows)]
    path = str(tmp_path / name)
    spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string").write.parquet(path)
    return path


def _line(i, label, ip="10.0.0.1", port=80):
    return f"{i},f{i},{ip},1000,10.9.9.9,{port},6,2026-03-02 10:00:0{i % 10},{100 + i},1,2,3,4,1.5,2.5,3.5,4.5,5.5,1,{label}"


def test_refresh_replaces_all_outputs(spark, tmp_path):
    big = _export(spark, tmp_path, "big", [_line(i, "ddos" if i % 2 else "Benign", f"10.0.0.{i}") for i in range(8)])
    small = _export(spark, tmp_path, "small", [_line(1, "ddos")])
    root = str(tmp_path / "out")
    first = dict(spark_rows(refresh(spark, big, root)))
    assert first == {"top_source_ips": 4, "traffic_by_label": 2, "attack_rate_by_port": 1, "flow_duration_stats": 2}
    second = dict(spark_rows(refresh(spark, small, root)))
    assert second == {"top_source_ips": 1, "traffic_by_label": 1, "attack_rate_by_port": 1, "flow_duration_stats": 1}
    assert read_bronze(spark, root).count() == 1
    silver = read_silver(spark, root)
    assert silver.count() == 1 and silver.schema["flow_start"].dataType.simpleString() == "timestamp"


def test_refresh_on_header_only_input_gives_typed_empty_tables(spark, tmp_path):
    root = str(tmp_path / "out")
    counts = dict(spark_rows(refresh(spark, _export(spark, tmp_path, "empty", []), root)))
    assert counts == {"top_source_ips": 0, "traffic_by_label": 0, "attack_rate_by_port": 0, "flow_duration_stats": 0}
    gold = spark.read.parquet(LayerPaths(root).gold("attack_rate_by_port"))
    assert gold.columns == ["dst_port", "total_flows", "attack_flows", "attack_rate"]


class Stop(Exception):
    """A simulated crash."""


@pytest.mark.parametrize("where", [("bronze", "written"), ("silver", "start"), ("gold", "written")])
def test_resume_after_stop_equals_uninterrupted_run(spark, tmp_path, where):
    lines = f"{data_dir('sf0.001')}/flow_export_lines.parquet"
    clean_root, root = str(tmp_path / "clean"), str(tmp_path / "resumed")
    expected = spark_rows(refresh(spark, lines, clean_root))

    def stop(stage, step):
        if (stage, step) == where:
            raise Stop(where)

    with pytest.raises(Stop):
        refresh(spark, lines, root, on_step=stop)
    committed = read_commit(spark, root, where[0])
    assert committed is None or not committed.complete
    assert_same(spark_rows(refresh(spark, lines, root, reuse=True)), expected)
    for layer in ("bronze", "silver"):
        a = spark.read.parquet(getattr(LayerPaths(root), layer))
        b = spark.read.parquet(getattr(LayerPaths(clean_root), layer))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_stage_is_retried(spark, tmp_path):
    lines = f"{data_dir('sf0.001')}/flow_export_lines.parquet"
    calls = []

    def flaky(stage, step):
        if (stage, step) == ("silver", "start"):
            calls.append(1)
            if len(calls) <= 2:
                raise Stop("transient")

    counts = dict(spark_rows(refresh(spark, lines, str(tmp_path / "out"), on_step=flaky)))
    assert len(calls) == 3 and counts["traffic_by_label"] > 0


def test_incremental_ingest_adds_each_file_once(spark, tmp_path):
    d = data_dir("sf0.01")
    ann = spark.read.parquet(f"{d}/capture_files.parquet")
    flows = spark.read.parquet(f"{d}/flow_records.parquet")
    root = str(tmp_path / "inc")
    deliveries = sorted(r.delivered_at for r in ann.select("delivered_at").collect())
    cut = deliveries[len(deliveries) // 2]
    layer_jobs.ingest_announced_files(spark, ann.where(F.col("delivered_at") <= cut), flows, root)
    partial = layer_jobs.read_incremental_bronze(spark, root).count()
    layer_jobs.ingest_announced_files(spark, ann, flows, root)
    layer_jobs.ingest_announced_files(spark, ann, flows, root)  # a rerun adds nothing
    full = layer_jobs.read_incremental_bronze(spark, root)
    parquet_files = ann.where(F.col("file_format") == "parquet").select("file_id").distinct()
    expected = flows.join(parquet_files, "file_id", "left_semi").count()
    assert 0 < partial <= expected and full.count() == expected


def test_partitioned_write_rewrites_one_date_only(spark, tmp_path):
    d = data_dir("sf0.001")
    counts = dict(spark_rows(layer_jobs.partitioned_bronze_write(spark, d, str(tmp_path))))
    path = str(tmp_path / "bronze")
    day = sorted(counts)[0]
    flows = spark.read.parquet(f"{d}/flow_records.parquet").drop("row_idx", "flow_id")
    one = flows.where(F.to_date("flow_start") == F.lit(day)).limit(1)
    layer_jobs.write_bronze_by_date(one, path)
    after = dict(spark_rows(spark.read.parquet(path).groupBy("flow_date").count()))
    assert after[day] == 1
    assert {k: v for k, v in after.items() if k != day} == {k: v for k, v in counts.items() if k != day}


def test_corrections_merge_is_idempotent_and_order_free(spark, tmp_path):
    d = data_dir("odd")
    flows = spark.read.parquet(f"{d}/flow_records.parquet")
    corr = spark.read.parquet(f"{d}/label_corrections.parquet")
    once = corrections.apply_corrections(flows, corr)
    twice = corrections.apply_corrections(once.drop("corrected"), corr)
    assert once.select(*flows.columns).exceptAll(twice.select(*flows.columns)).count() == 0
    early = corr.where(F.col("correction_id") % 2 == 0)
    late = corr.where(F.col("correction_id") % 2 == 1)
    root = str(tmp_path / "table")
    layer_jobs.merge_corrections_into_table(spark, root, late, flows)
    merged = layer_jobs.merge_corrections_into_table(spark, root, early).select(*flows.columns, "corrected")
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0


def test_a_merge_rewrites_only_the_dates_it_touches(spark, tmp_path):
    d = data_dir("sf0.01")
    flows, corr = (spark.read.parquet(f"{d}/{name}.parquet") for name in ("flow_records", "label_corrections"))
    root = tmp_path / "table"
    layer_jobs.merge_corrections_into_table(spark, str(root), corr.limit(0), flows)
    files = lambda: {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in root.glob("flow_date=*")}
    first = files()
    one = corr.join(flows.select("flow_id", "flow_start"), ["flow_id", "flow_start"], "left_semi").limit(1).checkpoint()
    merged = layer_jobs.merge_corrections_into_table(spark, str(root), one)
    day = str(one.select(F.to_date("flow_start")).first()[0])
    now = files()
    assert {name for name in first if now[name] != first[name]} == {f"flow_date={day}"} and set(now) == set(first) and len(first) > 1
    assert merged.count() == flows.count() and merged.where("corrected").count() > 0
    layer_jobs.merge_corrections_into_table(spark, str(root), corr.limit(0))  # nothing to merge, nothing written
    assert files() == now


def test_files_that_one_write_left_are_merged(spark, tmp_path):
    flows = spark.read.parquet(f"{data_dir('sf0.001')}/flow_records.parquet")
    flows.repartition(4).withColumn("flow_date", F.to_date("flow_start")).write.partitionBy("flow_date").parquet(str(tmp_path / "t"))
    assert all(r.files_before > r.files_after == 1 for r in dated.compact(spark, str(tmp_path / "t")).collect())
    assert dated.read_dates(spark, str(tmp_path / "t")).select(*flows.columns).exceptAll(flows).count() == 0


def test_compaction_keeps_rows_and_later_ingestion(spark, tmp_path):
    d, root = data_dir("sf0.01"), str(tmp_path / "bronze")
    flows = spark.read.parquet(f"{d}/flow_records.parquet")
    ids = sorted(r.file_id for r in flows.select("file_id").distinct().collect())
    files = lambda some: spark.createDataFrame([(i, "parquet") for i in some], "file_id long, file_format string")
    for i in [*ids[:-1], ids[0]]:  # the first one lands again
        layer_jobs.ingest_by_date(spark, files([i]), flows, root)
    report = {r.flow_date: r for r in dated.compact(spark, root).collect()}
    expected = flows.where(F.col("file_id") != ids[-1]).groupBy(F.to_date("flow_start").alias("day")).agg(
        F.count("*").alias("n"), F.countDistinct("file_id").alias("files"))
    assert {day: (r.rows, r.files_before, r.files_after) for day, r in report.items()} == {
        r.day: (r.n, r.files, 1) for r in expected.collect()}
    again = dated.compact(spark, root).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)
    layer_jobs.ingest_by_date(spark, files(ids), flows, root)
    stored = dated.read_dates(spark, root).drop("flow_date")
    whole = flows.select(*stored.columns)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0
    dated.compact(spark, root, target_bytes=20_000)
    assert dated.read_dates(spark, root).drop("flow_date").exceptAll(whole).count() == 0


def test_exports_ingested_together_leave_files_of_their_own(spark, tmp_path):
    root = str(tmp_path / "bronze")
    flows = spark.read.parquet(f"{data_dir('sf0.001')}/flow_records.parquet").withColumn("file_id", F.col("row_idx") % 5)
    files = flows.select("file_id", F.lit("parquet").alias("file_format"))
    layer_jobs.ingest_by_date(spark, files, flows, root)
    layer_jobs.ingest_by_date(spark, files, flows, root)  # announced again
    expected = flows.groupBy(F.to_date("flow_start").alias("day")).agg(F.count("*").alias("n"), F.countDistinct("file_id").alias("files"))
    assert {(r.flow_date, r.rows, r.files_before, r.files_after) for r in dated.compact(spark, root).collect()} == {
        (r.day, r.n, r.files, 1) for r in expected.collect()}
