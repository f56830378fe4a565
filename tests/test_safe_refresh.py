"""Refreshes that resume with other settings, and reports whose results must not depend on layout or luck."""

import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from flowlake.operators import sketches
from flowlake.plans import layer_jobs
from flowlake.plans.refresh import read_gold, refresh
from flowlake.schema import ColumnRoles
from flowlake.sources.layers import read_layer, write_layer
from flowlake.storage import if_written


def test_resume_with_other_settings_rebuilds(spark, tmp_path):
    source, root = f"{data_dir('sf0.001')}/flow_export_lines.parquet", str(tmp_path / "out put")
    first = sorted(map(tuple, refresh(spark, source, root).collect()))
    assert sorted(map(tuple, refresh(spark, source, root, fmt="json", reuse=True).collect())) == first
    attacks = lambda: read_gold(spark, root, "attack_rate_by_port").agg(F.sum("attack_flows")).first()[0]
    before = attacks()
    refresh(spark, source, root, fmt="json", reuse=True, roles=ColumnRoles(attack_label="Benign"))
    assert attacks() != before


def test_only_a_missing_path_counts_as_unwritten(spark, tmp_path):
    assert if_written(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(Exception, match="no_such_column"):
        if_written(lambda: spark.range(1).select("no_such_column"))


def test_types_are_checked_before_any_write(spark, tmp_path):
    flows = spark.read.parquet(f"{data_dir('sf0.001')}/flow_records.parquet")
    flows.withColumn("flow_duration", F.lit("long")).write.parquet(str(tmp_path / "in/flow_records.parquet"))
    with pytest.raises(Exception, match="flow_duration"):
        layer_jobs.gold_reports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_sample_does_not_depend_on_splits(spark):
    path = f"{data_dir('sf0.1')}/flow_records.parquet"
    sample = lambda: {r.label: r.sampled_rows for r in sketches.sampled_traffic_by_label(spark.read.parquet(path)).collect()}
    whole, size = sample(), "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(size)
    try:
        spark.conf.set(size, "200k")
        assert sample() == whole
    finally:
        spark.conf.set(size, old)


def test_json_layers_keep_microseconds(spark, tmp_path):
    times = spark.sql("SELECT timestamp'2026-03-02 01:02:03.123456' AS t")
    write_layer(times, str(tmp_path / "j"), "json")
    assert read_layer(spark, str(tmp_path / "j"), times.schema, "json").collect() == times.collect()
