"""Reports over typed and CSV exports together, rebuilt reports, changes between refreshes, and label drift."""

import datetime as dt

from compare import assert_same, spark_rows
from data_paths import data_dir
from flowlake.plans import inputs, layer_jobs
from flowlake.plans.refresh import read_gold_rows, rebuild_gold


def _copy(spark, data_dir_, out, **tables):
    """A data folder with some tables replaced."""
    for name in ("flow_records", "flow_export_lines", "capture_files"):
        (tables[name] if name in tables else inputs.table(spark, data_dir_, name)).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_rebuilding_with_the_first_label_restores_the_reports(spark, tmp_path):
    root = str(tmp_path)
    layer_jobs.gold_reports(spark, data_dir("sf0.001"), root)
    first = spark_rows(read_gold_rows(spark, root))
    rebuilt = spark_rows(layer_jobs.rebuild_reports(spark, data_dir("sf0.001"), root))
    assert sorted(map(repr, rebuilt)) != sorted(map(repr, first))
    rebuild_gold(spark, root)
    assert_same(spark_rows(read_gold_rows(spark, root)), first)
