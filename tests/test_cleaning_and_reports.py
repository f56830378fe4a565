"""Cleaning and the four reports on small hand-checked inputs, including odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import plan_text, spark_rows
from flowlake.operators import clean
from flowlake.schema import ColumnRoles

# A hand-checkable export: made-up flows for the test, with the original export column names.
GOLDEN_COLUMNS = ("`Unnamed: 0` int, `Flow ID` string, `Src IP` string, `Dst Port` int, `Flow Duration` bigint, "
                  "`Tot Fwd Pkts` int, `Tot Bwd Pkts` int, `Byte Rate` double, `Pkt Len` double, Label string")
INF = float("inf")
GOLDEN_ROWS = [
    (0, "f0", "10.0.0.1", 80, 100, 2, 1, 10.0, 1.0, "ddos"),
    (1, "f1", "10.0.0.1", 80, 100, 2, 1, 10.0, 1.0, "ddos"),
    (2, "f2", "10.0.0.1", 80, 200, 4, 0, INF, 2.0, "ddos"),
    (3, "f3", "10.0.0.1", 80, 200, 4, 0, -INF, 2.0, "ddos"),
    (4, "f4", "10.0.0.2", 443, 301, 6, 3, 40.0, None, "ddos"),
    (5, "f5", "10.0.0.3", 80, 1000, 10, 8, None, 6.0, "Benign"),
    (6, "f6", "10.0.0.3", 53, None, 1, None, 20.0, 3.0, "Benign"),
    (7, "f7", "10.0.0.4", 443, 50, 1, 1, 30.0, 4.0, "DDoS"),
    (8, "f8", None, 443, 70, 3, 2, 10.0, 5.0, "ddos"),
    (9, "f9", "10.0.0.5", None, 10, 5, 5, 20.0, 3.0, None),
]
GOLDEN_ROLES = ColumnRoles(label="Label", src_ip="Src IP", dst_port="Dst Port", fwd_pkts="Tot Fwd Pkts",
                           bwd_pkts="Tot Bwd Pkts", flow_duration="Flow Duration")


@pytest.fixture(scope="module")
def golden_silver(spark):
    raw = spark.createDataFrame(GOLDEN_ROWS, GOLDEN_COLUMNS)
    bronze = clean.drop_columns(raw, ["Unnamed: 0", "Flow ID"])
    return bronze, clean.clean_to_silver(bronze)


def test_golden_means_and_silver(golden_silver):
    bronze, silver = golden_silver
    means = clean.column_means(bronze).first()
    assert means["mean_Byte Rate"] == 20.0 and means["mean_Pkt Len"] == 3.0
    assert silver.count() == 8
    assert silver.columns == bronze.columns


def test_nan_is_missing_and_imputed(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    assert sorted(r.x for r in clean.impute_means(df).collect()) == [1.0, 2.0, 3.0]


def test_all_null_and_all_infinite_columns_stay_null(spark):
    df = spark.createDataFrame([(None, INF, 1), (None, -INF, 2)], "a double, b double, k int")
    out = clean.clean_to_silver(df).orderBy("k").collect()
    assert [(r.a, r.b) for r in out] == [(None, None), (None, None)]
    assert clean.clean_to_silver(df).schema == df.schema


def test_no_float_column_only_deduplicates(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k int, s string")
    out = clean.clean_to_silver(df)
    assert "BroadcastNestedLoopJoin" not in plan_text(out)
    assert sorted(spark_rows(out), key=repr) == sorted([(1, "a"), (None, None)], key=repr)


def test_integer_and_string_nulls_survive(spark):
    df = spark.createDataFrame([(None, None, 1.0), (2, "x", None)], "i int, s string, d double")
    rows = sorted(spark_rows(clean.clean_to_silver(df)), key=repr)
    assert rows == sorted([(None, None, 1.0), (2, "x", 1.0)], key=repr)


def test_dedupe_nan_zero_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,), (None,)], "x double")
    assert clean.deduplicate(df).count() == 3


def test_rate_ties_round_half_up(spark):
    df = spark.createDataFrame([(9, "ddos")] * 57 + [(9, "Benign")] * 743, "dst_port int, label string")
    counts = df.groupBy("dst_port").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == "ddos").alias("a"))
    from flowlake.functions.columns import ratio_half_up
    assert counts.select(ratio_half_up(F.col("a"), F.col("n"), 4)).first()[0] == 0.0713


def test_mean_duration_half_up_and_negative(spark):
    from flowlake.functions.columns import mean_half_up
    df = spark.createDataFrame([(1, 201), (1, -1), (2, -1), (2, -2), (2, -2), (2, -2)], "g int, d bigint")
    got = dict(spark_rows(df.groupBy("g").agg(mean_half_up(F.col("d"), 2))))
    assert got == {1: 100.0, 2: -1.75}
    got3 = spark.createDataFrame([(1,), (0,), (0,), (0,), (0,), (0,), (0,), (0,)], "d bigint").agg(
        mean_half_up(F.col("d"), 2)).first()[0]
    assert got3 == 0.13  # 0.125 rounds up


def test_drop_columns_is_exact(spark):
    df = spark.createDataFrame([(1, "x", 2)], "row_idx int, flow_id string, `Flow ID` int")
    assert clean.drop_columns(df, ["FLOW_ID", "flow id", "missing"]).columns == df.columns
    assert clean.drop_columns(df).columns == ["Flow ID"]


def test_dotted_column_name_is_cleaned(spark):
    df = spark.createDataFrame([(1.0,), (INF,), (None,)], "`a.b` double")
    assert sorted(r[0] for r in clean.impute_means(df).collect()) == [1.0, 1.0, 1.0]


def test_flows_differing_only_in_id(spark):
    df = spark.createDataFrame([(0, "f0", "1.1.1.1", 1.0), (1, "f1", "1.1.1.1", 1.0)],
                               "row_idx int, flow_id string, src_ip string, x double")
    assert clean.clean_to_silver(clean.drop_columns(df)).count() == 1
    assert clean.clean_to_silver(clean.drop_columns(df, ["row_idx"])).count() == 2
