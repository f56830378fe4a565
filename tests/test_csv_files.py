"""CSV files on storage: typed reads, inference, and the whole refresh from a CSV file."""

from __future__ import annotations

import pytest

from compare import assert_same, spark_rows
from data_paths import data_dir
from flowlake.plans.refresh import LayerPaths, read_gold, read_silver, refresh
from flowlake.sources import csv_files as C

# A hand-checkable export file made up for the test (10 flows, original export header).
GOLDEN_CSV = """Unnamed: 0,Flow ID,Src IP,Dst Port,Flow Duration,Tot Fwd Pkts,Tot Bwd Pkts,Byte Rate,Pkt Len,Label
0,f0,10.0.0.1,80,100,2,1,10.0,1.0,ddos
1,f1,10.0.0.1,80,100,2,1,10.0,1.0,ddos
2,f2,10.0.0.1,80,200,4,0,Infinity,2.0,ddos
3,f3,10.0.0.1,80,200,4,0,-Infinity,2.0,ddos
4,f4,10.0.0.2,443,301,6,3,40.0,,ddos
5,f5,10.0.0.3,80,1000,10,8,,6.0,Benign
6,f6,10.0.0.3,53,,1,,20.0,3.0,Benign
7,f7,10.0.0.4,443,50,1,1,30.0,4.0,DDoS
8,f8,,443,70,3,2,10.0,5.0,ddos
9,f9,10.0.0.5,,10,5,5,20.0,3.0,
"""


def _file(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part.csv").write_text(text)
    return str(folder)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_golden_csv_through_the_refresh(spark, tmp_path, fmt):
    root = str(tmp_path / "out")
    counts = dict(spark_rows(refresh(spark, _file(tmp_path, "in", GOLDEN_CSV), root, fmt=fmt, source="csv")))
    assert counts == {"top_source_ips": 3, "traffic_by_label": 4, "attack_rate_by_port": 4, "flow_duration_stats": 4}
    paths = LayerPaths(root)

    def gold(name):
        return spark_rows(read_gold(spark, root, name))

    assert_same(gold("top_source_ips"), [("10.0.0.1", 2), ("10.0.0.2", 1), (None, 1)])
    assert_same(gold("traffic_by_label"),
                [(None, 1, 5, 5), ("Benign", 2, 11, 8), ("DDoS", 1, 1, 1), ("ddos", 4, 15, 6)])
    assert_same(gold("attack_rate_by_port"),
                [(80, 3, 2, 0.6667), (443, 3, 2, 0.6667), (53, 1, 0, 0.0), (None, 1, 0, 0.0)])
    assert_same(gold("flow_duration_stats"), [(None, 10.0, 10, 10), ("Benign", 1000.0, 1000, 1000),
                                              ("DDoS", 50.0, 50, 50), ("ddos", 167.75, 70, 301)])
    assert spark.read.format(fmt).load(paths.silver).count() == 8


def test_declared_schema_reads_every_infinity_spelling(spark, tmp_path):
    path = _file(tmp_path, "tok", "x\nInfinity\n-Infinity\nInf\ninf\n-inf\nnan\n1.5\nn/a\n")
    from pyspark.sql import types as T
    got = [r.x for r in C.read_csv_typed(spark, path, T.StructType([T.StructField("x", T.DoubleType())])).collect()]
    assert got[:5] == [float("inf"), float("-inf"), float("inf"), float("inf"), float("-inf")]
    assert got[5] != got[5] and got[6] == 1.5 and got[7] is None


def test_short_long_and_malformed_rows(spark, tmp_path):
    # Made-up rows for the test: a short row, a long row and text in an integer field.
    path = _file(tmp_path, "rows", "a,b,c\n1,2\n3,4,5,6\nx,7,8\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in "abc"])
    assert spark_rows(C.read_csv_typed(spark, path, schema)) == [(1, 2, None), (3, 4, 5), (None, 7, 8)]


def test_inference_reads_every_row_by_default(spark, tmp_path):
    rows = "\n".join("1.5" if i == 776 else str(i) for i in range(2000))
    path = _file(tmp_path, "inf", "v\n" + rows + "\n")
    df = C.read_csv_inferred(spark, path)
    assert df.schema["v"].dataType.simpleString() == "double"
    assert df.where("v = 1.5").count() == 1


def test_bronze_maps_columns_by_header_name(spark, tmp_path):
    a = C.bronze_from_csv_files(spark, _file(tmp_path, "a", GOLDEN_CSV))
    assert a.columns[:3] == ["src_ip", "src_port", "dst_ip"]
    assert "row_idx" not in a.columns and "flow_id" not in a.columns
    b = C.bronze_from_csv_files(spark, _file(tmp_path, "b", "Src IP,Label\n10.1.1.1,ddos\n"))
    assert spark_rows(b.select("src_ip", "label", "dst_port")) == [("10.1.1.1", "ddos", None)]


def test_undocumented_columns_keep_flows_apart(spark, tmp_path):
    # Made-up exports: the flows differ only in a column that the documented header lacks.
    text = "Src IP,Label,Idle Mean,Note\n10.1.1.1,ddos,1.5,a\n10.1.1.1,ddos,Infinity,a\n10.1.1.1,ddos,1.5,a\n10.1.1.1,ddos,7,a\n"
    folder = tmp_path / "with a space"
    folder.mkdir()
    path = _file(folder, "a", text)
    bronze = C.bronze_from_csv_files(spark, path)
    assert dict(bronze.dtypes)["Idle Mean"] == "double" and dict(bronze.dtypes)["Note"] == "string"
    refresh(spark, path, str(tmp_path / "out"), source="csv")
    silver = read_silver(spark, str(tmp_path / "out"))
    assert sorted(r["Idle Mean"] for r in silver.collect()) == [1.5, 10 / 3, 7.0]
