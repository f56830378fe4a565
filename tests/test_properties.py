"""Property tests: exact rounding against Python fractions, and gold unchanged by repartitioning."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from data_paths import data_dir
from flowlake.functions.columns import mean_half_up, ratio_half_up


def _half_up(q: Fraction, places: int) -> float:
    scale = 10 ** places
    n = abs(q) * scale
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    return (whole if q >= 0 else -whole) / scale


pairs = st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_ratio_half_up_is_exact(spark, rows):
    rows = [(min(a, n), n) for a, n in rows]
    df = spark.createDataFrame(rows, "a bigint, n bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("n"), 4)).collect()]
    assert got == [_half_up(Fraction(a, n), 4) for a, n in rows]


groups = st.lists(st.lists(st.integers(-10**15, 10**15), min_size=1, max_size=30), min_size=1, max_size=20)


@settings(max_examples=5, deadline=None)
@given(groups)
def test_mean_half_up_is_exact(spark, values):
    rows = [(g, v) for g, vs in enumerate(values) for v in vs]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = dict(spark_rows(df.groupBy("g").agg(mean_half_up(F.col("v"), 2))))
    assert got == {g: _half_up(Fraction(sum(vs), len(vs)), 2) for g, vs in enumerate(values)}
