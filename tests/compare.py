"""Helpers that compare Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import decimal
import math

import duckdb

TABLES = ("flow_records", "flow_export_lines", "capture_files", "label_corrections", "ip_blocks", "port_services")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm_value(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{places}g}") if v != 0 else 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm_value(v.item(), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    return v


def norm_rows(rows, places: int = 6) -> list[tuple]:
    return [tuple(norm_value(x, places) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(actual, expected, ordered: bool = False, places: int = 6) -> None:
    a, e = norm_rows(actual, places), norm_rows(expected, places)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  got      {x}\n  expected {y}"


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as explain prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
