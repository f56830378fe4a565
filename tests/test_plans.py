"""Physical plans: top-k without a global sort, pushed-down filters, pruned scans, no Python in the plans."""

from __future__ import annotations

import inspect

import pytest

from compare import plan_text
from data_paths import data_dir
from flowlake.plans import views

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return plan_text(df)


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.001")


def test_top_k_reports_avoid_a_global_sort(spark, d):
    for q in (views.top_source_ips, views.attack_rate_by_port, views.top_target_ips):
        text = plan(q(spark, d))
        assert "TakeOrderedAndProject" in text, q.__name__


def test_rank_per_port_limits_before_the_shuffle(spark, d):
    text = plan(views.source_rank_per_port(spark, d))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_attack_filter_reaches_the_parquet_scan(spark, d):
    text = plan(views.top_source_ips(spark, d))
    assert "EqualTo(label,ddos)" in text


def test_means_scan_reads_only_double_columns(spark, d):
    text = plan(views.column_means(spark, d))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "src_ip" not in read and "flow_byts_s" in read


def test_blocklist_join_is_broadcast(spark, d):
    assert "BroadcastHashJoin" in plan(views.blocklist_matches(spark, d))


def test_no_view_evaluates_python(spark, d):
    names = [n for n, f in inspect.getmembers(views, inspect.isfunction)
             if f.__module__ == views.__name__ and n not in {"attack_graph_components", "host_pagerank"}]
    for name in names:
        text = plan(getattr(views, name)(spark, d))
        assert not any(node in text for node in PYTHON_NODES), name
