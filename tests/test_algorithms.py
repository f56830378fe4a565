"""Percentiles, graphs, sketches and models against brute force or their stated error bounds."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from data_paths import data_dir
from flowlake.operators import activity, breakdowns, clean, graph, sketches


def _nearest_rank(values, q):
    v = sorted(values)
    return v[math.ceil(q * len(v)) - 1] if v else None


def test_nearest_rank_percentiles_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for g in ["a", "b", None, "empty"]:
        for _ in range(rng.randint(1, 400)):
            v = None if g == "empty" or rng.random() < 0.1 else rng.choice(
                [rng.randint(-50, 50), rng.randint(-10**9, 10**9), 7, 7, 0])
            rows.append((g, v))
    rows.append(("one", 42))
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in breakdowns.nearest_rank_percentiles(
        df, "g", "v", [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]).collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g]
        if v is not None:
            by[g].append(v)
    assert set(got) == set(by)
    for g, vals in by.items():
        assert got[g].n == len(vals)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert got[g][name] == _nearest_rank(vals, q), (g, name)


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_sessions_match_a_walk_over_sorted_times(spark):
    draw = random.Random(8)
    gap = 1800
    # Pauses around the gap's length, so that slots are crossed with and without a new session.
    times = {src: list(itertools.accumulate(draw.choice([0, 1, 900, gap - 1, gap, gap + 1, 3 * gap]) for _ in range(60)))
             for src in ("10.0.0.1", "10.0.0.2", "::1")}
    rows = [(src, t, draw.choice(["ddos", "Benign", None])) for src, ts in times.items() for t in ts]
    flows = spark.createDataFrame([*rows, (None, 5, "ddos")], "src_ip string, t long, label string").select(
        "src_ip", F.timestamp_seconds("t").alias("flow_start"), "label")
    want = []
    for src in times:
        last = None
        for _, t, label in sorted((r for r in rows if r[0] == src), key=lambda r: r[1]):
            if last is None or t - last > gap:
                want.append([src, t, t, 0, 0])
            last = want[-1][2] = t
            want[-1][3] += 1
            want[-1][4] += label == "ddos"
    got = activity.source_sessions(flows).select(
        "src_ip", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "flows", "attack_flows").collect()
    assert sorted(map(list, got)) == sorted(want)


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(150)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long chain
    edges += [("hub", f"h{i}") for i in range(40)] + [("x", "x")]  # a hub and a self-loop
    df = spark.createDataFrame(edges, "x string, y string")
    got = dict(spark_rows(graph.connected_components(df)))
    assert got == _components_brute(edges)


def test_attack_graph_components_sizes(spark):
    silver = clean.silver_from_flows(spark.read.parquet(f"{data_dir('odd')}/flow_records.parquet"))
    out = graph.attack_graph_components(silver).collect()
    links = silver.where((F.col("label") == "ddos") & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    expected = _components_brute([(r.src_ip, r.dst_ip) for r in links.select("src_ip", "dst_ip").collect()])
    assert {r.address: r.component for r in out} == expected
    sizes = Counter(expected.values())
    assert all(r.component_size == sizes[r.component] for r in out)


@pytest.mark.parametrize("edges_per_part", [1_000_000, 2])
def test_pagerank_matches_power_iteration(spark, edges_per_part):
    rng = random.Random(11)
    nodes = [f"v{i}" for i in range(40)]
    edges = Counter((rng.choice(nodes[:30]), rng.choice(nodes)) for _ in range(150))
    df = spark.createDataFrame([(s, d, w) for (s, d), w in edges.items()], "src string, dst string, w bigint")
    got = dict(spark_rows(graph.pagerank(df, edges_per_part=edges_per_part)))
    names = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for (s, _), w in edges.items():
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.zeros(n)
        for (s, d), w in edges.items():
            new[idx[d]] += r[idx[s]] * w / out[idx[s]]
        new = 0.15 / n + 0.85 * (new + r[out == 0].sum() / n)
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for name in names:
        assert abs(got[name] - r[idx[name]]) / r[idx[name]] < 1e-4


def test_approx_distinct_within_bounds(spark):
    flows = spark.read.parquet(f"{data_dir('sf0.01')}/flow_records.parquet")
    approx = {(r.dst_port, r.is_attack): r for r in sketches.approx_distinct_sources_per_port(flows).collect()}
    exact = {(r.dst_port, r.is_attack): r for r in breakdowns.distinct_sources_per_port(flows).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.flows == e.flows
        if e.sources == 0:
            assert a.sources == 0
        else:
            assert abs(a.sources - e.sources) <= 0.2 * e.sources


def test_approx_quantiles_within_rank_error(spark):
    silver = clean.silver_from_flows(spark.read.parquet(f"{data_dir('sf0.01')}/flow_records.parquet"))
    got = {r.label: r for r in sketches.approx_duration_quantiles(silver).collect()}
    values = defaultdict(list)
    for r in silver.select("label", "flow_duration").collect():
        values[r.label]
        if r.flow_duration is not None:
            values[r.label].append(r.flow_duration)
    for label, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[label].durations == n
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            if n == 0:
                assert got[label][name] is None
                continue
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            v = got[label][name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - slack <= target <= hi + slack, (label, name)


def test_heavy_hitters_bounds(spark):
    flows = spark.read.parquet(f"{data_dir('sf0.01')}/flow_records.parquet")
    attacks = [r.src_ip for r in flows.where(F.col("label") == "ddos").select("src_ip").collect()]
    n = len(attacks)
    true = Counter(a for a in attacks if a is not None)
    got = dict(spark_rows(sketches.heavy_hitter_sources(flows)))
    for ip, c in true.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert true[ip] >= 0.005 * n
        assert abs(est - true[ip]) <= 0.001 * n


def test_sampling_is_repeatable(spark):
    flows = spark.read.parquet(f"{data_dir('sf0.01')}/flow_records.parquet")
    a = spark_rows(sketches.sampled_traffic_by_label(flows, 0.05, seed=9))
    b = spark_rows(sketches.sampled_traffic_by_label(flows, 0.05, seed=9))
    assert sorted(a, key=repr) == sorted(b, key=repr)
    est = {r[0]: r[2] for r in a}
    true = dict(spark_rows(flows.groupBy("label").count()))
    assert abs(est["ddos"] - true["ddos"]) <= 0.2 * true["ddos"]
