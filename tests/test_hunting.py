"""Attackers' habits against brute force: sequences, timers, level shifts, similar sources, dense cores, sources per period."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from compare import assert_same, spark_rows
from data_paths import data_dir
from flowlake.operators import graph, rhythm, sequences
from flowlake.plans import hunting, inputs
from flowlake.sources import daily_sources

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FLOWS = "src_ip string, dst_ip string, dst_port int, flow_start timestamp, label string, ports int"


def _flows(spark, rows):
    """Made-up flows from (source, target, port, seconds, label)."""
    return spark.createDataFrame([(s, d, p, START + dt.timedelta(seconds=t), label, 1) for s, d, p, t, label in rows], FLOWS).repartition(3)


def _sequences(rows, share):
    first = {}
    for s, _, p, t, label in rows:
        if label == "ddos" and s is not None and p is not None:
            first[s, p] = min(t, first.get((s, p), t))
    reached = defaultdict(list)
    for (s, p), t in first.items():
        reached[s].append((t, p))
    found = Counter()
    for ports in reached.values():
        for n in range(1, len(ports) + 1):
            for chosen in itertools.combinations(sorted(ports), n):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    found[tuple(p for _, p in chosen)] += 1
    return {k: n for k, n in found.items() if n >= share * len(reached)}


@pytest.mark.parametrize("share", [0.02, 0.3])
def test_attack_sequences(spark, share):
    draw = random.Random(3)
    rows = [(draw.choice([None, *"abcdefghijklmnop"]), "t", draw.choice([None, 80, 443, 22, 53, 25, 8]), draw.randrange(12), draw.choice(["ddos", "ddos", "Benign", None]))
            for _ in range(300)]
    found = {tuple(r.ports): r.sources for r in sequences.attack_sequences(_flows(spark, rows), share).collect()}
    assert found == _sequences(rows, share) and max(map(len, found)) > 1
    assert sequences.attack_sequences(_flows(spark, rows[:0])).count() == 0


def test_beaconing_sources(spark):
    draw = random.Random(4)
    rows = [("timer", "c", 1, 3600 * n, None) for n in range(60)] * 2 + [("lazy", "c", 1, n, None) for n in range(5)] + [(None, "c", 1, 5, "x")]
    rows += [(draw.choice("ab"), draw.choice("cde"), n, draw.choice([draw.randrange(400_000), 600 * draw.randrange(500)]), "ddos") for n in range(400)]
    want = []
    pairs = defaultdict(set)
    for s, d, _, t, _ in rows:
        pairs[s, d].add(t)
    for (s, d), times in pairs.items():
        gaps = [b - a for a, b in itertools.pairwise(sorted(times))]
        if s is not None and len(gaps) >= 5:
            middle = median(gaps)
            want.append((s, d, len(times), float(middle), sum(abs(g - middle) * 10 <= middle for g in gaps) / len(gaps)))
    found = spark_rows(rhythm.beaconing_sources(_flows(spark, rows)))
    assert_same(found, want)
    assert [r[2:] for r in found if r[0] == "timer"] == [(60, 3600.0, 1.0)]


def _cuts(counts, penalty):
    """Every way to cut a series, by its score, then the number of cuts, then their places."""
    best = None
    for n in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), n):
            runs = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise([0, *cuts, len(counts)])]
            score = sum(s * math.log(s / length) for s, length in runs if s) - penalty * n
            if best is None or score > best[0] + 1e-9:
                best = (score, list(cuts))
    return best[1]


def test_change_points():
    draw = random.Random(5)
    series = [[7], [0, 0, 0], [5] * 12, [0, 40] * 5, [3, 3, 3, 90, 90, 3, 3], [9, 0, 0, 9], [0, 30, 0, 0, 30, 0]]
    series += [[draw.choice([0, 1, 2, 20, 21, 60]) for _ in range(draw.randint(2, 11))] for _ in range(150)]
    for counts in series:
        for penalty in (3.0, 10.0):
            at = np.flatnonzero(counts)
            assert rhythm.change_points(at, np.array(counts)[at], len(counts), penalty) == _cuts(counts, penalty), counts


def test_traffic_change_points(spark):
    # Hours 3 and 4 hold no flow of any port and are skipped; port 2 is level.
    hours, rows = [0, 1, 2, 5, 6, 7], []
    for at, one in zip(hours, [2, 1, 2, 50, 50, 49]):
        rows += [("a", "t", 1, 3600 * at + n, "x") for n in range(one)] + [("a", "t", 2, 3600 * at + n, "x") for n in range(4)] + [("a", "t", None, 3600 * at, "x")]
    found = rhythm.traffic_change_points(_flows(spark, rows)).collect()
    assert [(r.dst_port, r.change_start.astimezone(dt.timezone.utc), r.level_before, r.level_after) for r in found] == [
        (1, START + dt.timedelta(hours=5), 5 / 3, 149 / 3)]
    assert rhythm.traffic_change_points(_flows(spark, [])).count() == 0


def _groups(nodes, linked):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in linked:
        group[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def _cores(links):
    near = defaultdict(set)
    for a, b in links:
        if a != b and a is not None:
            near[a].add(b)
            near[b].add(a)
    degree, core, k = {n: len(x) for n, x in near.items()}, {}, 0
    left = {n: set(x) for n, x in near.items()}
    while left:
        n = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[n]))
        core[n] = k
        for other in left.pop(n):
            left[other].discard(n)
    return {(n, degree[n], core[n]) for n in near}


def test_attack_graph_cores(spark):
    draw = random.Random(7)
    links = [(f"a{int(draw.random() ** 2 * 60)}", f"a{int(draw.random() ** 3 * 60)}") for _ in range(500)] + [("x", "x"), (None, "y"), ("p", "q")]
    rows = [(a, b, 1, 1, "ddos") for a, b in links] + [("u", "v", 1, 1, "Benign")]
    found = {tuple(r) for r in graph.attack_graph_cores(_flows(spark, rows)).collect()}
    assert found == _cores(links) and max(r[2] for r in found) > 4
    assert graph.attack_graph_cores(_flows(spark, [])).count() == 0


def test_sources_in_period(spark, tmp_path):
    """Summaries that grow export by export, one of them twice, answer as one pass over all flows does."""
    flows = inputs.flows(spark, data_dir("sf0.001")).select("src_ip", "label", "flow_start", "file_id").persist()
    path = str(tmp_path / "summaries")
    for part in ("file_id % 2 = 0", "file_id % 2 = 1", "file_id % 2 = 0"):
        daily_sources.add_flows(spark, path, flows.where(part))
    found = {(r.last_day, r.days): (r.sources, r.attack_sources) for r in daily_sources.sources_in_periods(daily_sources.read_summaries(spark, path)).collect()}
    seen = [(r.flow_start.astimezone(dt.timezone.utc).date(), r.src_ip, r.label) for r in flows.collect()]
    days = {day for day, _, _ in seen}
    assert set(found) == {(day, n) for day in days for n in (1, 7, 30)}
    for (day, n), (sources, attackers) in found.items():
        rows = [(s, label) for at, s, label in seen if s is not None and dt.timedelta(0) <= day - at < dt.timedelta(days=n)]
        for got, exact in ((sources, len({s for s, _ in rows})), (attackers, len({s for s, label in rows if label == "ddos"}))):
            assert abs(got - exact) <= 0.1 * exact
    assert spark.read.parquet(path).count() == len(days)
    again = hunting.sources_in_period(spark, data_dir("sf0.001"), path).collect()
    assert {(r.last_day, r.days): (r.sources, r.attack_sources) for r in again} == found
