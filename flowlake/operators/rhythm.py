"""Regularity and change in traffic over time: contacts on a timer, and hours at which a port's level shifts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import utc_date, utc_hour
from flowlake.storage import checkpoint_root


def beaconing_sources(flows: DataFrame, min_gaps: int = 5) -> DataFrame:
    """How regularly each source contacts each target.

    Per pair with at least `min_gaps` pauses between its distinct flow starts:
    contacts, interval_seconds (the median pause) and regularity, the share of
    pauses within 10% of it. Pauses are found within each day and between days,
    and then counted by length, so no pair's contacts are ever sorted in one task.
    """
    checkpoint_root(flows.sparkSession)
    pair = ["src_ip", "dst_ip"]
    starts = flows.where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()).select(
        *pair, utc_date(F.col("flow_start")).alias("day"), F.unix_micros("flow_start").alias("at")).distinct()
    day = Window.partitionBy(*pair, "day")
    marked = starts.select(*pair, "day", "at", F.lag("at").over(day.orderBy("at")).alias("before"), F.max("at").over(day).alias("last")).checkpoint()
    overnight = marked.where("before IS NULL").withColumn("before", F.lag("last").over(Window.partitionBy(*pair).orderBy("day")))
    pauses = marked.where("before IS NOT NULL").unionByName(overnight.where("before IS NOT NULL"))
    counts = pauses.groupBy(*pair, (F.col("at") - F.col("before")).alias("pause")).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy(*pair)
    upto = F.sum("n").over(every.orderBy("pause").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumn("gaps", F.sum("n").over(every)).withColumn("upto", upto).where(F.col("gaps") >= min_gaps)
    # Twice the median: the two middle pauses, which are one and the same where their number is odd.
    middle = [F.min(F.when(F.col("upto") * 2 >= F.col("gaps") + extra, F.col("pause"))).over(every) for extra in (0, 1)]
    counts = counts.withColumn("twice", middle[0] + middle[1])
    near = F.abs(F.col("pause") * 2 - F.col("twice")) * 10 <= F.col("twice")
    return counts.groupBy(*pair).agg(
        (F.first("gaps") + 1).alias("contacts"), (F.first("twice") / 2_000_000).alias("interval_seconds"),
        (F.coalesce(F.sum(F.when(near, F.col("n"))), F.lit(0)) / F.first("gaps")).alias("regularity"))


def change_points(at: np.ndarray, counts: np.ndarray, length: int, penalty: float = 10.0) -> list[int]:
    """Where to cut a series into runs of one level each, given its counts that are not 0 and their places in order.

    A run of S events in L steps scores S ln(S / L), the likelihood of a constant
    rate; each cut costs the penalty. Among equal scores fewer cuts win, then
    earlier ones. A best cut never parts equal neighbours (the score is convex
    along them), so only places where the count changes are tried, and of these
    not those that can no longer be the last cut of a best division.
    """
    places = np.unique(np.concatenate([[0], at, at + 1, [length]]))
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    total = before[np.searchsorted(at, places)]  # events before each place
    level = np.zeros(len(places))
    level[np.searchsorted(places, at)] = counts
    changes = np.flatnonzero(np.diff(level[:-1])) + 1
    places, total = (x[np.concatenate([[0], changes, [len(places) - 1]])] for x in (places, total))
    close = 1e-9 * (1 + total[-1] * np.log(total[-1] + length))
    best: list[tuple[int, ...]] = [()]
    tried, scores = np.zeros(1, np.int64), np.zeros(1)  # starts of the last run, and the best score before each, its cut paid
    for end in range(1, len(places)):
        events = total[end] - total[tried]
        score = scores + events * np.log(np.maximum(events, 1) / (places[end] - places[tried]))
        top = score.max()
        ways = [best[k] + ((int(places[k]),) if k else ()) for k in tried[score >= top - close]]
        best.append(min(ways, key=lambda cuts: (len(cuts), cuts)))
        kept = score >= top - penalty - close
        tried, scores = np.append(tried[kept], end), np.append(scores[kept], top - penalty)
    return list(best[-1])


def traffic_change_points(silver: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The hours at which a port's traffic shifts to another level: dst_port, change_start, level_before and level_after.

    The axis is the UTC hours that hold any flow; a port has 0 where it has
    none. Levels are flows per hour. Flows are counted by port and hour first, so
    a port's series has at most one number for each hour.
    """
    checkpoint_root(silver.sparkSession)
    counted = silver.groupBy("dst_port", F.unix_seconds(utc_hour(F.col("flow_start"))).alias("hour")).agg(
        F.count(F.lit(1)).alias("flows")).checkpoint()
    axis = np.array(sorted(r.hour for r in counted.select("hour").distinct().collect()), np.int64)  # at most 8,784 a year
    series = counted.where("dst_port IS NOT NULL").groupBy("dst_port").agg(F.array_sort(F.collect_list(F.struct("hour", "flows"))).alias("hours"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for port, hours, flows in zip(*(c.to_pylist() for c in batch.columns)):
                at, upto = np.searchsorted(axis, hours), np.concatenate([[0], np.cumsum(flows)])
                edges = np.array([0, *change_points(at, np.array(flows), len(axis), penalty), len(axis)])
                levels = np.diff(upto[np.searchsorted(at, edges)]) / np.diff(edges)
                out += zip([port] * (len(edges) - 2), axis[edges[1:-1]].tolist(), levels[:-1].tolist(), levels[1:].tolist())
            kinds = (pa.int32(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)],
                                             ["dst_port", "hour", "level_before", "level_after"])

    found = series.select("dst_port", "hours.hour", "hours.flows").mapInArrow(cut, "dst_port int, hour long, level_before double, level_after double")
    return found.select("dst_port", F.timestamp_seconds("hour").alias("change_start"), "level_before", "level_after")
