"""Orders in which attack sources move from port to port.

Sources that reach the same ports in the same order are counted as one row
with a weight, so the work grows with the number of different orders, not with
the number of sources. Sequences grow by one port a round: a row keeps the
sequence found so far and the ports that its sources reached after it.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import attack_filter
from flowlake.sizing import broadcast_if_small
from flowlake.storage import checkpoint_root


def _orders(reached: DataFrame) -> DataFrame:
    """From (src_ip, dst_port, at) to each order of ports, in steps of ports first reached together, with its sources."""
    steps = reached.groupBy("src_ip", "at").agg(F.array_sort(F.collect_list("dst_port")).alias("ports"))
    orders = steps.groupBy("src_ip").agg(F.array_sort(F.collect_list(F.struct("at", "ports"))).alias("steps"))
    return orders.groupBy(F.col("steps.ports").alias("rest")).agg(F.count(F.lit(1)).alias("sources"))


def attack_sequences(flows: DataFrame, share: float = 0.02) -> DataFrame:
    """Sequences of different ports that at least `share` of all attacking sources reach in this order.

    A source reaches a port with its first attack flow to it, on any target.
    Ports first reached at the same time have no order; other ports in between
    don't matter. Returns ports and sources.
    """
    checkpoint_root(flows.sparkSession)
    attacks = flows.where(attack_filter(F.col("label")) & F.col("src_ip").isNotNull() & F.col("dst_port").isNotNull())
    reached = attacks.groupBy("src_ip", "dst_port").agg(F.min("flow_start").alias("at")).checkpoint()
    least = math.ceil(Decimal(str(share)) * reached.select("src_ip").distinct().count()) or 1
    # A sequence is at most as frequent as each of its ports.
    ports = reached.groupBy("dst_port").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("dst_port")
    rows = _orders(reached.join(broadcast_if_small(ports, 65_536), "dst_port"))
    rows = rows.select(F.array().cast("array<int>").alias("ports"), "rest", "sources").checkpoint()
    found = []
    while True:
        steps = rows.select("ports", "rest", "sources", F.posexplode("rest").alias("step", "together"))
        longer = steps.select(F.explode("together").alias("port"), "ports", "sources",
                              F.slice("rest", F.col("step") + 2, F.size("rest")).alias("rest"))
        longer = longer.select(F.concat("ports", F.array("port")).alias("ports"), "rest", "sources")
        frequent = longer.groupBy("ports").agg(F.sum("sources").alias("sources")).where(F.col("sources") >= least).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        rows = longer.where(F.size("rest") > 0).join(broadcast_if_small(frequent.select("ports"), 100_000), "ports")
        rows = rows.groupBy("ports", "rest").agg(F.sum("sources").alias("sources")).checkpoint()
