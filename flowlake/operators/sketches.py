"""Approximate answers from mergeable sketches and samples, each with a stated error bound.

Every sketch here is a built-in Spark aggregate: per-task partial sketches are
merged after a small shuffle, so memory per group stays bounded however large
the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import attack_filter, is_attack


def approx_distinct_sources_per_port(flows: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Per (dst_port, is_attack): estimated distinct sources (HyperLogLog++, relative s.d. `rsd`) and exact flows."""
    return flows.groupBy("dst_port", is_attack(F.col("label")).alias("is_attack")).agg(
        F.approx_count_distinct("src_ip", rsd).alias("sources"), F.count(F.lit(1)).alias("flows"))


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: exact count of durations and approximate p50, p90, p99 (rank error about 1/accuracy)."""
    q = F.percentile_approx("flow_duration", [0.5, 0.9, 0.99], accuracy)
    per = silver.groupBy("label").agg(F.count("flow_duration").alias("durations"), q.alias("_q"))
    return per.select("label", "durations", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_sources(flows: DataFrame, share: float = 0.01, max_items: int = 10_000) -> DataFrame:
    """Sources carrying at least `share` of attack flows, found in one pass with a frequent-items sketch.

    With `max_items` tracked counters the count error is about 3.5/max_items of
    the attack flows (0.035% by default). Items are reported when their estimate
    reaches 0.75 * share of all attack flows, which keeps every source at or
    above `share` and none below share / 2.
    """
    attacks = flows.where(attack_filter(F.col("label")))
    k = int(2 / share)
    sketch = attacks.agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col("src_ip"), F.lit(k), F.lit(max_items)).alias("_top"))
    items = sketch.select("_n", F.explode("_top").alias("_t")).select(
        "_n", F.col("_t.item").alias("src_ip"), F.col("_t.count").alias("est_attack_flows"))
    return items.where(F.col("src_ip").isNotNull() & (F.col("est_attack_flows") >= F.lit(0.75 * share) * F.col("_n"))
                       ).select("src_ip", F.col("est_attack_flows").cast("bigint"))


def sampled_traffic_by_label(flows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per label in a Bernoulli row sample: sampled rows and scaled flow and forward-packet totals.

    `flows` is a Parquet scan. Whether a row is kept follows from the seed and
    the row's place in its file, so the sample does not depend on how files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = flows.where(F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))
    return sample.groupBy("label").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_flows"),
        (F.coalesce(F.sum("tot_fwd_pkts"), F.lit(0)) / F.lit(fraction)).alias("est_fwd_packets"),
    )
