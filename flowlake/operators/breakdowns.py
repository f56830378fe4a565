"""Breakdowns of silver traffic by label, port, protocol, address and network.

All are grouped aggregations with partial (map-side) aggregation, so a hot
key such as a flooding host or port 443 is merged inside each task before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import attack_filter, col, count_where, float_column_names, is_attack, is_benign
from flowlake.functions.joins import join_null_safe
from flowlake.functions.net import ipv4_subnet24

TOP_K = 20


def top_target_ips(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k destinations with the most attack flows, with their distinct attacking sources."""
    attacks = silver.where(attack_filter(F.col("label")))
    per = attacks.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("attack_flows"), F.count_distinct("src_ip").alias("attack_sources"))
    return per.orderBy(F.col("attack_flows").desc(), F.col("dst_ip").asc_nulls_last()).limit(k)


def distinct_sources_per_port(flows: DataFrame) -> DataFrame:
    """Per (dst_port, is_attack): exact distinct non-null sources and flows."""
    return flows.groupBy("dst_port", is_attack(F.col("label")).alias("is_attack")).agg(
        F.count_distinct("src_ip").alias("sources"), F.count(F.lit(1)).alias("flows"))


def protocol_label_mix(silver: DataFrame) -> DataFrame:
    """Per (protocol, label): flows and their share of the protocol's flows."""
    per = silver.groupBy("protocol", "label").agg(F.count(F.lit(1)).alias("flows"))
    # After aggregation a protocol holds one row per label, so this window is small.
    total = F.sum("flows").over(Window.partitionBy("protocol"))
    return per.withColumn("share_of_protocol", F.col("flows") / total)


def bytes_by_label(silver: DataFrame) -> DataFrame:
    """Per label: flows, forward and backward bytes, mean bytes per flow where both are known."""
    both = F.col("totlen_fwd_pkts") + F.col("totlen_bwd_pkts")
    return silver.groupBy("label").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("totlen_fwd_pkts").cast("bigint").alias("fwd_bytes"),
        F.sum("totlen_bwd_pkts").cast("bigint").alias("bwd_bytes"),
        F.avg(both).alias("mean_bytes_per_flow"),
    )


def feature_means_by_label(silver: DataFrame) -> DataFrame:
    """Per label: flows and the mean of each floating-point feature, named avg_<column>."""
    return silver.groupBy("label").agg(
        F.count(F.lit(1)).alias("flows"),
        *[F.avg(col(c)).alias("avg_" + c) for c in float_column_names(silver)])


def label_port_pivot(silver: DataFrame) -> DataFrame:
    """Per dst_port: ddos_flows, benign_flows and other_flows (other spellings and null included)."""
    label = F.col("label")
    return silver.groupBy("dst_port").agg(
        count_where(is_attack(label)).alias("ddos_flows"),
        count_where(is_benign(label)).alias("benign_flows"),
        count_where(~is_attack(label) & ~is_benign(label)).alias("other_flows"),
    )


def traffic_rollup(silver: DataFrame) -> DataFrame:
    """Flows and packets over the rollup of (protocol, dst_port, label), with `level` naming the set."""
    packets = F.col("tot_fwd_pkts").cast("bigint") + F.col("tot_bwd_pkts").cast("bigint")
    agg = silver.rollup("protocol", "dst_port", "label").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("flows"),
        F.sum(packets).cast("bigint").alias("packets"),
    )
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "protocol", "dst_port", "label", "flows", "packets")


def source_subnet_attacks(silver: DataFrame) -> DataFrame:
    """Per /24 network of valid IPv4 sources: attack flows and distinct attacking hosts."""
    attacks = silver.where(attack_filter(F.col("label"))).select(
        ipv4_subnet24(F.col("src_ip")).alias("subnet"), "src_ip")
    return attacks.where(F.col("subnet").isNotNull()).groupBy("subnet").agg(
        F.count(F.lit(1)).alias("attack_flows"), F.count_distinct("src_ip").alias("attack_hosts"))


def source_rank_per_port(silver: DataFrame, k: int = 5) -> DataFrame:
    """Within each port, the k sources with most attack flows (ties by address), ranked from 1.

    The rank filter lets Spark insert a partial per-port limit before the
    window's shuffle, so a port with many sources sends at most k rows per task.
    """
    attacks = silver.where(attack_filter(F.col("label")) & F.col("dst_port").isNotNull() & F.col("src_ip").isNotNull())
    per = attacks.groupBy("dst_port", "src_ip").agg(F.count(F.lit(1)).alias("attack_flows"))
    w = Window.partitionBy("dst_port").orderBy(F.col("attack_flows").desc(), F.col("src_ip").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("dst_port", F.col("rank").cast("int"), "src_ip", "attack_flows")


# Values per bucket grow by a factor of 2^(1/_BUCKETS_PER_OCTAVE).
_BUCKETS_PER_OCTAVE = 64


def _value_bucket(v: Column) -> Column:
    """An order-preserving bucket of an integer value on a fine logarithmic scale."""
    mag = F.floor(F.log2(F.abs(v).cast("double")) * _BUCKETS_PER_OCTAVE).cast("bigint") + 1
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0).cast("bigint"))


def nearest_rank_percentiles(df: DataFrame, group_col: str, value_col: str,
                             quantiles: Sequence[tuple[str, float]]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group: the value at position ceil(q*n).

    Distributed selection in three steps, none of which gathers a whole group
    (the first runs when this function is called; the rest stay lazy):
    1. count rows per (group, value) and per (group, value bucket), where
       buckets are a fine order-preserving log scale of the value;
    2. a running count over each group's few thousand buckets finds the bucket
       and the residual rank holding each target position;
    3. only the values of those target buckets are ordered to pick the answer.
    Returns group_col, `n` (non-null values) and one column per quantile name;
    all null for a group with no values.
    """
    g, v = col(group_col), col(value_col)
    # One count per (group, value), nulls included, feeds every later step. It is
    # checkpointed (to the session's checkpoint directory), so the input is read and
    # aggregated once: otherwise the optimizer pushes different filters into each
    # branch and recomputes the input for every one of them.
    counts_all = df.select(g.alias("_g"), v.alias("_v")).groupBy("_g", "_v").agg(
        F.count(F.lit(1)).alias("_c")).checkpoint()
    groups = counts_all.groupBy("_g").agg(
        F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(F.lit(0))).cast("bigint").alias("n"))
    counts = counts_all.where(F.col("_v").isNotNull()).withColumn("_b", _value_bucket(F.col("_v")))
    buckets = counts.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.withColumn("_upto", F.sum("_bc").over(wb)).withColumn("_before", F.col("_upto") - F.col("_bc"))
    wanted = F.array(*[
        F.struct(F.lit(name).alias("_q"),
                 F.ceil(F.lit(str(q)).cast("decimal(10,6)") * F.col("n")).cast("bigint").alias("_r"))
        for name, q in quantiles])
    targets = groups.where(F.col("n") > 0).select("_g", F.inline(wanted))
    hit = join_null_safe(targets, cum, ["_g"]).where((F.col("_r") > F.col("_before")) & (F.col("_r") <= F.col("_upto")))
    hit = hit.select("_g", "_q", "_b", (F.col("_r") - F.col("_before")).alias("_rr"))
    inside = join_null_safe(counts, hit, ["_g", "_b"])
    wv = Window.partitionBy("_g", "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_run", F.sum("_c").over(wv))
    picked = inside.where((F.col("_run") >= F.col("_rr")) & (F.col("_run") - F.col("_c") < F.col("_rr")))
    wide = picked.groupBy("_g").pivot("_q", [name for name, _ in quantiles]).agg(F.first("_v"))
    out = join_null_safe(groups, wide, ["_g"], "left")
    return out.select(F.col("_g").alias(group_col), F.col("n").cast("bigint").alias("n"),
                      *[F.col(name) for name, _ in quantiles])


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Per label: durations (non-null count) and exact nearest-rank p50, p90, p99 of flow_duration."""
    out = nearest_rank_percentiles(silver, "label", "flow_duration", [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)])
    return out.select("label", F.col("n").alias("durations"), "p50", "p90", "p99")
