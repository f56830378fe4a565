"""Time-based views of flow activity: first/last seen, sessions, bursts, scans, timelines.

Minutes, hours and dates are UTC and computed from epoch seconds, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import attack_filter, count_where, is_attack, is_benign, ratio_half_up, utc_date, utc_hour, utc_minute


def first_last_seen(flows: DataFrame) -> DataFrame:
    """Per non-null source: first and last flow start, flows, attack flows, distinct UTC days active."""
    rows = flows.where(F.col("src_ip").isNotNull())
    return rows.groupBy("src_ip").agg(
        F.min("flow_start").alias("first_seen"),
        F.max("flow_start").alias("last_seen"),
        F.count(F.lit(1)).alias("flows"),
        count_where(is_attack(F.col("label"))).alias("attack_flows"),
        F.count_distinct(utc_date(F.col("flow_start"))).alias("active_days"),
    )


def source_sessions(silver: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Activity sessions per source: a new session starts after a gap longer than gap_seconds.

    Flows within one slot as long as the gap are never apart by more than it, so
    pauses are found between slots: a source that floods for weeks has a few
    rows a day in its ordered window, whatever its flows.
    """
    slot = F.floor(F.unix_seconds("flow_start") / gap_seconds).alias("_slot")
    slots = silver.where(F.col("src_ip").isNotNull()).groupBy("src_ip", slot).agg(
        F.min("flow_start").alias("_first"), F.max("flow_start").alias("_last"),
        F.count(F.lit(1)).alias("_flows"), count_where(is_attack(F.col("label"))).alias("_attacks"))
    in_order = Window.partitionBy("src_ip").orderBy("_slot")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = slots.withColumn("_new", F.when(pause.isNull() | (pause > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy("src_ip", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_flows").cast("bigint").alias("flows"),
        F.sum("_attacks").cast("bigint").alias("attack_flows"),
    ).drop("_session")


def burst_sources(flows: DataFrame, threshold: int = 100) -> DataFrame:
    """(source, UTC minute) pairs with at least `threshold` flow starts, with attacks and distinct targets."""
    rows = flows.where(F.col("src_ip").isNotNull()).withColumn("minute_start", utc_minute(F.col("flow_start")))
    per = rows.groupBy("src_ip", "minute_start").agg(
        F.count(F.lit(1)).alias("flows"),
        count_where(is_attack(F.col("label"))).alias("attack_flows"),
        F.count_distinct("dst_ip").alias("distinct_targets"),
    )
    return per.where(F.col("flows") >= threshold)


def port_scan_sources(flows: DataFrame, min_ports: int = 20) -> DataFrame:
    """(source, target, UTC hour) triples touching at least `min_ports` distinct destination ports."""
    rows = flows.where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull() & F.col("dst_port").isNotNull())
    per = rows.withColumn("hour_start", utc_hour(F.col("flow_start"))).groupBy("src_ip", "dst_ip", "hour_start").agg(
        F.count_distinct("dst_port").alias("ports"), F.count(F.lit(1)).alias("flows"))
    return per.where(F.col("ports") >= min_ports)


def attack_timeline(silver: DataFrame) -> DataFrame:
    """Per UTC minute with flows: attack, benign and other flows, and distinct attacking sources."""
    label = F.col("label")
    attack = is_attack(label)
    return silver.withColumn("minute_start", utc_minute(F.col("flow_start"))).where(
        F.col("minute_start").isNotNull()).groupBy("minute_start").agg(
        count_where(attack).alias("attack_flows"),
        count_where(is_benign(label)).alias("benign_flows"),
        count_where(~attack & ~is_benign(label)).alias("other_flows"),
        F.count_distinct(F.when(attack, F.col("src_ip"))).alias("attack_sources"),
    )


def hourly_attack_rate_by_port(silver: DataFrame, min_flows: int = 50) -> DataFrame:
    """Attack share per (UTC hour, port) for pairs with at least `min_flows` flows."""
    rows = silver.where(F.col("dst_port").isNotNull()).withColumn("hour_start", utc_hour(F.col("flow_start")))
    per = rows.groupBy("hour_start", "dst_port").agg(
        F.count(F.lit(1)).alias("total_flows"), count_where(is_attack(F.col("label"))).alias("attack_flows"))
    per = per.where(F.col("total_flows") >= min_flows)
    return per.withColumn("attack_rate", ratio_half_up(F.col("attack_flows"), F.col("total_flows"), 4))


def daily_attack_summary(silver: DataFrame) -> DataFrame:
    """Per UTC day of flow start: flows, attack flows, attack share (half up, 4 places),
    distinct attacking sources and distinct attacked destination ports.

    The day-level trend of the cleaned traffic, one row per day with flows.
    """
    attack = is_attack(F.col("label"))
    per = silver.where(F.col("flow_start").isNotNull()).groupBy(utc_date(F.col("flow_start")).alias("flow_date")).agg(
        F.count(F.lit(1)).alias("flows"),
        count_where(attack).alias("attack_flows"),
        F.count_distinct(F.when(attack, F.col("src_ip"))).alias("attack_sources"),
        F.count_distinct(F.when(attack, F.col("dst_port"))).alias("attacked_ports"),
    )
    return per.select("flow_date", "flows", "attack_flows",
                      ratio_half_up(F.col("attack_flows"), F.col("flows"), 4).alias("attack_share"),
                      "attack_sources", "attacked_ports")


def attack_incidents(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Attack flows on each target grouped into incidents, split by pauses longer than the gap.

    Returns dst_ip, incident_start, incident_end, attack_flows, attack_sources,
    fwd_packets and peak_minute_flows. Flows within one slot as long as the gap
    are never apart by more than it, so pauses are found between slots: a target
    under constant attack has a few rows a day in its ordered window, whatever
    its flows.
    """
    attacks = silver.where(attack_filter(F.col("label")))
    parts = attacks.groupBy("dst_ip", "src_ip", utc_minute(F.col("flow_start")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tot_fwd_pkts").alias("fwd"), F.min("flow_start").alias("first"),
        F.max("flow_start").alias("last")).checkpoint()
    slot = F.floor(F.unix_seconds("minute") / (gap_minutes * 60)).alias("slot")
    minutes = parts.groupBy("dst_ip", "minute").agg(
        F.sum("n").alias("n"), F.sum("fwd").alias("fwd"), F.min("first").alias("first"), F.max("last").alias("last"))
    slots = minutes.groupBy("dst_ip", slot).agg(
        F.sum("n").alias("n"), F.max("n").alias("peak"), F.sum("fwd").alias("fwd"), F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("dst_ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("opens", F.when(pause.isNull() | (pause > gap_minutes * 60_000_000), F.col("first")))
    slots = starts.withColumn("incident_start", F.last("opens", ignorenulls=True).over(in_order)).checkpoint()
    sources = parts.where("src_ip IS NOT NULL").select("dst_ip", slot, "src_ip").distinct().join(
        slots.select("dst_ip", "slot", "incident_start"), ["dst_ip", "slot"]).select("dst_ip", "incident_start", "src_ip").distinct()
    sources = sources.groupBy("dst_ip", "incident_start").agg(F.count(F.lit(1)).alias("attack_sources"))
    incidents = slots.groupBy("dst_ip", "incident_start").agg(
        F.max("last").alias("incident_end"), F.sum("n").alias("attack_flows"), F.sum("fwd").alias("fwd_packets"),
        F.max("peak").alias("peak_minute_flows"))
    return incidents.join(sources, ["dst_ip", "incident_start"], "left").select(
        "dst_ip", "incident_start", "incident_end", "attack_flows", F.coalesce("attack_sources", F.lit(0)).cast("bigint").alias("attack_sources"),
        "fwd_packets", "peak_minute_flows")
