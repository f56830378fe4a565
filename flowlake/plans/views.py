"""Read-only queries over a data directory, one function per report.

Each function takes (spark, data_dir), reads the input tables it needs from
data_dir and returns a DataFrame. The main work runs when the caller acts on
it; small aggregates the plan needs as constants (silver's column means, size
checks before a broadcast) run when the function is called. Reports described
as "in silver" clean the flow records on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators import activity, breakdowns, clean, corrections, enrichment, files, graph, profiles
from flowlake.operators import reports, sketches
from flowlake.plans import inputs
from flowlake.sources import export_lines as lines_src


# Reports that need nothing but a silver layer.
SILVER_REPORTS = {f.__name__: f for f in (
    reports.top_source_ips, reports.traffic_by_label, reports.attack_rate_by_port, reports.flow_duration_stats,
    breakdowns.top_target_ips, breakdowns.protocol_label_mix, breakdowns.bytes_by_label, breakdowns.duration_percentiles,
    breakdowns.feature_means_by_label, breakdowns.label_port_pivot, breakdowns.traffic_rollup, breakdowns.source_subnet_attacks,
    breakdowns.source_rank_per_port, activity.source_sessions, activity.attack_timeline, activity.hourly_attack_rate_by_port,
    activity.daily_attack_summary, activity.attack_incidents)}


# CSV exports -----------------------------------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every CSV data line, ID columns included, keyed by file_id and line_no."""
    return lines_src.parse_export_lines(inputs.export_lines(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type and non-empty count of every CSV header column, from all values."""
    return lines_src.infer_column_types(inputs.export_lines(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: documented columns missing, extra columns, order, ok."""
    return lines_src.check_headers(inputs.export_lines(spark, data_dir))


# Cleaning steps ----------------------------------------------------------------

def drop_id_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records without the export index and flow id."""
    return clean.drop_columns(inputs.flows(spark, data_dir))


def float_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The floating-point columns of the flow table, with positions and types."""
    return clean.float_columns(inputs.flows(spark, data_dir))


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with +-Infinity and NaN nulled in every double column."""
    return clean.null_non_finite(inputs.bronze(spark, data_dir))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean of each double column over its finite values."""
    return clean.column_means(inputs.flows(spark, data_dir))


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with non-finite doubles nulled and nulls filled with column means; no dedup."""
    return clean.impute_means(inputs.bronze(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bronze rows, values as stored."""
    return clean.deduplicate(inputs.bronze(spark, data_dir))


def measure_type_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report role: the bound column, its type and whether reports can use it."""
    return reports.type_guard(inputs.flows(spark, data_dir))


# Gold reports --------------------------------------------------------------------

def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_source_ips(inputs.silver(spark, data_dir))


def traffic_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_label(inputs.silver(spark, data_dir))


def attack_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_rate_by_port(inputs.silver(spark, data_dir))


def flow_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flow_duration_stats(inputs.silver(spark, data_dir))


# Profiles -------------------------------------------------------------------------

def non_finite_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.non_finite_profile(inputs.flows(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile(inputs.flows(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.label_variants(inputs.flows(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_report(inputs.flows(spark, data_dir))


def flow_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.flow_id_reuse(inputs.flows(spark, data_dir))


# Breakdowns ---------------------------------------------------------------------------

def top_target_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_target_ips(inputs.silver(spark, data_dir))


def distinct_sources_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.distinct_sources_per_port(inputs.flows(spark, data_dir))


def protocol_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.protocol_label_mix(inputs.silver(spark, data_dir))


def bytes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.bytes_by_label(inputs.silver(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.duration_percentiles(inputs.silver(spark, data_dir))


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.feature_means_by_label(inputs.silver(spark, data_dir))


def label_port_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.label_port_pivot(inputs.silver(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.traffic_rollup(inputs.silver(spark, data_dir))


def source_subnet_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.source_subnet_attacks(inputs.silver(spark, data_dir))


def source_rank_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.source_rank_per_port(inputs.silver(spark, data_dir))


# Activity over time ----------------------------------------------------------------------

def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.first_last_seen(inputs.flows(spark, data_dir))


def source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.source_sessions(inputs.silver(spark, data_dir))


def burst_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.burst_sources(inputs.flows(spark, data_dir))


def port_scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.port_scan_sources(inputs.flows(spark, data_dir))


def attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.attack_timeline(inputs.silver(spark, data_dir))


def hourly_attack_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_attack_rate_by_port(inputs.silver(spark, data_dir))


def daily_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of silver: flows, attacks, attack share, attacking sources, attacked ports."""
    return activity.daily_attack_summary(inputs.silver(spark, data_dir))


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks on each target as incidents, with their length, sources, volume and peak."""
    return activity.attack_incidents(inputs.silver(spark, data_dir))


# Joins to reference lists and announcements ---------------------------------------------

def blocklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.blocklist_matches(inputs.flows(spark, data_dir), inputs.ip_blocks(spark, data_dir))


def service_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.service_attack_summary(inputs.silver(spark, data_dir), inputs.port_services(spark, data_dir))


def sensor_attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.sensor_attack_share(inputs.flows(spark, data_dir), inputs.capture_files(spark, data_dir))


def label_spelling_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and stored label spelling: flows and whether exact matching counts it."""
    return enrichment.label_spelling_by_sensor(inputs.flows(spark, data_dir), inputs.capture_files(spark, data_dir))


def late_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.late_flow_report(inputs.flows(spark, data_dir), inputs.capture_files(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.manifest_reconciliation(inputs.capture_files(spark, data_dir), inputs.flows(spark, data_dir),
                                         inputs.export_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.redelivered_files(inputs.capture_files(spark, data_dir))


# Label corrections ------------------------------------------------------------------------

def corrected_attack_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack rate by port after applying label corrections before cleaning."""
    flows = inputs.flows(spark, data_dir)
    fixed = corrections.apply_corrections(flows, inputs.label_corrections(spark, data_dir))
    # Corrections change labels only, so the column means come from the flows as
    # stored and the corrections join runs once, for the rows.
    silver = clean.clean_to_silver(clean.to_bronze(fixed.drop("corrected")), means_from=clean.to_bronze(flows))
    return reports.attack_rate_by_port(silver)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.correction_audit(inputs.label_corrections(spark, data_dir), inputs.flows(spark, data_dir))


# Approximate answers ----------------------------------------------------------------------------

def approx_distinct_sources_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_sources_per_port(inputs.flows(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_duration_quantiles(inputs.silver(spark, data_dir))


def heavy_hitter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_sources(inputs.flows(spark, data_dir))


def sampled_traffic_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sampled_traffic_by_label(inputs.flows(spark, data_dir))


# Graphs --------------------------------------------------------------------------------------------

def attack_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.attack_graph_components(inputs.silver(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.host_pagerank(inputs.flows(spark, data_dir))
