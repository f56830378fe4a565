"""Reference SQL for the queries in flowlake.plans, written for DuckDB.

Each statement states what its query returns, over the input tables
registered as views under their own names (flow_records, capture_files, ...).
They are slow, single-machine restatements used only to test the Spark jobs
on small data. Timestamps are returned as naive UTC values; rounding half up
is spelled out with integer arithmetic so both engines agree on ties (the last
division to a double is exact while the scaled integer stays below 2^53, far
beyond the rates and mean durations of flow data).
"""

from __future__ import annotations

_DOUBLES = ("flow_byts_s", "flow_pkts_s", "fwd_pkt_len_mean", "bwd_pkt_len_mean", "flow_iat_mean")
_BRONZE = ("src_ip, src_port, dst_ip, dst_port, protocol, flow_start, flow_duration, tot_fwd_pkts, "
           "tot_bwd_pkts, totlen_fwd_pkts, totlen_bwd_pkts, flow_byts_s, flow_pkts_s, fwd_pkt_len_mean, "
           "bwd_pkt_len_mean, flow_iat_mean, syn_flag_cnt, label")
_FLOW = "file_id, row_idx, flow_id, " + _BRONZE


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


# Bronze columns with flow_start as a naive UTC timestamp.
_BRONZE_UTC = _BRONZE.replace("flow_start", "(flow_start AT TIME ZONE 'UTC') AS flow_start")


def _bronze_from(source: str) -> str:
    cols = [c.strip() for c in _BRONZE.split(",")]
    out = [_finite(c) if c in _DOUBLES else
           "(flow_start AT TIME ZONE 'UTC') AS flow_start" if c == "flow_start" else c for c in cols]
    return ", ".join(out) + f" FROM {source}"


def _silver_ctes(source: str = "flow_records") -> str:
    means = ", ".join(f"avg({c}) AS m_{c}" for c in _DOUBLES)
    cols = ", ".join(f"coalesce({c}, m_{c}) AS {c}" if c in _DOUBLES else c
                     for c in (x.strip() for x in _BRONZE.split(",")))
    return (f"WITH finite AS (SELECT {_bronze_from(source)}), "
            f"means AS (SELECT {means} FROM finite), "
            f"silver AS (SELECT DISTINCT {cols} FROM finite CROSS JOIN means) ")


SILVER = _silver_ctes()
_UTC = "(flow_start AT TIME ZONE 'UTC')"
_MINUTE = "(to_timestamp(floor(epoch(flow_start) / 60) * 60) AT TIME ZONE 'UTC')"
_HOUR = "(to_timestamp(floor(epoch(flow_start) / 3600) * 3600) AT TIME ZONE 'UTC')"
_DATE = f"CAST({_UTC} AS DATE)"
_ATTACK = "coalesce(label = 'ddos', false)"


def _half_up(num: str, den: str, scale: int) -> str:
    """num / den rounded half up (away from zero) at 1/scale, den > 0, as a double."""
    q = f"((2 * {scale} * abs(CAST({num} AS HUGEINT)) + {den}) // (2 * {den}))"
    return f"(CASE WHEN {num} < 0 THEN -{q} ELSE {q} END) / {float(scale)}"


TOP_SOURCE_IPS = SILVER + """
SELECT src_ip, count(*) AS attack_count FROM silver WHERE label = 'ddos'
GROUP BY src_ip ORDER BY attack_count DESC, src_ip ASC NULLS LAST LIMIT 20"""

TRAFFIC_BY_LABEL = SILVER + """
SELECT label, count(*) AS total_flows, CAST(sum(tot_fwd_pkts) AS BIGINT) AS total_fwd_packets,
       CAST(sum(tot_bwd_pkts) AS BIGINT) AS total_bwd_packets
FROM silver GROUP BY label ORDER BY label ASC NULLS FIRST"""

_PORT_RATES = """
SELECT dst_port, total_flows, attack_flows, {rate} AS attack_rate
FROM (SELECT dst_port, count(*) AS total_flows, count(*) FILTER (WHERE label = 'ddos') AS attack_flows
      FROM silver GROUP BY dst_port)
ORDER BY attack_rate DESC, dst_port ASC NULLS LAST LIMIT 20""".format(
    rate=_half_up("attack_flows", "total_flows", 10000))

ATTACK_RATE_BY_PORT = SILVER + _PORT_RATES

FLOW_DURATION_STATS = SILVER + """
SELECT label, {mean} AS mean_duration, min(flow_duration) AS min_duration, max(flow_duration) AS max_duration
FROM silver GROUP BY label""".format(
    mean=f"CASE WHEN count(flow_duration) > 0 THEN "
         f"{_half_up('sum(flow_duration)', 'count(flow_duration)', 100)} END")

SILVER_CLEAN = SILVER + "SELECT * FROM silver"

DROP_ID_COLUMNS = "SELECT file_id, " + _BRONZE_UTC + " FROM flow_records"

NULL_NON_FINITE = "SELECT " + _bronze_from("flow_records")

COLUMN_MEANS = "SELECT " + ", ".join(
    f"avg(CASE WHEN isfinite({c}) THEN {c} END) AS mean_{c}" for c in _DOUBLES) + " FROM flow_records"

IMPUTE_MEANS = SILVER.replace("SELECT DISTINCT", "SELECT ALL") + "SELECT * FROM silver"

DEDUPE_ROWS = "SELECT DISTINCT " + _BRONZE_UTC + " FROM flow_records"

FLOAT_COLUMNS = """
SELECT * FROM (VALUES ('flow_byts_s', 15, 'double'), ('flow_pkts_s', 16, 'double'),
  ('fwd_pkt_len_mean', 17, 'double'), ('bwd_pkt_len_mean', 18, 'double'), ('flow_iat_mean', 19, 'double'))
  AS t(column_name, position, data_type)"""

NON_FINITE_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 'Infinity'::DOUBLE) AS pos_inf, "
    f"count(*) FILTER (WHERE {c} = '-Infinity'::DOUBLE) AS neg_inf, count(*) FILTER (WHERE isnan({c})) AS nan, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE isfinite({c})) AS finite "
    f"FROM flow_records" for c in _DOUBLES)

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM flow_records"
    for c in (x.strip() for x in _FLOW.split(",")))

LABEL_VARIANTS = f"""
SELECT label, count(*) AS flows, lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS normalized,
       {_ATTACK} AS counted_as_attack
FROM flow_records GROUP BY label"""

DUPLICATE_REPORT = f"""
WITH b AS (SELECT label, count(*) AS rows FROM flow_records GROUP BY label),
     d AS (SELECT label, count(*) AS distinct_rows FROM (SELECT DISTINCT {_BRONZE} FROM flow_records) GROUP BY label),
     f AS (SELECT label, count(*) AS full_rows FROM (SELECT DISTINCT {_FLOW} FROM flow_records) GROUP BY label)
SELECT b.label, b.rows, d.distinct_rows, b.rows - d.distinct_rows AS removed, b.rows - f.full_rows AS verbatim_repeats
FROM b JOIN d ON b.label IS NOT DISTINCT FROM d.label JOIN f ON b.label IS NOT DISTINCT FROM f.label"""

FLOW_ID_REUSE = f"""
SELECT src_ip, dst_ip, {_UTC} AS flow_start, label, count(DISTINCT coalesce(flow_id, '<null>')) AS flow_ids,
       count(*) AS rows
FROM flow_records GROUP BY {_BRONZE} HAVING count(DISTINCT coalesce(flow_id, '<null>')) > 1"""

TOP_TARGET_IPS = SILVER + """
SELECT dst_ip, count(*) AS attack_flows, count(DISTINCT src_ip) AS attack_sources
FROM silver WHERE label = 'ddos' GROUP BY dst_ip ORDER BY attack_flows DESC, dst_ip ASC NULLS LAST LIMIT 20"""

DISTINCT_SOURCES_PER_PORT = f"""
SELECT dst_port, {_ATTACK} AS is_attack, count(DISTINCT src_ip) AS sources, count(*) AS flows
FROM flow_records GROUP BY dst_port, {_ATTACK}"""

PROTOCOL_LABEL_MIX = SILVER + """
SELECT protocol, label, flows, flows / sum(flows) OVER (PARTITION BY protocol) AS share_of_protocol
FROM (SELECT protocol, label, count(*) AS flows FROM silver GROUP BY protocol, label)"""

BYTES_BY_LABEL = SILVER + """
SELECT label, count(*) AS flows, CAST(sum(totlen_fwd_pkts) AS BIGINT) AS fwd_bytes,
       CAST(sum(totlen_bwd_pkts) AS BIGINT) AS bwd_bytes, avg(totlen_fwd_pkts + totlen_bwd_pkts) AS mean_bytes_per_flow
FROM silver GROUP BY label"""

DURATION_PERCENTILES = SILVER + """
, ranked AS (SELECT label, flow_duration AS d,
                    row_number() OVER (PARTITION BY label ORDER BY flow_duration) AS rn,
                    count(*) OVER (PARTITION BY label) AS n
             FROM silver WHERE flow_duration IS NOT NULL),
  labels AS (SELECT DISTINCT label FROM silver)
SELECT l.label, coalesce(max(r.n), 0) AS durations,
       max(r.d) FILTER (WHERE r.rn = (r.n + 1) // 2) AS p50,
       max(r.d) FILTER (WHERE r.rn = (9 * r.n + 9) // 10) AS p90,
       max(r.d) FILTER (WHERE r.rn = (99 * r.n + 99) // 100) AS p99
FROM labels l LEFT JOIN ranked r ON l.label IS NOT DISTINCT FROM r.label GROUP BY l.label"""

FEATURE_MEANS_BY_LABEL = SILVER + "SELECT label, count(*) AS flows, " + ", ".join(
    f"avg({c}) AS avg_{c}" for c in _DOUBLES) + " FROM silver GROUP BY label"

LABEL_PORT_PIVOT = SILVER + """
SELECT dst_port, count(*) FILTER (WHERE label = 'ddos') AS ddos_flows,
       count(*) FILTER (WHERE label = 'Benign') AS benign_flows,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN ('ddos', 'Benign')) AS other_flows
FROM silver GROUP BY dst_port"""

TRAFFIC_ROLLUP = SILVER + """
SELECT CASE grouping(protocol, dst_port, label) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS level,
       protocol, dst_port, label, count(*) AS flows,
       CAST(sum(CAST(tot_fwd_pkts AS BIGINT) + tot_bwd_pkts) AS BIGINT) AS packets
FROM silver GROUP BY ROLLUP (protocol, dst_port, label)"""

_OCTETS = "regexp_extract(src_ip, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$', ['a', 'b', 'c', 'd'])"
_VALID_V4 = ("(o.a <> '' AND CAST(o.a AS INT) <= 255 AND CAST(o.b AS INT) <= 255 "
             "AND CAST(o.c AS INT) <= 255 AND CAST(o.d AS INT) <= 255)")

SOURCE_SUBNET_ATTACKS = SILVER + f"""
, v4 AS (SELECT src_ip, {_OCTETS} AS o FROM silver WHERE label = 'ddos')
SELECT CAST(o.a AS INT) || '.' || CAST(o.b AS INT) || '.' || CAST(o.c AS INT) || '.0/24' AS subnet,
       count(*) AS attack_flows, count(DISTINCT src_ip) AS attack_hosts
FROM v4 WHERE {_VALID_V4} GROUP BY 1"""

SOURCE_RANK_PER_PORT = SILVER + """
SELECT dst_port, CAST(rank AS INT) AS rank, src_ip, attack_flows FROM (
  SELECT dst_port, src_ip, attack_flows,
         row_number() OVER (PARTITION BY dst_port ORDER BY attack_flows DESC, src_ip ASC) AS rank
  FROM (SELECT dst_port, src_ip, count(*) AS attack_flows FROM silver
        WHERE label = 'ddos' AND dst_port IS NOT NULL AND src_ip IS NOT NULL GROUP BY dst_port, src_ip))
WHERE rank <= 5"""

FIRST_LAST_SEEN = f"""
SELECT src_ip, min({_UTC}) AS first_seen, max({_UTC}) AS last_seen, count(*) AS flows,
       count(*) FILTER (WHERE label = 'ddos') AS attack_flows, count(DISTINCT {_DATE}) AS active_days
FROM flow_records WHERE src_ip IS NOT NULL GROUP BY src_ip"""

SOURCE_SESSIONS = SILVER + f"""
, gaps AS (SELECT src_ip, flow_start, label,
                  CASE WHEN lag(flow_start) OVER w IS NULL
                         OR epoch_us(flow_start) - epoch_us(lag(flow_start) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
           FROM silver WHERE src_ip IS NOT NULL WINDOW w AS (PARTITION BY src_ip ORDER BY flow_start)),
  numbered AS (SELECT *, sum(new) OVER (PARTITION BY src_ip ORDER BY flow_start, new DESC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM gaps)
SELECT src_ip, min(flow_start) AS session_start, max(flow_start) AS session_end, count(*) AS flows,
       count(*) FILTER (WHERE label = 'ddos') AS attack_flows
FROM numbered GROUP BY src_ip, sid"""

ATTACK_INCIDENTS = SILVER + f"""
, attacks AS (SELECT * FROM silver WHERE label = 'ddos'),
  gaps AS (SELECT dst_ip, src_ip, flow_start, tot_fwd_pkts, row_number() OVER w AS nth,
                  CASE WHEN lag(flow_start) OVER w IS NULL
                         OR epoch_us(flow_start) - epoch_us(lag(flow_start) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
           FROM attacks WINDOW w AS (PARTITION BY dst_ip ORDER BY flow_start)),
  numbered AS (SELECT *, sum(new) OVER (PARTITION BY dst_ip ORDER BY nth) AS incident FROM gaps),
  peaks AS (SELECT dst_ip, incident, max(n) AS peak FROM (
              SELECT dst_ip, incident, count(*) AS n FROM numbered GROUP BY dst_ip, incident, date_trunc('minute', flow_start))
            GROUP BY dst_ip, incident)
SELECT dst_ip, min(flow_start) AS incident_start, max(flow_start) AS incident_end, count(*) AS attack_flows,
       count(DISTINCT src_ip) AS attack_sources, CAST(sum(tot_fwd_pkts) AS BIGINT) AS fwd_packets, any_value(peak) AS peak_minute_flows
FROM numbered JOIN peaks USING (dst_ip, incident) GROUP BY dst_ip, incident"""

BURST_SOURCES = f"""
SELECT src_ip, {_MINUTE} AS minute_start, count(*) AS flows, count(*) FILTER (WHERE label = 'ddos') AS attack_flows,
       count(DISTINCT dst_ip) AS distinct_targets
FROM flow_records WHERE src_ip IS NOT NULL GROUP BY src_ip, {_MINUTE} HAVING count(*) >= 100"""

PORT_SCAN_SOURCES = f"""
SELECT src_ip, dst_ip, {_HOUR} AS hour_start, count(DISTINCT dst_port) AS ports, count(*) AS flows
FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY src_ip, dst_ip, {_HOUR} HAVING count(DISTINCT dst_port) >= 20"""

ATTACK_TIMELINE = SILVER + f"""
SELECT {_MINUTE} AS minute_start, count(*) FILTER (WHERE label = 'ddos') AS attack_flows,
       count(*) FILTER (WHERE label = 'Benign') AS benign_flows,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN ('ddos', 'Benign')) AS other_flows,
       count(DISTINCT src_ip) FILTER (WHERE label = 'ddos') AS attack_sources
FROM silver WHERE flow_start IS NOT NULL GROUP BY {_MINUTE}"""

HOURLY_ATTACK_RATE_BY_PORT = SILVER + """
SELECT hour_start, dst_port, total_flows, attack_flows, {rate} AS attack_rate FROM (
  SELECT {hour} AS hour_start, dst_port, count(*) AS total_flows,
         count(*) FILTER (WHERE label = 'ddos') AS attack_flows
  FROM silver WHERE dst_port IS NOT NULL GROUP BY 1, 2) WHERE total_flows >= 50""".format(
    rate=_half_up("attack_flows", "total_flows", 10000), hour=_HOUR)

BLOCKLIST_MATCHES = f"""
WITH v4 AS (SELECT src_ip, flow_start, label, {_OCTETS.replace('src_ip', 'src_ip')} AS o FROM flow_records),
     num AS (SELECT src_ip, flow_start, label,
                    CAST(o.a AS BIGINT) * 16777216 + CAST(o.b AS BIGINT) * 65536 + CAST(o.c AS BIGINT) * 256
                    + CAST(o.d AS BIGINT) AS n
             FROM v4 WHERE {_VALID_V4})
SELECT num.src_ip, b.block_id, b.category, count(*) AS flows, count(*) FILTER (WHERE num.label = 'ddos') AS attack_flows
FROM num JOIN ip_blocks b ON num.n BETWEEN b.first_ip AND b.last_ip
  AND b.listed_at <= num.flow_start AND (b.delisted_at IS NULL OR num.flow_start < b.delisted_at)
GROUP BY num.src_ip, b.block_id, b.category"""

SERVICE_ATTACK_SUMMARY = SILVER + """
, names AS (SELECT port, protocol, min(service) AS service FROM port_services GROUP BY port, protocol)
SELECT coalesce(n.service, 'unknown') AS service, count(*) AS flows,
       count(*) FILTER (WHERE s.label = 'ddos') AS attack_flows, count(DISTINCT s.dst_port) AS ports
FROM silver s LEFT JOIN names n ON s.dst_port = n.port AND s.protocol = n.protocol GROUP BY 1"""

SENSOR_ATTACK_SHARE = f"""
WITH files AS (SELECT file_id, min(sensor) AS sensor FROM capture_files GROUP BY file_id)
SELECT f.sensor, {_DATE} AS flow_date, count(*) AS flows, count(*) FILTER (WHERE label = 'ddos') AS attack_flows,
       count(*) FILTER (WHERE label = 'ddos') / count(*) AS attack_share
FROM flow_records r LEFT JOIN files f USING (file_id) GROUP BY 1, 2"""

LATE_FLOW_REPORT = """
WITH w AS (SELECT file_id, min(capture_start) AS cs, min(capture_end) AS ce FROM capture_files GROUP BY file_id)
SELECT r.file_id, count(*) AS flows,
       CASE WHEN min(w.cs) IS NOT NULL THEN count(*) FILTER (WHERE r.flow_start < w.cs) END AS late_flows,
       CASE WHEN min(w.cs) IS NOT NULL THEN
            greatest(0, CAST(floor(epoch(min(w.cs)) - epoch(min(r.flow_start))) AS BIGINT)) END AS max_lateness,
       CASE WHEN min(w.ce) IS NOT NULL THEN count(*) FILTER (WHERE r.flow_start >= w.ce) END AS after_window
FROM flow_records r LEFT JOIN w USING (file_id) GROUP BY r.file_id"""

_DATA_LINES = """
lines AS (SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS t FROM flow_export_lines),
heads AS (SELECT file_id, t AS h FROM lines WHERE line_no = 0),
data AS (SELECT l.* FROM lines l JOIN heads USING (file_id) WHERE l.line_no <> 0 AND l.t <> '' AND l.t <> heads.h)"""

MANIFEST_RECONCILIATION = f"""
WITH {_DATA_LINES},
last AS (SELECT file_id, arg_max(file_format, delivered_at) AS file_format,
                arg_max(claimed_rows, delivered_at) AS claimed_rows FROM capture_files GROUP BY file_id),
pq AS (SELECT file_id, count(*) AS n FROM flow_records GROUP BY file_id),
csv AS (SELECT file_id, count(*) AS n FROM data GROUP BY file_id)
SELECT last.file_id, last.file_format, last.claimed_rows,
       CASE WHEN last.file_format = 'csv' THEN coalesce(csv.n, 0) ELSE coalesce(pq.n, 0) END AS actual_rows,
       CASE WHEN last.claimed_rows IS NOT NULL THEN last.claimed_rows =
            (CASE WHEN last.file_format = 'csv' THEN coalesce(csv.n, 0) ELSE coalesce(pq.n, 0) END) END AS matches
FROM last LEFT JOIN pq USING (file_id) LEFT JOIN csv USING (file_id)"""

REDELIVERED_FILES = """
SELECT file_id, sum(copies) AS announcements, sum(copies) - count(*) AS verbatim_repeats,
       min(delivered_at) AT TIME ZONE 'UTC' AS first_delivered, max(delivered_at) AT TIME ZONE 'UTC' AS last_delivered
FROM (SELECT file_id, delivered_at, count(*) AS copies FROM capture_files
      GROUP BY file_id, file_name, sensor, file_format, capture_start, capture_end, delivered_at, claimed_rows)
GROUP BY file_id HAVING sum(copies) > 1"""

_WINNERS = """
winners AS (SELECT flow_id, flow_start, new_label FROM (
              SELECT *, row_number() OVER (PARTITION BY flow_id, flow_start
                                           ORDER BY corrected_at DESC, correction_id DESC) AS rn
              FROM label_corrections) WHERE rn = 1)"""

_CORRECTED = f"""
corrected AS (SELECT r.file_id, r.row_idx, r.flow_id, r.src_ip, r.src_port, r.dst_ip, r.dst_port, r.protocol,
                     r.flow_start, r.flow_duration, r.tot_fwd_pkts, r.tot_bwd_pkts, r.totlen_fwd_pkts, r.totlen_bwd_pkts,
                     r.flow_byts_s, r.flow_pkts_s, r.fwd_pkt_len_mean, r.bwd_pkt_len_mean, r.flow_iat_mean,
                     r.syn_flag_cnt, CASE WHEN w.flow_id IS NOT NULL THEN w.new_label ELSE r.label END AS label,
                     w.flow_id IS NOT NULL AS corrected
              FROM flow_records r LEFT JOIN winners w ON r.flow_id = w.flow_id AND r.flow_start = w.flow_start)"""

APPLY_LABEL_CORRECTIONS = f"WITH {_WINNERS}, {_CORRECTED} SELECT * REPLACE ({_UTC} AS flow_start) FROM corrected"

CORRECTED_ATTACK_RATE_BY_PORT = (
    f"WITH {_WINNERS}, {_CORRECTED}, " + _silver_ctes("corrected")[len("WITH "):] + _PORT_RATES)

CORRECTION_AUDIT = """
WITH keys AS (SELECT flow_id, flow_start, count(*) AS n,
                     count(*) FILTER (WHERE lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) = 'ddos') AS nd
              FROM flow_records GROUP BY flow_id, flow_start)
SELECT c.source, count(*) AS corrections, count(*) FILTER (WHERE k.n IS NULL) AS orphans,
       CAST(sum(coalesce(k.n, 0)) AS BIGINT) AS matched_rows,
       CAST(sum(CASE WHEN coalesce(lower(regexp_replace(c.new_label, '^\\s+|\\s+$', '', 'g')) = 'ddos', false)
                     THEN coalesce(k.n, 0) - coalesce(k.nd, 0) ELSE coalesce(k.nd, 0) END) AS BIGINT) AS class_changes
FROM label_corrections c LEFT JOIN keys k ON c.flow_id = k.flow_id AND c.flow_start = k.flow_start
GROUP BY c.source"""

PARTITIONED_BRONZE_WRITE = f"SELECT {_DATE} AS flow_date, count(*) AS rows FROM flow_records GROUP BY 1"

INCREMENTAL_INGEST = f"""
SELECT file_id, {_BRONZE_UTC} FROM flow_records
WHERE file_id IN (SELECT file_id FROM capture_files WHERE file_format = 'parquet')"""

LAYER_ROUNDTRIP = f"SELECT * REPLACE ({_UTC} AS flow_start) FROM flow_records"

STREAM_TRAFFIC_BY_LABEL = """
SELECT label, count(*) AS total_flows, CAST(sum(tot_fwd_pkts) AS BIGINT) AS total_fwd_packets,
       CAST(sum(tot_bwd_pkts) AS BIGINT) AS total_bwd_packets
FROM flow_records GROUP BY label"""

STREAM_TOP_SOURCES = """
SELECT src_ip, count(*) AS attack_count FROM flow_records WHERE label = 'ddos'
GROUP BY src_ip ORDER BY attack_count DESC, src_ip ASC NULLS LAST LIMIT 20"""

GOLD_REPORTS = SILVER + """
SELECT 'top_source_ips' AS table_name, least(20, count(DISTINCT coalesce(src_ip, '<null>'))) AS rows
  FROM silver WHERE label = 'ddos'
UNION ALL SELECT 'traffic_by_label', count(DISTINCT coalesce(label, '<null>')) FROM silver
UNION ALL SELECT 'attack_rate_by_port', least(20, count(DISTINCT coalesce(dst_port, -1))) FROM silver
UNION ALL SELECT 'flow_duration_stats', count(DISTINCT coalesce(label, '<null>')) FROM silver"""

_REBUILT = {"top_source_ips": TOP_SOURCE_IPS, "traffic_by_label": TRAFFIC_BY_LABEL, "attack_rate_by_port": ATTACK_RATE_BY_PORT,
            "flow_duration_stats": FLOW_DURATION_STATS}
# The four gold reports with Benign as the attack label.
REBUILD_REPORTS = SILVER + """
SELECT table_name, src_ip, label, dst_port, attack_count, total_flows, total_fwd_packets, total_bwd_packets, attack_flows,
       attack_rate, mean_duration, min_duration, max_duration FROM (""" + " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM ({sql[len(SILVER):]})" for name, sql in _REBUILT.items()).replace("'ddos'", "'Benign'") + ")"

MEASURE_TYPE_GUARD = """
SELECT * FROM (VALUES ('label', 'label', 'string', true), ('src_ip', 'src_ip', 'string', true),
  ('dst_port', 'dst_port', 'int', true), ('tot_fwd_pkts', 'tot_fwd_pkts', 'int', true),
  ('tot_bwd_pkts', 'tot_bwd_pkts', 'int', true), ('flow_duration', 'flow_duration', 'bigint', true))
  AS t(role, column_name, actual_type, ok)"""

DAILY_ATTACK_SUMMARY = SILVER + """
SELECT flow_date, flows, attack_flows, {share} AS attack_share, attack_sources, attacked_ports FROM (
  SELECT CAST(flow_start AS DATE) AS flow_date, count(*) AS flows,
         count(*) FILTER (WHERE label = 'ddos') AS attack_flows,
         count(DISTINCT src_ip) FILTER (WHERE label = 'ddos') AS attack_sources,
         count(DISTINCT dst_port) FILTER (WHERE label = 'ddos') AS attacked_ports
  FROM silver WHERE flow_start IS NOT NULL GROUP BY 1)""".format(share=_half_up("attack_flows", "flows", 10000))

LABEL_SPELLING_BY_SENSOR = """
WITH files AS (SELECT file_id, min(sensor) AS sensor FROM capture_files GROUP BY file_id)
SELECT f.sensor, r.label, count(*) AS flows, lower(regexp_replace(r.label, '^\\s+|\\s+$', '', 'g')) AS normalized,
       coalesce(r.label IN ('ddos', 'Benign'), false) AS counted_exactly
FROM flow_records r LEFT JOIN files f USING (file_id) GROUP BY f.sensor, r.label"""

REFERENCE_SQL: dict[str, str] = {
    "top_source_ips": TOP_SOURCE_IPS,
    "traffic_by_label": TRAFFIC_BY_LABEL,
    "attack_rate_by_port": ATTACK_RATE_BY_PORT,
    "flow_duration_stats": FLOW_DURATION_STATS,
    "silver_clean": SILVER_CLEAN,
    "gold_reports": GOLD_REPORTS,
    "rebuild_reports": REBUILD_REPORTS,
    "drop_id_columns": DROP_ID_COLUMNS,
    "float_columns": FLOAT_COLUMNS,
    "null_non_finite": NULL_NON_FINITE,
    "column_means": COLUMN_MEANS,
    "impute_means": IMPUTE_MEANS,
    "dedupe_rows": DEDUPE_ROWS,
    "measure_type_guard": MEASURE_TYPE_GUARD,
    "non_finite_profile": NON_FINITE_PROFILE,
    "null_profile": NULL_PROFILE,
    "label_variants": LABEL_VARIANTS,
    "duplicate_report": DUPLICATE_REPORT,
    "flow_id_reuse": FLOW_ID_REUSE,
    "top_target_ips": TOP_TARGET_IPS,
    "distinct_sources_per_port": DISTINCT_SOURCES_PER_PORT,
    "protocol_label_mix": PROTOCOL_LABEL_MIX,
    "bytes_by_label": BYTES_BY_LABEL,
    "duration_percentiles": DURATION_PERCENTILES,
    "feature_means_by_label": FEATURE_MEANS_BY_LABEL,
    "label_port_pivot": LABEL_PORT_PIVOT,
    "traffic_rollup": TRAFFIC_ROLLUP,
    "source_subnet_attacks": SOURCE_SUBNET_ATTACKS,
    "source_rank_per_port": SOURCE_RANK_PER_PORT,
    "first_last_seen": FIRST_LAST_SEEN,
    "source_sessions": SOURCE_SESSIONS,
    "attack_incidents": ATTACK_INCIDENTS,
    "burst_sources": BURST_SOURCES,
    "port_scan_sources": PORT_SCAN_SOURCES,
    "attack_timeline": ATTACK_TIMELINE,
    "hourly_attack_rate_by_port": HOURLY_ATTACK_RATE_BY_PORT,
    "blocklist_matches": BLOCKLIST_MATCHES,
    "service_attack_summary": SERVICE_ATTACK_SUMMARY,
    "sensor_attack_share": SENSOR_ATTACK_SHARE,
    "late_flow_report": LATE_FLOW_REPORT,
    "manifest_reconciliation": MANIFEST_RECONCILIATION,
    "redelivered_files": REDELIVERED_FILES,
    "apply_label_corrections": APPLY_LABEL_CORRECTIONS,
    "corrected_attack_rate_by_port": CORRECTED_ATTACK_RATE_BY_PORT,
    "correction_audit": CORRECTION_AUDIT,
    "partitioned_bronze_write": PARTITIONED_BRONZE_WRITE,
    "incremental_ingest": INCREMENTAL_INGEST,
    "layer_roundtrip": LAYER_ROUNDTRIP,
    "json_layer_roundtrip": LAYER_ROUNDTRIP,
    "daily_attack_summary": DAILY_ATTACK_SUMMARY,
    "label_spelling_by_sensor": LABEL_SPELLING_BY_SENSOR,
}
