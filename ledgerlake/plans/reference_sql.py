"""Reference SQL (DuckDB dialect) for jobs whose answer plain SQL can state.

Each constant computes one job's result straight from the raw tables,
registered as views under their table names, with no XML parsing.  The
tests run both sides and compare them; nothing here runs on Spark.
"""

from __future__ import annotations

# Run log: one row per run from its first event and its latest finishing event.
RUN_LOG = """
WITH ev AS (SELECT DISTINCT * FROM load_events),
first_ev AS (
  SELECT run_id, sync_type, company_name FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, event_id) AS rn FROM ev) WHERE rn = 1),
fin AS (
  SELECT run_id, status, ts AS finished_at, error_message, row_count FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM ev WHERE status <> 'running') WHERE rn = 1),
starts AS (
  SELECT run_id, coalesce(min(ts) FILTER (WHERE status = 'running'), min(ts)) AS started_at
  FROM ev GROUP BY run_id)
SELECT f.run_id, f.sync_type, f.company_name, coalesce(fin.status, 'running') AS status,
       s.started_at, fin.finished_at, fin.error_message, fin.row_count
FROM first_ev f JOIN starts s USING (run_id) LEFT JOIN fin USING (run_id)
"""

# Checkpoints: latest finishing event per (entity, company); marker capped
# at the day before the earliest failed window.
CHECKPOINTS = """
WITH ev AS (SELECT DISTINCT * FROM load_events WHERE status <> 'running'),
last AS (
  SELECT sync_type, company_name, status, error_message, row_count, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY sync_type, company_name ORDER BY ts DESC, event_id DESC) AS rn
    FROM ev) WHERE rn = 1),
agg AS (
  SELECT sync_type, company_name,
         max(ts) FILTER (WHERE status = 'success') AS last_success_at,
         max(marker) FILTER (WHERE status = 'success') AS best_marker,
         min(from_date) FILTER (WHERE status = 'failed') AS first_failed
  FROM ev GROUP BY sync_type, company_name)
SELECT l.sync_type AS entity_type, l.company_name, a.last_success_at, l.status AS last_sync_status,
       l.error_message AS last_error_message, l.row_count AS last_row_count,
       CASE WHEN a.best_marker IS NULL OR a.first_failed IS NULL THEN a.best_marker
            ELSE least(a.best_marker, CAST(a.first_failed - INTERVAL 1 DAY AS DATE)) END AS last_marker,
       l.ts AS updated_at
FROM last l JOIN agg a ON l.sync_type = a.sync_type AND l.company_name IS NOT DISTINCT FROM a.company_name
"""

# Voucher load outcomes rolled up by company and family.
OUTCOME_TOTALS = f"""
WITH runs AS ({RUN_LOG}),
v AS (SELECT *, regexp_extract(sync_type, '^[^:]*:(.*):[^:]*$', 1) AS family FROM runs
      WHERE sync_type LIKE 'vouchers:%:range')
SELECT CASE WHEN grouping(company_name) = 1 THEN 'total'
            WHEN grouping(family) = 1 THEN 'company' ELSE 'family' END AS level,
       company_name, family,
       count(*) AS attempted,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status IN ('failed', 'partial')) AS failed,
       count(*) FILTER (WHERE status = 'success' AND row_count = 0) AS zero_row,
       coalesce(sum(row_count) FILTER (WHERE status = 'success'), 0) AS rows_saved
FROM v GROUP BY ROLLUP (company_name, family)
"""

# The ten newest runs with the newest run of each voucher-load label marked.
TEN_NEWEST_RUNS = f"""
WITH runs AS ({RUN_LOG}),
top AS (SELECT *, CASE WHEN sync_type LIKE 'vouchers:%' THEN regexp_extract(sync_type, '^[^:]*:(.*)$', 1) END
               AS label FROM runs ORDER BY run_id DESC LIMIT 10)
SELECT run_id, sync_type, company_name, status, started_at, finished_at, label,
       CASE WHEN label IS NOT NULL THEN run_id = max(run_id) OVER (PARTITION BY label) END AS label_latest
FROM top
"""

# Days behind per checkpoint as of 2026-06-30, stale after seven days.
CHECKPOINT_LAG = f"""
WITH cp AS ({CHECKPOINTS})
SELECT entity_type, company_name, last_sync_status,
       date_diff('day', CAST(last_success_at AS DATE), DATE '2026-06-30') AS days_since_success,
       date_diff('day', last_marker, DATE '2026-06-30') AS days_behind_marker,
       (last_success_at IS NULL
        OR date_diff('day', CAST(last_success_at AS DATE), DATE '2026-06-30') > 7
        OR coalesce(last_sync_status, '') <> 'success') AS stale
FROM cp
"""

# Payload archive rows with the SHA-256 of each response as stored.
ARCHIVE_ROWS = """
SELECT payload_id AS id, run_id AS sync_run_id, request_type, company_name, request_xml, response_xml,
       sha256(response_xml) AS response_sha256, created_at
FROM payloads
"""

# Responses archived more than once with identical text.
REPEATED_RESPONSES = """
SELECT sha256(response_xml) AS response_sha256, count(*) AS copies,
       list_sort(list_distinct(list(request_type))) AS request_types,
       count(DISTINCT company_name) AS companies, min(created_at) AS first_at, max(created_at) AS last_at,
       min(payload_id) AS first_payload_id
FROM payloads GROUP BY 1 HAVING count(*) >= 2
"""

# Retention with the default of one hundred newest payloads over the whole archive.
RETENTION_KEEP_100 = """
SELECT payload_id, request_type,
       payload_id >= (SELECT min(payload_id) FROM (
                        SELECT payload_id FROM payloads ORDER BY payload_id DESC LIMIT 100)) AS kept
FROM payloads
"""

# Legacy voucher rows in the current layout.
LEGACY_UPGRADED = """
SELECT id, guid, company_name, voucher_type_name, base_voucher_type,
       CASE WHEN regexp_full_match(voucher_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(voucher_date AS DATE) END AS voucher_date,
       voucher_number, party_name, narration, party_gstin, place_of_supply,
       CAST(NULL AS VARCHAR) AS remote_id, CAST(NULL AS VARCHAR) AS voucher_key,
       CAST(NULL AS VARCHAR) AS master_id, is_cancelled, is_optional, last_synced_at
FROM legacy_vouchers
"""

# Health status of each probe round, first matching rule winning.
PROBE_ROUND_HEALTH = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, round_id, request_type ORDER BY ts DESC, probe_id DESC) AS rn
  FROM probe_log),
r AS (
  SELECT feed_id, round_id, max(ts) AS checked_at,
    bool_or(request_type = 'companies') AS c_present,
    max(CASE WHEN request_type = 'companies' AND rn = 1 THEN error_kind END) AS c_err,
    max(CASE WHEN request_type = 'companies' AND rn = 1 THEN row_count END) AS c_rows,
    bool_or(request_type = 'voucher_types_probe') AS v_present,
    max(CASE WHEN request_type = 'voucher_types_probe' AND rn = 1 THEN error_kind END) AS v_err,
    max(CASE WHEN request_type = 'voucher_types_probe' AND rn = 1 THEN row_count END) AS v_rows,
    max(CASE WHEN request_type = 'groups_probe' AND rn = 1 THEN error_kind END) AS g_err,
    max(CASE WHEN request_type = 'ledgers_probe' AND rn = 1 THEN error_kind END) AS l_err,
    bool_or(request_type IN ('groups_probe', 'ledgers_probe')) AS m_present,
    coalesce(sum(CASE WHEN request_type IN ('groups_probe', 'ledgers_probe') THEN row_count END), 0) AS m_rows
  FROM p GROUP BY feed_id, round_id),
s AS (
  SELECT feed_id, round_id, checked_at,
    CASE
      WHEN c_err IS NOT NULL THEN CASE c_err WHEN 'connection_error' THEN 'unreachable'
           WHEN 'timeout' THEN 'reachable_but_stalled' WHEN 'line_error' THEN 'reachable_but_rejected'
           ELSE 'unhealthy' END
      WHEN NOT c_present OR c_rows IS NULL OR c_rows = 0 THEN 'reachable_but_no_companies'
      WHEN v_present AND v_err IS NOT NULL THEN CASE v_err WHEN 'connection_error' THEN 'unreachable'
           WHEN 'timeout' THEN 'reachable_but_stalled' WHEN 'line_error' THEN 'reachable_but_rejected'
           ELSE 'unhealthy' END
      WHEN coalesce(g_err, l_err) IS NOT NULL THEN CASE coalesce(g_err, l_err) WHEN 'connection_error'
           THEN 'unreachable' WHEN 'timeout' THEN 'reachable_but_stalled'
           WHEN 'line_error' THEN 'reachable_but_rejected' ELSE 'unhealthy' END
      WHEN m_present AND m_rows = 0 THEN 'reachable_but_no_master_data'
      WHEN v_present AND v_rows = 0 THEN 'reachable_but_no_voucher_types'
      ELSE 'healthy' END AS status
  FROM r)
SELECT feed_id, round_id, status, checked_at,
       row_number() OVER (PARTITION BY feed_id ORDER BY checked_at DESC, round_id DESC) = 1 AS latest
FROM s
"""

# Query name -> the reference SQL that states its answer.
ORACLES = {
    "merge_run_log": RUN_LOG,
    "merge_checkpoints": CHECKPOINTS,
    "summarize_outcomes": OUTCOME_TOTALS,
    "recent_run_status": TEN_NEWEST_RUNS,
    "checkpoint_lag": CHECKPOINT_LAG,
    "archive_payloads": ARCHIVE_ROWS,
    "find_repeated_payloads": REPEATED_RESPONSES,
    "retain_latest_payloads": RETENTION_KEEP_100,
    "upgrade_table_schema": LEGACY_UPGRADED,
    "classify_feed_health": PROBE_ROUND_HEALTH,
}
