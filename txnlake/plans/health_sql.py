"""Check SQL (DuckDB dialect) for the health, status, history and quality jobs.

Tables are registered as views under their own names; the defaults are the
reporting instant 2025-03-10 00:00:00 UTC and the load instant 02:05 that day.
"""

from txnlake.operators.clean import TRANSACTIONS_CLEAN_SQL

_CLEAN = f"WITH clean AS ({TRANSACTIONS_CLEAN_SQL})"
_AS_OF = "TIMESTAMPTZ '2025-03-10 00:00:00+00'"
_LOAD_AT = "TIMESTAMPTZ '2025-03-10 02:05:00+00'"
_MINUTE = "to_timestamp(floor(epoch({c}) / 60) * 60)"

ROWS_RAW_SQL = "SELECT count(*) AS rows_raw FROM transactions_raw"

ROWS_SILVER_SQL = f"{_CLEAN} SELECT count(*) AS rows_silver FROM clean"

ROWS_LAST_5MIN_SQL = f"""SELECT count(*) AS rows_last_5min FROM transactions_raw
WHERE ingested_at >= {_AS_OF} - INTERVAL 5 MINUTE"""

RAW_INGEST_PER_MINUTE_SQL = f"""SELECT {_MINUTE.format(c='ingested_at')} AS minute_bucket, count(*) AS row_count
FROM transactions_raw WHERE ingested_at >= {_AS_OF} - INTERVAL 10 MINUTE
GROUP BY 1 ORDER BY 1 DESC"""

CLEAN_INGEST_PER_MINUTE_SQL = f"""{_CLEAN}
SELECT {_MINUTE.format(c='ingested_at')} AS minute_bucket, count(*) AS rows_last_10m
FROM clean WHERE ingested_at >= {_AS_OF} - INTERVAL 10 MINUTE
GROUP BY 1 ORDER BY 1 DESC"""

LATEST_RAW_ROWS_SQL = """SELECT txn_id, txn_ts_utc, ingested_at, status FROM transactions_raw
ORDER BY ingested_at DESC NULLS LAST, txn_id DESC NULLS LAST, txn_ts_utc DESC NULLS LAST,
  customer_id DESC NULLS LAST, region DESC NULLS LAST, merchant DESC NULLS LAST,
  payment_method DESC NULLS LAST, currency DESC NULLS LAST, amount_usd DESC NULLS LAST,
  status DESC NULLS LAST, is_refund DESC NULLS LAST
LIMIT 10"""

LATEST_CLEAN_ROWS_SQL = f"""{_CLEAN}
SELECT * FROM clean ORDER BY ingested_at DESC NULLS LAST, txn_id DESC NULLS LAST LIMIT 10"""

_ISO = r"'^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:?\d{{2}})?$'"
_PARSED_POLLS = """
SELECT polled_at, pipe_name, is_valid,
  CASE WHEN is_valid THEN json_extract_string(status_json, '$.executionState') END AS exec_state,
  CASE WHEN is_valid THEN json_extract_string(status_json, '$.lastIngestedFilePath') END AS last_file,
  CASE WHEN is_valid AND regexp_matches(json_extract_string(status_json, '$.lastIngestedTimestamp'), {iso})
       THEN TRY_CAST(json_extract_string(status_json, '$.lastIngestedTimestamp') AS TIMESTAMPTZ) END AS last_ingested_utc,
  CASE WHEN is_valid AND regexp_matches(json_extract_string(status_json, '$.lastReceivedMessageTimestamp'), {iso})
       THEN TRY_CAST(json_extract_string(status_json, '$.lastReceivedMessageTimestamp') AS TIMESTAMPTZ) END AS last_msg_utc,
  CASE WHEN is_valid THEN TRY_CAST(json_extract(status_json, '$.pendingFileCount') AS BIGINT) END AS pending_files
FROM (SELECT *, coalesce(json_valid(status_json) AND json_type(status_json) = 'OBJECT', false) AS is_valid
      FROM pipe_status) AS polls""".format(iso=_ISO.format())

PIPE_STATUS_HISTORY_SQL = _PARSED_POLLS

_STATUS = f"""WITH parsed AS ({_PARSED_POLLS}),
status AS (
  SELECT pipe_name, polled_at, exec_state, last_file, last_ingested_utc, last_msg_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY pipe_name ORDER BY polled_at DESC) AS rn
    FROM parsed WHERE is_valid AND polled_at <= {_AS_OF}) AS ranked
  WHERE rn = 1)"""

INGEST_STATUS_SQL = f"{_STATUS} SELECT * FROM status"

INGEST_STATUS_BRIEF_SQL = f"{_STATUS} SELECT pipe_name, exec_state AS state, last_ingested_utc FROM status"

LAST_INGEST_LOCAL_TIMES_SQL = f"""{_STATUS}
SELECT pipe_name, last_file, timezone('UTC', last_ingested_utc) AS last_ingested_utc,
  timezone('Asia/Kolkata', last_ingested_utc) AS last_ingested_ist,
  timezone('America/Chicago', last_ingested_utc) AS last_ingested_ct
FROM status"""

STALE_PIPES_SQL = f"""{_STATUS}
SELECT pipe_name, exec_state, last_ingested_utc, minutes_since_ingest,
  coalesce(exec_state IS DISTINCT FROM 'RUNNING' OR last_ingested_utc IS NULL OR minutes_since_ingest > 15, true) AS is_stale
FROM (SELECT *, CAST(floor((epoch_us({_AS_OF}) - epoch_us(last_ingested_utc)) / 60000000) AS BIGINT) AS minutes_since_ingest
      FROM status) AS s"""

HEALTH_CHECK_REPORT_SQL = f"""{_STATUS},
{_CLEAN[5:]}
SELECT (SELECT count(*) FROM transactions_raw) AS rows_raw,
  (SELECT count(*) FROM clean) AS rows_silver,
  (SELECT count(*) FROM transactions_raw WHERE ingested_at >= {_AS_OF} - INTERVAL 5 MINUTE) AS rows_last_5min,
  (SELECT count(*) FROM status WHERE exec_state = 'RUNNING') AS pipes_running,
  (SELECT count(*) FROM status) AS pipes_total,
  (SELECT max(last_ingested_utc) FROM status) AS last_ingested_utc"""

PIPE_STATE_PERIODS_SQL = f"""WITH parsed AS ({_PARSED_POLLS}),
readable AS (SELECT DISTINCT pipe_name, polled_at, exec_state FROM parsed WHERE is_valid AND exec_state IS NOT NULL),
runs AS (SELECT *, row_number() OVER (PARTITION BY pipe_name ORDER BY polled_at, exec_state)
                 - row_number() OVER (PARTITION BY pipe_name, exec_state ORDER BY polled_at) AS run FROM readable)
SELECT pipe_name, exec_state, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS polls
FROM runs GROUP BY pipe_name, exec_state, run"""

RECENT_FILE_LOADS_SQL = f"""SELECT file_name, row_count, last_load_time FROM copy_history
WHERE last_load_time >= {_AS_OF} - INTERVAL 60 MINUTE ORDER BY last_load_time DESC, file_name ASC"""

RECENT_FILE_LOADS_DETAIL_SQL = f"""SELECT file_name, status, row_count, error_count, last_load_time FROM copy_history
WHERE last_load_time >= {_AS_OF} - INTERVAL 60 MINUTE ORDER BY last_load_time DESC, file_name ASC"""

AUDIT_RECONCILE_RAW_SQL = """
WITH h AS (SELECT last_load_time AS load_time, count(*) AS history_files, sum(row_count) AS history_rows
           FROM copy_history GROUP BY 1),
     r AS (SELECT ingested_at AS load_time, count(*) AS raw_rows FROM transactions_raw GROUP BY 1)
SELECT coalesce(h.load_time, r.load_time) AS load_time, coalesce(history_files, 0) AS history_files,
  coalesce(history_rows, 0) AS history_rows, coalesce(raw_rows, 0) AS raw_rows,
  coalesce(history_rows, 0) = coalesce(raw_rows, 0) AS matched
FROM h FULL OUTER JOIN r ON h.load_time = r.load_time"""

FILE_LOAD_FAILURES_SQL = """SELECT file_name, status, row_count, error_count, last_load_time,
  CASE WHEN row_count + error_count = 0 THEN NULL
       ELSE CAST(error_count AS DOUBLE) / (row_count + error_count) END AS error_rate
FROM copy_history WHERE status IS DISTINCT FROM 'LOADED' OR error_count > 0
ORDER BY last_load_time DESC, file_name ASC"""

FILE_LOAD_LATENCY_SQL = """
SELECT to_timestamp(floor(epoch(last_load_time) / 3600) * 3600) AS load_hour, count(*) AS loads,
  avg(lat) AS avg_latency_s, max(lat) AS max_latency_s, count(*) FILTER (WHERE lat > 300) AS late_loads
FROM (SELECT *, (epoch_us(last_load_time) - epoch_us(file_modified_at)) / 1000000.0 AS lat FROM copy_history) AS h
GROUP BY 1"""

UNLOADED_LANDING_FILES_SQL = f"""
SELECT file_path, modified_at,
  CAST((SELECT count(*) FROM unnest(string_split(content, chr(10))[2:]) AS u(x) WHERE x <> '' AND x <> chr(13)) AS BIGINT) AS record_lines,
  CAST(floor((epoch_us({_LOAD_AT}) - epoch_us(modified_at)) / 60000000) AS BIGINT) AS age_minutes
FROM landing_files WHERE file_path NOT IN (SELECT file_name FROM copy_history)"""

LANDING_DUPLICATE_FILES_SQL = """
SELECT file_path, min(file_path) OVER (PARTITION BY content) AS first_path,
  count(*) OVER (PARTITION BY content) AS copies
FROM landing_files QUALIFY count(*) OVER (PARTITION BY content) >= 2"""

REFUND_FLAG_MISMATCH_SQL = f"""{_CLEAN.replace("status,", "status, is_refund,", 1)}
SELECT txn_id, status, is_refund, amount_usd, amount_net_usd, ingested_at,
  CASE WHEN is_refund AND status IS DISTINCT FROM 'REFUNDED' THEN 'flag_without_status'
       ELSE 'status_without_flag' END AS kind
FROM clean
WHERE (is_refund AND status IS DISTINCT FROM 'REFUNDED') OR (status = 'REFUNDED' AND is_refund IS NOT TRUE)"""

_KEPT = f"WITH clean AS ({TRANSACTIONS_CLEAN_SQL})"

TXN_VERSION_HISTORY_SQL = f"""{_KEPT}
SELECT r.txn_id, count(*) AS versions,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions_raw AS d WHERE d.txn_id = r.txn_id)) AS distinct_versions,
  min(r.ingested_at) AS first_ingested_at, max(r.ingested_at) AS last_ingested_at,
  count(DISTINCT r.status) AS statuses, any_value(c.status) AS latest_status
FROM transactions_raw AS r JOIN clean AS c ON c.txn_id = r.txn_id
GROUP BY r.txn_id HAVING count(*) > 1"""

STATUS_TRANSITIONS_SQL = """
WITH ordered AS (
  SELECT txn_id, status AS from_status,
    lead(status) OVER w AS to_status, lead(1) OVER w AS has_next
  FROM transactions_raw WHERE txn_id IS NOT NULL
  WINDOW w AS (PARTITION BY txn_id ORDER BY ingested_at ASC NULLS FIRST, txn_ts_utc ASC NULLS FIRST,
    customer_id ASC NULLS FIRST, region ASC NULLS FIRST, merchant ASC NULLS FIRST,
    payment_method ASC NULLS FIRST, currency ASC NULLS FIRST, amount_usd ASC NULLS FIRST,
    status ASC NULLS FIRST, is_refund ASC NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT txn_id) AS ids
FROM ordered WHERE has_next IS NOT NULL GROUP BY from_status, to_status"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT txn_id, txn_ts_utc, customer_id, region, merchant, payment_method, currency, amount_usd,
  status, is_refund, ingested_at, count(*) AS copies
FROM transactions_raw GROUP BY ALL HAVING count(*) > 1"""

NULL_PROFILE_RAW_SQL = " UNION ALL ".join(
    f"""SELECT {i} AS ordinal, '{c}' AS col_name, count(*) - count({c}) AS null_count,
  count({c}) AS non_null_count, count(DISTINCT {c}) AS distinct_values FROM transactions_raw"""
    for i, c in enumerate(
        ["txn_id", "txn_ts_utc", "customer_id", "region", "merchant", "payment_method",
         "currency", "amount_usd", "status", "is_refund", "ingested_at"],
        start=1,
    )
)

UNKNOWN_CODES_SQL = """
SELECT 'region' AS col_name, region AS value, count(*) AS rows FROM transactions_raw
  WHERE region IS NULL OR region NOT IN ('US-EAST', 'US-WEST', 'US-CENTRAL') GROUP BY 2
UNION ALL
SELECT 'payment_method', payment_method, count(*) FROM transactions_raw
  WHERE payment_method IS NULL OR payment_method NOT IN ('CARD', 'WALLET', 'UPI', 'BANK_TRANSFER') GROUP BY 2
UNION ALL
SELECT 'currency', currency, count(*) FROM transactions_raw
  WHERE currency IS NULL OR currency NOT IN ('USD') GROUP BY 2
UNION ALL
SELECT 'status', status, count(*) FROM transactions_raw
  WHERE status IS NULL OR status NOT IN ('APPROVED', 'DECLINED', 'REFUNDED') GROUP BY 2"""

CORRECTIONS_MOVING_MINUTE_SQL = f"""{_KEPT}
SELECT r.txn_id, count(DISTINCT date_trunc('minute', r.txn_ts_utc)) AS minutes,
  min(date_trunc('minute', r.txn_ts_utc)) AS first_minute, max(date_trunc('minute', r.txn_ts_utc)) AS last_minute,
  any_value(c.txn_minute) AS kept_minute
FROM transactions_raw AS r JOIN clean AS c ON c.txn_id = r.txn_id
GROUP BY r.txn_id HAVING count(DISTINCT date_trunc('minute', r.txn_ts_utc)) > 1"""

LATE_ARRIVALS_SQL = f"""{_CLEAN}
SELECT date_trunc('hour', txn_ts_utc) AS event_hour, count(*) AS all_rows,
  count(*) FILTER (WHERE lag > 600) AS late_rows,
  count(*) FILTER (WHERE lag > 600) / count(*) AS late_share, max(lag) AS max_lag_s
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(CAST(txn_ts_utc AS TIMESTAMPTZ))) / 1000000.0 AS lag
      FROM clean WHERE txn_ts_utc IS NOT NULL) AS c
GROUP BY 1"""
