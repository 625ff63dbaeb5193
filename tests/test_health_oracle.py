import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from txnlake.plans import health
from txnlake.plans import health_sql as sql

CASES = [
    (health.rows_raw, sql.ROWS_RAW_SQL, False),
    (health.rows_silver, sql.ROWS_SILVER_SQL, False),
    (health.rows_last_5min, sql.ROWS_LAST_5MIN_SQL, False),
    (health.raw_ingest_per_minute, sql.RAW_INGEST_PER_MINUTE_SQL, True),
    (health.clean_ingest_per_minute, sql.CLEAN_INGEST_PER_MINUTE_SQL, True),
    (health.latest_raw_rows, sql.LATEST_RAW_ROWS_SQL, True),
    (health.latest_clean_rows, sql.LATEST_CLEAN_ROWS_SQL, True),
    (health.pipe_status_history, sql.PIPE_STATUS_HISTORY_SQL, False),
    (health.ingest_status, sql.INGEST_STATUS_SQL, False),
    (health.ingest_status_brief, sql.INGEST_STATUS_BRIEF_SQL, False),
    (health.last_ingest_local_times, sql.LAST_INGEST_LOCAL_TIMES_SQL, False),
    (health.stale_pipes, sql.STALE_PIPES_SQL, False),
    (health.health_check_report, sql.HEALTH_CHECK_REPORT_SQL, False),
    (health.pipe_state_periods, sql.PIPE_STATE_PERIODS_SQL, False),
    (health.recent_file_loads, sql.RECENT_FILE_LOADS_SQL, True),
    (health.recent_file_loads_detail, sql.RECENT_FILE_LOADS_DETAIL_SQL, True),
    (health.audit_reconcile_raw, sql.AUDIT_RECONCILE_RAW_SQL, False),
    (health.file_load_failures, sql.FILE_LOAD_FAILURES_SQL, True),
    (health.file_load_latency, sql.FILE_LOAD_LATENCY_SQL, False),
    (health.unloaded_landing_files, sql.UNLOADED_LANDING_FILES_SQL, False),
    (health.landing_duplicate_files, sql.LANDING_DUPLICATE_FILES_SQL, False),
    (health.refund_flag_mismatch, sql.REFUND_FLAG_MISMATCH_SQL, False),
    (health.txn_version_history, sql.TXN_VERSION_HISTORY_SQL, False),
    (health.status_transitions, sql.STATUS_TRANSITIONS_SQL, False),
    (health.duplicate_raw_rows, sql.DUPLICATE_RAW_ROWS_SQL, False),
    (health.null_profile_raw, sql.NULL_PROFILE_RAW_SQL, False),
    (health.unknown_codes, sql.UNKNOWN_CODES_SQL, False),
    (health.corrections_moving_minute, sql.CORRECTIONS_MOVING_MINUTE_SQL, False),
    (health.late_arrivals, sql.LATE_ARRIVALS_SQL, False),
]


@pytest.mark.parametrize("job,check_sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_check_sql(spark, job, check_sql, ordered, tables):
    tables_dir = os.path.join(data_root(), tables)
    assert_same(job(spark, tables_dir), tables_dir, check_sql, ordered=ordered)


def test_describe_raw_table(spark, sf001):
    rows = [tuple(r) for r in health.describe_raw_table(spark, sf001).collect()]
    assert rows == [
        (1, "txn_id", "string"),
        (2, "txn_ts_utc", "timestamp_ntz"),
        (3, "customer_id", "string"),
        (4, "region", "string"),
        (5, "merchant", "string"),
        (6, "payment_method", "string"),
        (7, "currency", "string"),
        (8, "amount_usd", "decimal(12,2)"),
        (9, "status", "string"),
        (10, "is_refund", "boolean"),
        (11, "ingested_at", "timestamp"),
    ]
