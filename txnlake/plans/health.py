"""Health, loader-status, load-history and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.operators import audit, health, quality, status
from txnlake.operators.clean import clean_ingested_since, transactions_clean
from txnlake.plans.defaults import DEFAULT_AS_OF, DEFAULT_LOAD_AT
from txnlake.session import use_utc
from txnlake.sources.tables import RAW_TABLE, read_history, read_landing, read_raw, read_status, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, tables_dir)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_history(spark, tables_dir)


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_status(spark, tables_dir)


def rows_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total RAW rows."""
    return health.rows_raw(_raw(spark, tables_dir))


def rows_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SILVER rows: distinct non-NULL transaction ids."""
    return health.rows_silver(_raw(spark, tables_dir))


def rows_last_5min(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """RAW rows ingested in the last five minutes."""
    return health.rows_ingested_since(_raw(spark, tables_dir), as_of, 5)


def raw_ingest_per_minute(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """RAW rows per ingest minute over the last ten minutes, newest first."""
    return health.ingest_per_minute(_raw(spark, tables_dir), as_of, 10, "row_count")


def clean_ingest_per_minute(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """SILVER rows per ingest minute over the last ten minutes, newest first."""
    clean = clean_ingested_since(_raw(spark, tables_dir), as_of, 10)
    return health.ingest_per_minute(clean, as_of, 10, "rows_last_10m")


def describe_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored RAW table's columns and types, in table order."""
    use_utc(spark)
    return health.describe_columns(spark, read_table(spark, tables_dir, RAW_TABLE))


def latest_raw_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most recently ingested RAW rows."""
    return health.latest_raw_rows(_raw(spark, tables_dir), n)


def latest_clean_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most recently ingested SILVER rows."""
    return health.latest_clean_rows(_raw(spark, tables_dir), n)


def ingest_status(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per loader, its newest readable status."""
    return status.ingest_status(_polls(spark, tables_dir), as_of)


def ingest_status_brief(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per loader, its state and last load time."""
    return status.ingest_status_brief(ingest_status(spark, tables_dir, as_of))


def last_ingest_local_times(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per loader, the last load time in UTC, India and US Central wall-clock time."""
    return status.last_ingest_local_times(ingest_status(spark, tables_dir, as_of))


def pipe_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every polled status document as typed columns, unreadable ones flagged."""
    return status.parse_status(_polls(spark, tables_dir))


def pipe_state_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contiguous periods of one execution state per loader."""
    return status.state_periods(_polls(spark, tables_dir))


def stale_pipes(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF, threshold_minutes: int = 15) -> DataFrame:
    """Per loader, minutes since its last load and whether it is stale."""
    return status.stale_pipes(ingest_status(spark, tables_dir, as_of), as_of, threshold_minutes)


def health_check_report(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """One row combining RAW growth, SILVER size, recent loads and loader state."""
    raw = _raw(spark, tables_dir)
    pipes = ingest_status(spark, tables_dir, as_of)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_distinct("txn_id").alias("rows_silver"),
        F.count_if(F.col("ingested_at") >= instant(as_of, minutes=-5)).alias("rows_last_5min"),
    )
    # Loader figures are scalar subqueries over the small per-loader status.
    return counts.select(
        "rows_raw",
        "rows_silver",
        "rows_last_5min",
        pipes.select(F.count_if(F.col("exec_state") == F.lit(status.RUNNING))).scalar().alias("pipes_running"),
        pipes.select(F.count(F.lit(1))).scalar().alias("pipes_total"),
        pipes.select(F.max("last_ingested_utc")).scalar().alias("last_ingested_utc"),
    )


def recent_file_loads(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Files loaded in the last hour with row counts, newest first."""
    return audit.recent_file_loads(_history(spark, tables_dir), as_of)


def recent_file_loads_detail(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Files loaded in the last hour with status and counts, newest first."""
    return audit.recent_file_loads_detail(_history(spark, tables_dir), as_of)


def audit_reconcile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged against stored rows per load instant."""
    return audit.reconcile(_history(spark, tables_dir), _raw(spark, tables_dir))


def file_load_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads that failed or rejected records."""
    return audit.file_load_failures(_history(spark, tables_dir))


def file_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-to-load latency per load hour."""
    return audit.file_load_latency(_history(spark, tables_dir))


def unloaded_landing_files(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_LOAD_AT) -> DataFrame:
    """Landing files not yet in the load history."""
    use_utc(spark)
    return audit.unloaded_files(read_landing(spark, tables_dir), read_history(spark, tables_dir), as_of)


def landing_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose content repeats another file's."""
    use_utc(spark)
    return audit.duplicate_files(read_landing(spark, tables_dir))


def refund_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept transactions whose refund flag and status disagree."""
    return quality.refund_flag_mismatch(_raw(spark, tables_dir))


def txn_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent transactions: versions, load span and final status."""
    return quality.version_history(_raw(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between successive versions."""
    return quality.status_transitions(_raw(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW rows stored more than once exactly."""
    return quality.duplicate_rows(_raw(spark, tables_dir))


def null_profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, present and distinct counts per RAW column."""
    return quality.null_profile(_raw(spark, tables_dir))


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes outside the expected lists, with counts."""
    return quality.unknown_codes(_raw(spark, tables_dir))


def corrections_moving_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose versions disagree on event minute."""
    return quality.corrections_moving_minute(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_minutes: float = 10) -> DataFrame:
    """Late arrivals per event hour."""
    return quality.late_arrivals(transactions_clean(_raw(spark, tables_dir)), lag_minutes)
