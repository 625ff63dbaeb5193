"""Load history: recent loads, failures, latency, reconciliation and backlog.

The history has one row per file load (a file loaded twice has two rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.functions.expressions import ingest_hour, seconds_between
from txnlake.schema import LOAD_OK

LATE_LOAD_SECONDS = 300


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("last_load_time").desc(), F.col("file_name").asc())


def recent_file_loads(history: DataFrame, as_of: Instant = None, minutes: float = 60) -> DataFrame:
    """Loads in the trailing window with their row counts, newest first."""
    recent = history.filter(F.col("last_load_time") >= instant(as_of, minutes=-minutes))
    return _newest_first(recent.select("file_name", "row_count", "last_load_time"))


def recent_file_loads_detail(history: DataFrame, as_of: Instant = None, minutes: float = 60) -> DataFrame:
    """Loads in the trailing window with status and both counts, newest first."""
    recent = history.filter(F.col("last_load_time") >= instant(as_of, minutes=-minutes))
    return _newest_first(recent.select("file_name", "status", "row_count", "error_count", "last_load_time"))


def file_load_failures(history: DataFrame) -> DataFrame:
    """Loads that failed or rejected records, with their rejection rate."""
    total = F.col("row_count") + F.col("error_count")
    failed = (F.col("status") != F.lit(LOAD_OK)) | F.col("status").isNull() | (F.col("error_count") > 0)
    return _newest_first(
        history.filter(failed).select(
            "file_name",
            "status",
            "row_count",
            "error_count",
            "last_load_time",
            F.when(total != 0, F.col("error_count").cast("double") / total.cast("double")).alias("error_rate"),
        )
    )


def file_load_latency(history: DataFrame) -> DataFrame:
    """Per load hour: loads, mean and worst wait from landing to load, late loads."""
    latency = seconds_between(F.col("last_load_time"), F.col("file_modified_at"))
    return (
        history.select(ingest_hour(F.col("last_load_time")).alias("load_hour"), latency.alias("_latency"))
        .groupBy("load_hour")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.avg("_latency").alias("avg_latency_s"),
            F.max("_latency").alias("max_latency_s"),
            F.count_if(F.col("_latency") > LATE_LOAD_SECONDS).alias("late_loads"),
        )
    )


def reconcile(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Logged rows against stored rows per load instant.

    Both sides are reduced to one row per instant before the full outer join,
    so only aggregates are shuffled.
    """
    logged = history.groupBy(F.col("last_load_time").alias("load_time")).agg(
        F.count(F.lit(1)).alias("history_files"),
        F.sum("row_count").alias("history_rows"),
    )
    stored = raw.groupBy(F.col("ingested_at").alias("load_time")).agg(F.count(F.lit(1)).alias("raw_rows"))
    joined = logged.join(stored, "load_time", "full_outer")
    history_rows = F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "load_time",
        F.coalesce(F.col("history_files"), F.lit(0)).cast("bigint").alias("history_files"),
        history_rows.alias("history_rows"),
        raw_rows.alias("raw_rows"),
        (history_rows == raw_rows).alias("matched"),
    )


def record_lines(content: Column) -> Column:
    """Non-empty lines after the first; a line end is ``\\n`` or ``\\r\\n``."""
    lines = F.split(content, "\n", -1)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.size(F.filter(rest, lambda x: (x != F.lit("")) & (x != F.lit("\r")))).cast("bigint")


def unloaded_files(landing: DataFrame, history: DataFrame, as_of: Instant = None) -> DataFrame:
    """Landing files never named in the load history, with size and age."""
    loaded = history.select(F.col("file_name").alias("file_path"))
    age = F.floor((F.unix_micros(instant(as_of)) - F.unix_micros(F.col("modified_at"))) / F.lit(60_000_000))
    return landing.join(loaded, "file_path", "left_anti").select(
        "file_path",
        "modified_at",
        record_lines(F.col("content")).alias("record_lines"),
        age.cast("bigint").alias("age_minutes"),
    )


def duplicate_files(landing: DataFrame) -> DataFrame:
    """Landing files whose exact content repeats another file's.

    Files are grouped by a digest and the length of their text, so only small
    keys are shuffled rather than whole file contents.
    """
    keyed = landing.select(
        "file_path",
        F.sha2(F.col("content"), 256).alias("_digest"),
        F.length("content").alias("_length"),
    )
    groups = (
        keyed.groupBy("_digest", "_length")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("file_path").alias("first_path"))
        .filter(F.col("copies") >= 2)
    )
    return keyed.join(groups, ["_digest", "_length"]).select("file_path", "first_path", "copies")
