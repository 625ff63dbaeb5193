"""Loader status documents: parse, pick the newest readable one, and assess it.

Documents are JSON objects with keys in any order. They are parsed once into a
variant and fields are read by path; NULL, truncated or non-object documents
are flagged unreadable instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.functions.expressions import local_wall_time
from txnlake.operators.ordered import with_rank

# Keys read from a status document.
STATE_KEY = "$.executionState"
FILE_KEY = "$.lastIngestedFilePath"
INGESTED_KEY = "$.lastIngestedTimestamp"
MESSAGE_KEY = "$.lastReceivedMessageTimestamp"
PENDING_KEY = "$.pendingFileCount"

# Wall-clock zones reported for the last load.
INDIA_ZONE = "Asia/Kolkata"
US_CENTRAL_ZONE = "America/Chicago"

RUNNING = "RUNNING"


def _instant_text(text: Column) -> Column:
    """ISO 8601 text with an optional zone (``Z`` is UTC) as an instant."""
    iso = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?\z"
    return F.when(text.rlike(iso), text.try_cast("timestamp"))


def parse_status(polls: DataFrame) -> DataFrame:
    """One typed row per poll, repeated polls kept, unreadable ones flagged."""
    # Inside brackets, text after the object makes the whole unreadable or a second item.
    items = F.try_parse_json(F.concat(F.lit("["), "status_json", F.lit("]")))
    doc = F.when(F.try_variant_get(items, "$[1]", "variant").isNull(), F.try_variant_get(items, "$[0]", "variant"))
    parsed = polls.select("polled_at", "pipe_name", doc.alias("_doc"))
    valid = F.col("_doc").isNotNull() & F.schema_of_variant("_doc").startswith("OBJECT")

    def text(path: str) -> Column:
        return F.when(F.col("is_valid"), F.try_variant_get("_doc", path, "string"))

    return (
        parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
        .select(
            "polled_at",
            "pipe_name",
            "is_valid",
            text(STATE_KEY).alias("exec_state"),
            text(FILE_KEY).alias("last_file"),
            _instant_text(text(INGESTED_KEY)).alias("last_ingested_utc"),
            _instant_text(text(MESSAGE_KEY)).alias("last_msg_utc"),
            F.when(text(PENDING_KEY).rlike(r"^-?\d+\z"), text(PENDING_KEY).try_cast("bigint")).alias("pending_files"),
        )
    )


def ingest_status(polls: DataFrame, as_of: Instant = None) -> DataFrame:
    """Per loader, the newest readable document polled at or before ``as_of``."""
    parsed = parse_status(polls.filter(F.col("polled_at") <= instant(as_of))).filter("is_valid")
    w = Window.partitionBy("pipe_name").orderBy(
        F.col("polled_at").desc(),
        F.col("last_ingested_utc").desc_nulls_last(),
        F.col("last_msg_utc").desc_nulls_last(),
        F.col("exec_state").desc_nulls_last(),
        F.col("last_file").desc_nulls_last(),
    )
    newest = parsed.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
    return newest.select("pipe_name", "polled_at", "exec_state", "last_file", "last_ingested_utc", "last_msg_utc")


def ingest_status_brief(status: DataFrame) -> DataFrame:
    return status.select("pipe_name", F.col("exec_state").alias("state"), "last_ingested_utc")


def last_ingest_local_times(status: DataFrame) -> DataFrame:
    """The last load time as wall-clock time in UTC, India and US Central."""
    last = F.col("last_ingested_utc")
    return status.select(
        "pipe_name",
        "last_file",
        last.cast("timestamp_ntz").alias("last_ingested_utc"),
        local_wall_time(last, INDIA_ZONE).alias("last_ingested_ist"),
        local_wall_time(last, US_CENTRAL_ZONE).alias("last_ingested_ct"),
    )


def stale_pipes(status: DataFrame, as_of: Instant = None, threshold_minutes: int = 15) -> DataFrame:
    """Whole minutes since each loader's last load, and whether it needs attention."""
    micros = F.unix_micros(instant(as_of)) - F.unix_micros(F.col("last_ingested_utc"))
    minutes = F.floor(micros / F.lit(60_000_000)).cast("bigint")
    stale = (
        F.col("exec_state").isNull()
        | (F.col("exec_state") != F.lit(RUNNING))
        | F.col("last_ingested_utc").isNull()
        | (F.col("minutes_since_ingest") > threshold_minutes)
    )
    return status.select(
        "pipe_name", "exec_state", "last_ingested_utc", minutes.alias("minutes_since_ingest")
    ).withColumn("is_stale", F.coalesce(stale, F.lit(True)))


def state_periods(polls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive readable polls with the same state, per loader.

    Gaps-and-islands: a poll's position among its loader's polls minus its
    position among the loader's polls in the same state is constant within a
    run. Positions come from ``with_rank`` cut by poll hour, so one loader's
    long history is numbered by many tasks.
    """
    readable = (
        parse_status(polls)
        .filter(F.col("is_valid") & F.col("exec_state").isNotNull())
        .select("pipe_name", "polled_at", "exec_state")
        .dropDuplicates(["pipe_name", "polled_at", "exec_state"])
    )
    hour = F.date_trunc("hour", F.col("polled_at"))
    order = [F.col("polled_at"), F.col("exec_state")]
    numbered = with_rank(readable, ["pipe_name"], order, hour, "_in_pipe")
    numbered = with_rank(numbered, ["pipe_name", "exec_state"], order, hour, "_in_state")
    runs = numbered.withColumn("_run", F.col("_in_pipe") - F.col("_in_state"))
    return runs.groupBy("pipe_name", "exec_state", "_run").agg(
        F.min("polled_at").alias("started_at"),
        F.max("polled_at").alias("ended_at"),
        F.count(F.lit(1)).alias("polls"),
    ).drop("_run")
