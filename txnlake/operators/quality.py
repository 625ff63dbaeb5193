"""Data-quality checks over RAW: versions, transitions, duplicates, codes, lateness.

Per-id summaries use one aggregation with map-side partial state; the kept
version's fields come from ``max_by`` over the version order, so no join back
to SILVER is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.expressions import hour_of, minute_of, net_amount, seconds_between
from txnlake.operators.clean import TIE_COLUMNS, dedup_latest
from txnlake.operators.ordered import with_successor
from txnlake.schema import KNOWN_CODES, RAW_COLUMNS, STATUS_REFUNDED


def version_key() -> Column:
    """A struct that orders versions of one id; its maximum is the kept version."""
    return F.struct(*[F.col(c) for c in ("ingested_at", *TIE_COLUMNS)])


def refund_flag_mismatch(raw: DataFrame) -> DataFrame:
    """Kept versions whose refund flag and refund status disagree."""
    kept = dedup_latest(raw)
    refunded = F.col("status") == F.lit(STATUS_REFUNDED)
    flag = F.col("is_refund")
    kind = (
        F.when(flag & ~F.coalesce(refunded, F.lit(False)), F.lit("flag_without_status"))
        .when(F.coalesce(refunded, F.lit(False)) & ~F.coalesce(flag, F.lit(False)), F.lit("status_without_flag"))
    )
    return (
        kept.select(
            "txn_id",
            "status",
            "is_refund",
            "amount_usd",
            net_amount(F.col("amount_usd"), flag).cast("decimal(12,2)").alias("amount_net_usd"),
            "ingested_at",
            kind.alias("kind"),
        ).filter(F.col("kind").isNotNull())
    )


def version_history(raw: DataFrame) -> DataFrame:
    """Ids stored more than once: versions, distinct versions, load span, final status.

    Whole rows are shuffled once, by id and load. Equal rows and the versions of one load are
    counted there, so that only one short row for each id and load goes on.
    """
    together = raw.filter(F.col("txn_id").isNotNull()).select(*RAW_COLUMNS).repartition("txn_id", "ingested_at")
    loads = (
        together.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("txn_id", "ingested_at")
        .agg(
            F.sum("_copies").alias("_versions"),
            F.count(F.lit(1)).alias("_distinct"),
            F.collect_set("status").alias("_statuses"),
            F.max_by("status", F.struct(*TIE_COLUMNS)).alias("_latest"),
        )
    )
    return (
        loads.groupBy("txn_id")
        .agg(
            F.sum("_versions").alias("versions"),
            F.sum("_distinct").alias("distinct_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.size(F.array_distinct(F.flatten(F.collect_set("_statuses")))).cast("bigint").alias("statuses"),
            # A struct, because max_by passes over rows whose order is NULL.
            F.max_by("_latest", F.struct("ingested_at")).alias("latest_status"),
        )
        .filter(F.col("versions") > 1)
    )


def status_transitions(raw: DataFrame) -> DataFrame:
    """Counts of (status, next status) between successive versions of an id.

    Successors come from ``with_successor`` with the load instant as piece, so
    the versions of one hot id are split over tasks by the load that stored them.
    """
    order = ["ingested_at", *TIE_COLUMNS]
    versions = raw.filter(F.col("txn_id").isNotNull()).select(*RAW_COLUMNS)
    pairs = with_successor(
        versions, "txn_id", order, ["status"], F.col("ingested_at")
    ).filter(F.col("has_next"))
    return pairs.groupBy(F.col("status").alias("from_status"), F.col("next_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("txn_id").alias("ids"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows stored more than once, equal in every column (NULL equals NULL)."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULLs, present values and distinct present values, in one pass."""
    measures = []
    for c in RAW_COLUMNS:
        measures += [F.count(F.col(c)).alias(f"{c}__present"), F.count_distinct(F.col(c)).alias(f"{c}__distinct")]
    totals = raw.agg(F.count(F.lit(1)).alias("_rows"), *measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(c).alias("col_name"),
                (F.col("_rows") - F.col(f"{c}__present")).alias("null_count"),
                F.col(f"{c}__present").alias("non_null_count"),
                F.col(f"{c}__distinct").alias("distinct_values"),
            )
            for i, c in enumerate(RAW_COLUMNS)
        ]
    )
    return totals.select(F.inline(rows)).select(
        F.col("ordinal").cast("int"),
        "col_name",
        F.col("null_count").cast("bigint"),
        F.col("non_null_count").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
    )


def unknown_codes(raw: DataFrame, known: dict[str, tuple[str, ...]] = KNOWN_CODES) -> DataFrame:
    """Coded values outside the expected lists (NULL included), with counts."""
    cells = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).alias("value")) for c in known])
    exploded = raw.select(F.inline(cells))
    unknown = None
    for c, values in known.items():
        cond = (F.col("col_name") == F.lit(c)) & (F.col("value").isNull() | ~F.col("value").isin(*values))
        unknown = cond if unknown is None else unknown | cond
    return exploded.filter(unknown).groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def corrections_moving_minute(raw: DataFrame) -> DataFrame:
    """Ids whose versions disagree on event minute, with the kept minute."""
    minute = minute_of(F.col("txn_ts_utc"))
    return (
        raw.filter(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(
            F.count_distinct(minute).alias("minutes"),
            F.min(minute).alias("first_minute"),
            F.max(minute).alias("last_minute"),
            F.max_by(minute, version_key()).alias("kept_minute"),
        )
        .filter(F.col("minutes") > 1)
    )


def late_arrivals(clean: DataFrame, lag_minutes: float = 10) -> DataFrame:
    """Per event hour: rows, rows loaded more than ``lag_minutes`` late, worst lag."""
    lag = seconds_between(F.col("ingested_at"), F.col("txn_ts_utc"))
    late = F.count_if(F.col("_lag") > F.lit(60.0 * lag_minutes))
    return (
        clean.filter(F.col("txn_ts_utc").isNotNull())
        .select(hour_of(F.col("txn_ts_utc")).alias("event_hour"), lag.alias("_lag"))
        .groupBy("event_hour")
        .agg(F.count(F.lit(1)).alias("all_rows"), late.alias("late_rows"), F.max("_lag").alias("max_lag_s"))
        .select(
            "event_hour",
            "all_rows",
            "late_rows",
            (F.col("late_rows").cast("double") / F.col("all_rows").cast("double")).alias("late_share"),
            "max_lag_s",
        )
    )
