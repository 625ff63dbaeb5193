"""SILVER: one clean, enriched row per transaction id.

RAW is append-only and keeps every version of a transaction. SILVER keeps, per
non-NULL ``txn_id``, the version with the latest ``ingested_at``; rows tied on
that are ordered by their remaining columns in table order, NULL lowest, so the
choice is total and does not depend on row order or repeats.

The dedup is a ``row_number`` window partitioned by ``txn_id``. Catalyst plans
it with a partial ``WindowGroupLimit`` before the shuffle, so each map task sends
at most one row per id: a hot, endlessly re-sent id cannot flood one reducer.
NULL ids are filtered before the shuffle (the filter reaches the Parquet scan).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant, wall
from txnlake.functions.expressions import is_approved, is_declined, minute_of, net_amount
from txnlake.schema import CLEAN_COLUMNS, RAW_COLUMNS

# Columns that break ties between versions loaded at the same instant, in table order.
TIE_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("txn_id", "ingested_at"))

# Transactions dated ahead of their load that are looked up by value; beyond that, by a join.
MOST_AHEAD = 1000


def version_order(descending: bool = True) -> list[Column]:
    """Order of the versions of one id: ingest time, then the other columns.

    Descending puts the kept version first (NULL lowest, so last).
    """
    cols = ["ingested_at", *TIE_COLUMNS]
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def dedup_latest(raw: DataFrame, led_by: tuple[str, ...] = ()) -> DataFrame:
    """The kept RAW row per non-NULL ``txn_id`` (all RAW columns).

    Each task's rows come out in order of ``led_by``, columns that depend on the id alone.
    """
    w = Window.partitionBy(*led_by, "txn_id").orderBy(*version_order())
    return (
        raw.filter(F.col("txn_id").isNotNull())
        .withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def enrich(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 15 SILVER columns from kept RAW rows, then any ``carry`` columns as they are."""
    return kept.select(
        "txn_id",
        "txn_ts_utc",
        F.to_date("txn_ts_utc").alias("txn_date"),
        minute_of(F.col("txn_ts_utc")).alias("txn_minute"),
        "region",
        "merchant",
        "customer_id",
        "payment_method",
        "currency",
        F.col("amount_usd").cast("decimal(12,2)").alias("amount_usd"),
        net_amount(F.col("amount_usd"), F.col("is_refund")).cast("decimal(12,2)").alias("amount_net_usd"),
        "status",
        is_approved(F.col("status")).alias("is_approved_int"),
        is_declined(F.col("status")).alias("is_declined_int"),
        "ingested_at",
        *carry,
    )


def transactions_clean(raw: DataFrame) -> DataFrame:
    """SILVER over all of RAW."""
    return enrich(dedup_latest(raw)).select(*CLEAN_COLUMNS)


def clean_ingested_since(raw: DataFrame, as_of: Instant = None, minutes: float = 60) -> DataFrame:
    """SILVER rows with ``ingested_at >= as_of - minutes``; inclusive, no upper bound.

    The bound is applied before the dedup, which is exact: the kept version has
    the greatest ``ingested_at`` of its id, so whenever any version passes the
    bound the kept one does too. Only recent RAW rows are read and shuffled.
    """
    cutoff = instant(as_of, minutes=-minutes)
    return transactions_clean(raw.filter(F.col("ingested_at") >= cutoff))


def versions_since(raw: DataFrame, as_of: Instant = None, hours: float = 24) -> DataFrame:
    """The RAW rows that decide which transactions occurred since ``as_of - hours``.

    These are the rows loaded since then. If an earlier load holds an event of the
    window, it came before its own time; then all versions of its id count too. There are few
    such ids, and those are looked up by value. So the dedup doesn't grow with the history.

    Exact: any other id with an event in the window has it in a recent row, and its kept
    version was loaded no earlier. Without ``as_of``, the window ends now.
    """
    as_of = as_of or datetime.now(timezone.utc)
    loaded = F.col("ingested_at") >= instant(as_of, hours=-hours)
    older = raw.filter(~loaded)
    ahead = older.filter((F.col("txn_ts_utc") >= wall(as_of, hours=-hours)) & F.col("txn_id").isNotNull())
    ahead = ahead.groupBy("txn_id").agg(F.min(F.unix_micros("ingested_at")).alias("first_load"))
    found = ahead.limit(MOST_AHEAD + 1).collect()
    if not found:
        return raw.filter(loaded)
    if len(found) <= MOST_AHEAD:
        first = F.timestamp_micros(F.lit(min(row.first_load for row in found)))
        return raw.filter((F.col("ingested_at") >= first) & (loaded | F.col("txn_id").isin([row.txn_id for row in found])))
    return raw.filter(loaded).unionByName(older.join(ahead, "txn_id", "left_semi"))


def clean_occurred_since(raw: DataFrame, as_of: Instant = None, hours: float = 24) -> DataFrame:
    """SILVER rows with ``txn_ts_utc >= as_of - hours``; inclusive, no upper bound.

    The version is chosen before the event-time bound: a correction can move an
    id out of the window.
    """
    as_of = as_of or datetime.now(timezone.utc)
    return transactions_clean(versions_since(raw, as_of, hours)).filter(F.col("txn_ts_utc") >= wall(as_of, hours=-hours))


def clean_known_at(raw: DataFrame, t: Instant) -> DataFrame:
    """SILVER as it read at ``t``: chosen only from rows loaded by then."""
    return transactions_clean(raw.filter(F.col("ingested_at") <= instant(t)))


# Check SQL (DuckDB dialect, tables registered under their names) for the
# SILVER rows; the other check queries build on it as the CTE ``clean``.
TRANSACTIONS_CLEAN_SQL = """
SELECT txn_id, txn_ts_utc, CAST(txn_ts_utc AS DATE) AS txn_date,
       date_trunc('minute', txn_ts_utc) AS txn_minute,
       region, merchant, customer_id, payment_method, currency,
       CAST(amount_usd AS DECIMAL(12,2)) AS amount_usd,
       CAST(CASE WHEN is_refund THEN -abs(amount_usd) ELSE amount_usd END AS DECIMAL(12,2)) AS amount_net_usd,
       status,
       CAST(CASE WHEN status = 'APPROVED' THEN 1 ELSE 0 END AS INTEGER) AS is_approved_int,
       CAST(CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END AS INTEGER) AS is_declined_int,
       ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id
    ORDER BY ingested_at DESC NULLS LAST, txn_ts_utc DESC NULLS LAST, customer_id DESC NULLS LAST,
             region DESC NULLS LAST, merchant DESC NULLS LAST, payment_method DESC NULLS LAST,
             currency DESC NULLS LAST, amount_usd DESC NULLS LAST, status DESC NULLS LAST,
             is_refund DESC NULLS LAST) AS version_rank
  FROM transactions_raw
  WHERE txn_id IS NOT NULL
) AS ranked
WHERE version_rank = 1
"""
