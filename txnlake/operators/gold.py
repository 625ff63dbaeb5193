"""GOLD: dashboard aggregates over SILVER.

Every aggregate is a ``groupBy`` with map-side partial aggregation, so skewed
keys (one merchant may hold a large share of rows) are combined before the
shuffle. Shares use a scalar subquery over the grouped rows instead of a
window over one partition, and top-n lists use ``orderBy().limit()``, which
Spark runs as a per-partition top-n merged at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.expressions import ingest_minute, ratio, status_flag
from txnlake.schema import STATUS_DECLINED, STATUS_REFUNDED

NET = "amount_net_usd"


def _refunds() -> Column:
    return F.sum(status_flag(F.col("status"), STATUS_REFUNDED))


def _mean_ticket() -> Column:
    return F.try_divide(F.sum("amount_usd").cast("double"), F.count("amount_usd"))


def kpi_measures(suffix: str = "") -> list[Column]:
    """The KPI card measures; sums are NULL over no rows, rates 0.0."""
    n = F.count(F.lit(1))
    return [
        n.alias(f"txn_count{suffix}"),
        F.sum("amount_usd").cast("decimal(22,2)").alias(f"amount_total_usd{suffix}"),
        F.sum(NET).cast("decimal(22,2)").alias(f"amount_net_usd{suffix}"),
        _mean_ticket().alias(f"avg_ticket_usd{suffix}"),
        F.sum("is_approved_int").cast("bigint").alias(f"approved_txns{suffix}"),
        F.sum("is_declined_int").cast("bigint").alias(f"declined_txns{suffix}"),
        _refunds().cast("bigint").alias(f"refunds_cnt{suffix}"),
        ratio(F.coalesce(_refunds(), F.lit(0)), n).alias(f"refund_rate{suffix}"),
        ratio(F.coalesce(F.sum("is_declined_int"), F.lit(0)), n).alias(f"decline_rate{suffix}"),
    ]


def kpi_card(clean_window: DataFrame) -> DataFrame:
    """Exactly one KPI row over the given SILVER rows (one window)."""
    return clean_window.agg(
        *kpi_measures("_60m"),
        F.min("ingested_at").alias("window_start_utc"),
        F.max("ingested_at").alias("window_end_utc"),
    )


def kpis_by(clean_window: DataFrame, dim: str) -> DataFrame:
    """The KPI measures per value of ``dim`` (NULL is a group)."""
    return clean_window.groupBy(dim).agg(*kpi_measures(""))


def minute_rollup(clean_window: DataFrame, *dims: str) -> DataFrame:
    """Net amount and row count per event minute and the given dimensions."""
    return clean_window.groupBy(*dims, "txn_minute").agg(
        F.sum(NET).cast("decimal(22,2)").alias(NET),
        F.count(F.lit(1)).alias("txn_count"),
    )


def revenue_per_minute(clean_window: DataFrame) -> DataFrame:
    """The trend line: one row per minute present, oldest first."""
    return minute_rollup(clean_window).orderBy("txn_minute")


def newest_minutes(trend: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest minutes of a trend, newest first."""
    return trend.orderBy(F.col("txn_minute").desc()).limit(n)


def top_merchants(clean_window: DataFrame, n: int = 10) -> DataFrame:
    """Merchants ranked by net amount (NULL sum last), ties by name, NULL name last."""
    per_merchant = clean_window.groupBy("merchant").agg(
        F.sum(NET).cast("decimal(22,2)").alias(NET),
        F.count(F.lit(1)).alias("txn_count"),
    )
    order = [F.col(NET).desc_nulls_last(), F.col("merchant").asc_nulls_last()]
    top = per_merchant.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant",
        NET,
        "txn_count",
    ).orderBy("rank")


def mix(clean_window: DataFrame, dim: str) -> DataFrame:
    """Count, net amount and share of count per value of ``dim``."""
    grouped = clean_window.groupBy(dim).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(NET).cast("decimal(22,2)").alias(NET),
    )
    total = grouped.select(F.sum("txn_count")).scalar()
    return grouped.select(dim, "txn_count", NET, (F.col("txn_count") / total).cast("double").alias("txn_share"))


def decline_rate_per_minute(clean_window: DataFrame) -> DataFrame:
    """Share of exactly-DECLINED rows per event minute, oldest first."""
    declined = F.sum(status_flag(F.col("status"), STATUS_DECLINED)).cast("bigint")
    return (
        clean_window.groupBy("txn_minute")
        .agg(F.count(F.lit(1)).alias("txn_count"), declined.alias("declined"))
        .withColumn("decline_rate", F.col("declined").cast("double") / F.col("txn_count").cast("double"))
        .orderBy("txn_minute")
    )


def refund_rate_per_minute(clean_window: DataFrame) -> DataFrame:
    """Share of exactly-REFUNDED rows and refunded net amount per event minute, oldest first."""
    refunded = F.col("status") == F.lit(STATUS_REFUNDED)
    return (
        clean_window.groupBy("txn_minute")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum(status_flag(F.col("status"), STATUS_REFUNDED)).cast("bigint").alias("refunds_cnt"),
            F.sum(F.when(refunded, F.col(NET))).cast("decimal(22,2)").alias("refunded_net_usd"),
        )
        .withColumn("refund_rate", F.col("refunds_cnt").cast("double") / F.col("txn_count").cast("double"))
        .orderBy("txn_minute")
    )


def currency_mix(clean: DataFrame) -> DataFrame:
    """Count, gross and net per currency code as stored (never converted)."""
    return clean.groupBy("currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_usd").cast("decimal(22,2)").alias("amount_usd"),
        F.sum(NET).cast("decimal(22,2)").alias(NET),
    )


def customer_activity(clean_window: DataFrame) -> DataFrame:
    """Per customer: rows, net amount, declines and first and last event time."""
    return clean_window.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(NET).cast("decimal(22,2)").alias(NET),
        F.sum(status_flag(F.col("status"), STATUS_DECLINED)).cast("bigint").alias("declined"),
        F.min("txn_ts_utc").alias("first_txn_ts"),
        F.max("txn_ts_utc").alias("last_txn_ts"),
    )


def daily_merchant_revenue(clean: DataFrame) -> DataFrame:
    """Per event day and merchant: gross, net, rows and refunds."""
    return (
        clean.filter(F.col("txn_ts_utc").isNotNull())
        .groupBy("txn_date", "merchant")
        .agg(
            F.sum("amount_usd").cast("decimal(22,2)").alias("amount_usd"),
            F.sum(NET).cast("decimal(22,2)").alias(NET),
            F.count(F.lit(1)).alias("txn_count"),
            _refunds().cast("bigint").alias("refunds_cnt"),
        )
    )


def revenue_per_minute_all(clean: DataFrame) -> DataFrame:
    """Full-history trend over every clean row with an event time."""
    return revenue_per_minute(clean.filter(F.col("txn_ts_utc").isNotNull()))


def rolling_kpis_per_minute(clean: DataFrame, minutes: int = 60) -> DataFrame:
    """The trailing-``minutes`` card replayed at every ingest minute present.

    Rows are first reduced to one partial per ingest minute. Each partial is
    then sent to the ``minutes`` report minutes whose window covers it and the
    partials are summed per report minute, so the work stays distributed and
    no single task sees the whole timeline.
    """
    declined = F.sum(status_flag(F.col("status"), STATUS_DECLINED))
    partial = (
        clean.withColumn("minute_bucket", ingest_minute(F.col("ingested_at")))
        .groupBy("minute_bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(NET).alias("net"), declined.alias("declined"))
    )
    present = partial.select("minute_bucket")
    spread = partial.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(minutes - 1)),
                lambda k: F.col("minute_bucket") + F.make_dt_interval(F.lit(0), F.lit(0), k),
            )
        ).alias("report_minute"),
        "n",
        "net",
        "declined",
    )
    rolled = (
        spread.groupBy("report_minute")
        .agg(F.sum("n").alias("n"), F.sum("net").alias("net"), F.sum("declined").alias("declined"))
        .withColumnRenamed("report_minute", "minute_bucket")
        .join(present, "minute_bucket", "left_semi")
    )
    return rolled.select(
        "minute_bucket",
        F.col("n").cast("bigint").alias("txn_count_60m"),
        F.col("net").cast("decimal(22,2)").alias("amount_net_usd_60m"),
        F.col("declined").cast("bigint").alias("declined_txns_60m"),
        ratio(F.col("declined"), F.col("n")).alias("decline_rate_60m"),
    )
