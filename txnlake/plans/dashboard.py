"""Dashboard jobs: SILVER, the GOLD views and the dashboard breakdowns.

Event-time (24-hour) jobs choose each id's version over all history before
the time filter; ingest-time (60-minute) jobs filter RAW first, which gives
the same rows because the kept version is the most recently ingested one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.operators import approx, gold
from txnlake.operators.clean import (
    clean_ingested_since,
    clean_occurred_since,
    transactions_clean,
)
from txnlake.plans.catalog import publish_layer_views
from txnlake.plans.defaults import DEFAULT_AS_OF, DEFAULT_KNOWN_AT
from txnlake.session import use_utc
from txnlake.sources.tables import read_raw


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, tables_dir)


def _last_day(spark: SparkSession, tables_dir: str, as_of: Instant) -> DataFrame:
    return clean_occurred_since(_raw(spark, tables_dir), as_of, hours=24)


def _last_hour(spark: SparkSession, tables_dir: str, as_of: Instant) -> DataFrame:
    return clean_ingested_since(_raw(spark, tables_dir), as_of, minutes=60)


def _publish(spark: SparkSession, tables_dir: str, as_of: Instant) -> None:
    """Keep the layered catalog views in step with the job's tables and clock."""
    publish_layer_views(spark, tables_dir, as_of)


def build_silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SILVER: the kept version of every transaction id, enriched; also published as a view."""
    _publish(spark, tables_dir, DEFAULT_AS_OF)
    return transactions_clean(_raw(spark, tables_dir))


def gold_kpis_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """KPI card over rows ingested in the last hour."""
    _publish(spark, tables_dir, as_of)
    return gold.kpi_card(_last_hour(spark, tables_dir, as_of))


def gold_revenue_per_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue and count per event minute over the last 24 hours."""
    _publish(spark, tables_dir, as_of)
    return gold.revenue_per_minute(_last_day(spark, tables_dir, as_of))


def gold_merchant_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue and count per merchant and event minute over the last 24 hours."""
    _publish(spark, tables_dir, as_of)
    return gold.minute_rollup(_last_day(spark, tables_dir, as_of), "merchant")


def gold_region_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue and count per region and event minute over the last 24 hours."""
    _publish(spark, tables_dir, as_of)
    return gold.minute_rollup(_last_day(spark, tables_dir, as_of), "region")


def payment_method_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue and count per payment method and event minute over 24 hours."""
    return gold.minute_rollup(_last_day(spark, tables_dir, as_of), "payment_method")


def status_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue and count per status and event minute over 24 hours."""
    return gold.minute_rollup(_last_day(spark, tables_dir, as_of), "status")


def decline_rate_per_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Share of declined transactions per event minute over 24 hours."""
    return gold.decline_rate_per_minute(_last_day(spark, tables_dir, as_of))


def top_merchants_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The n merchants with the highest net revenue over 24 hours of event time."""
    return gold.top_merchants(_last_day(spark, tables_dir, as_of), n)


def top_merchants_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The n merchants with the highest net revenue among rows ingested in the last hour."""
    return gold.top_merchants(_last_hour(spark, tables_dir, as_of), n)


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, net and share per payment method over all of SILVER."""
    return gold.mix(transactions_clean(_raw(spark, tables_dir)), "payment_method")


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, net and share per status over all of SILVER."""
    return gold.mix(transactions_clean(_raw(spark, tables_dir)), "status")


def channel_mix_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Channel mix over 24 hours of event time."""
    return gold.mix(_last_day(spark, tables_dir, as_of), "payment_method")


def status_breakdown_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Status breakdown over rows ingested in the last hour."""
    return gold.mix(_last_hour(spark, tables_dir, as_of), "status")


def merchant_kpis_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """The last-hour KPI card per merchant."""
    return gold.kpis_by(_last_hour(spark, tables_dir, as_of), "merchant")


def region_kpis_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """The last-hour KPI card per region."""
    return gold.kpis_by(_last_hour(spark, tables_dir, as_of), "region")


def payment_method_kpis_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """The last-hour KPI card per payment method (channel)."""
    return gold.kpis_by(_last_hour(spark, tables_dir, as_of), "payment_method")


def refund_rate_per_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Share of refunded transactions and refunded net amount per event minute over 24 hours."""
    return gold.refund_rate_per_minute(_last_day(spark, tables_dir, as_of))


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, gross and net per currency code over all of SILVER."""
    return gold.currency_mix(transactions_clean(_raw(spark, tables_dir)))


def customer_activity_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer activity over 24 hours of event time."""
    return gold.customer_activity(_last_day(spark, tables_dir, as_of))


def daily_merchant_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross, net, count and refunds per merchant over all of SILVER."""
    return gold.daily_merchant_revenue(transactions_clean(_raw(spark, tables_dir)))


def latest_revenue_minutes(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The n newest minutes of the 24-hour trend, newest first."""
    return gold.newest_minutes(gold_revenue_per_minute_24h(spark, tables_dir, as_of), n)


def revenue_per_minute_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-history per-minute trend."""
    return gold.revenue_per_minute_all(transactions_clean(_raw(spark, tables_dir)))


def rolling_kpis_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-hour card replayed at every ingest minute."""
    return gold.rolling_kpis_per_minute(transactions_clean(_raw(spark, tables_dir)))


def kpis_as_known_at(spark: SparkSession, tables_dir: str, t: Instant = DEFAULT_KNOWN_AT) -> DataFrame:
    """The KPI card as it read at ``t``, from rows loaded by then.

    Both ingest bounds go before the dedup: among rows loaded by ``t`` the
    kept version is the latest loaded, so an id counts exactly when one of its
    versions was loaded within the hour before ``t``.
    """
    raw = _raw(spark, tables_dir)
    known = raw.filter((F.col("ingested_at") <= instant(t)) & (F.col("ingested_at") >= instant(t, minutes=-60)))
    return gold.kpi_card(transactions_clean(known))


def approx_distinct_customers_per_minute_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct customers per event minute over 24 hours."""
    return approx.distinct_customers(_last_day(spark, tables_dir, as_of), "txn_minute")


def approx_distinct_customers_by_merchant_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct customers per merchant over 24 hours."""
    return approx.distinct_customers(_last_day(spark, tables_dir, as_of), "merchant")


def approx_ticket_quantiles_60m(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and tail ticket sizes over the last hour of loads."""
    return approx.ticket_quantiles(_last_hour(spark, tables_dir, as_of))


def approx_top_merchants_24h(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF, share: float = 0.01) -> DataFrame:
    """Heavy-hitter merchants by count over 24 hours of event time."""
    return approx.heavy_merchants(_last_day(spark, tables_dir, as_of), share)
