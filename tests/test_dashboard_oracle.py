import pytest

from tests.oracle import assert_same
from txnlake.plans import dashboard
from txnlake.plans import dashboard_sql as sql

CASES = [
    (dashboard.build_silver_clean, sql.SILVER_ROWS_SQL, False),
    (dashboard.gold_kpis_60m, sql.KPIS_LAST_HOUR_SQL, False),
    (dashboard.gold_revenue_per_minute_24h, sql.REVENUE_PER_MINUTE_LAST_DAY_SQL, True),
    (dashboard.gold_merchant_minute_24h, sql.MERCHANT_MINUTE_LAST_DAY_SQL, False),
    (dashboard.gold_region_minute_24h, sql.REGION_MINUTE_LAST_DAY_SQL, False),
    (dashboard.payment_method_minute_24h, sql.PAYMENT_METHOD_MINUTE_LAST_DAY_SQL, False),
    (dashboard.status_minute_24h, sql.STATUS_MINUTE_LAST_DAY_SQL, False),
    (dashboard.decline_rate_per_minute_24h, sql.DECLINE_RATE_PER_MINUTE_LAST_DAY_SQL, True),
    (dashboard.top_merchants_24h, sql.TOP_MERCHANTS_LAST_DAY_SQL, True),
    (dashboard.top_merchants_60m, sql.TOP_MERCHANTS_LAST_HOUR_SQL, True),
    (dashboard.channel_mix, sql.CHANNEL_MIX_SQL, False),
    (dashboard.status_breakdown, sql.STATUS_BREAKDOWN_SQL, False),
    (dashboard.channel_mix_24h, sql.CHANNEL_MIX_LAST_DAY_SQL, False),
    (dashboard.status_breakdown_60m, sql.STATUS_BREAKDOWN_LAST_HOUR_SQL, False),
    (dashboard.merchant_kpis_60m, sql.MERCHANT_KPIS_LAST_HOUR_SQL, False),
    (dashboard.region_kpis_60m, sql.REGION_KPIS_LAST_HOUR_SQL, False),
    (dashboard.payment_method_kpis_60m, sql.PAYMENT_METHOD_KPIS_LAST_HOUR_SQL, False),
    (dashboard.refund_rate_per_minute_24h, sql.REFUND_RATE_PER_MINUTE_LAST_DAY_SQL, True),
    (dashboard.currency_mix, sql.CURRENCY_MIX_SQL, False),
    (dashboard.customer_activity_24h, sql.CUSTOMER_ACTIVITY_LAST_DAY_SQL, False),
    (dashboard.daily_merchant_revenue, sql.DAILY_MERCHANT_REVENUE_SQL, False),
    (dashboard.latest_revenue_minutes, sql.NEWEST_REVENUE_MINUTES_SQL, True),
    (dashboard.revenue_per_minute_all, sql.REVENUE_PER_MINUTE_ALL_SQL, True),
    (dashboard.rolling_kpis_per_minute, sql.ROLLING_KPIS_PER_MINUTE_SQL, False),
    (dashboard.kpis_as_known_at, sql.KPIS_AS_KNOWN_AT_SQL, False),
]


@pytest.mark.parametrize("job,check_sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_check_sql(spark, job, check_sql, ordered, tables):
    import os

    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), tables)
    assert_same(job(spark, tables_dir), tables_dir, check_sql, ordered=ordered)
