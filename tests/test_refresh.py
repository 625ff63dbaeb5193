"""Change feed and scheduled dashboard refresh, against direct computations."""

import datetime as dt
from decimal import Decimal

from tests.oracle import norm
from txnlake.operators import quality
from txnlake.plans import dashboard, refresh
from txnlake.schema import RAW_SCHEMA


def _raw_row(txn_id, minute, status, refund, amount, ingested_minute):
    # Made-up transaction version.
    base = dt.datetime(2024, 1, 2, 11, 0)
    return (
        txn_id,
        base + dt.timedelta(minutes=minute),
        "CUST-1",
        "US-EAST",
        "m_a",
        "CARD",
        "USD",
        Decimal(amount),
        status,
        refund,
        base + dt.timedelta(minutes=ingested_minute),
    )


def test_change_feed_inserts_updates_and_skips_losers(spark):
    before = spark.createDataFrame(
        [_raw_row("a", 1, "APPROVED", False, "10.00", 2), _raw_row("b", 3, "APPROVED", False, "5.00", 4)], RAW_SCHEMA
    )
    batch = spark.createDataFrame(
        [
            _raw_row("a", 6, "REFUNDED", True, "10.00", 7),
            _raw_row("b", 3, "DECLINED", False, "0.00", 1),
            _raw_row("c", 8, "APPROVED", False, "1.00", 9),
            _raw_row(None, 8, "APPROVED", False, "1.00", 9),
        ],
        RAW_SCHEMA,
    )
    feed = {r.txn_id: r for r in refresh.change_feed(before, batch).collect()}
    assert set(feed) == {"a", "c"}
    a = feed["a"]
    assert (a.change, a.old_status, a.new_status) == ("update", "APPROVED", "REFUNDED")
    assert (a.old_amount_net_usd, a.new_amount_net_usd) == (Decimal("10.00"), Decimal("-10.00"))
    assert (a.old_txn_minute.minute, a.new_txn_minute.minute) == (1, 6)
    c = feed["c"]
    assert (c.change, c.old_status, c.new_status, c.old_txn_minute) == ("insert", None, "APPROVED", None)


def test_dashboard_refresh_tables_match_jobs(spark, sf001):
    written = {r.dataset: r for r in refresh.dashboard_refresh(spark, sf001).collect()}
    pairs = {
        "gold_kpis_60m": dashboard.gold_kpis_60m,
        "gold_revenue_per_minute_24h": dashboard.gold_revenue_per_minute_24h,
        "gold_merchant_minute_24h": dashboard.gold_merchant_minute_24h,
        "top_merchants_24h": dashboard.top_merchants_24h,
        "channel_mix": dashboard.channel_mix,
    }
    for name, job in pairs.items():
        stored = spark.read.parquet(written[name].path)
        expected = job(spark, sf001)
        assert written[name].rows == expected.count()
        key = repr
        assert sorted((tuple(norm(v) for v in r) for r in stored.collect()), key=key) == sorted(
            (tuple(norm(v) for v in r) for r in expected.collect()), key=key
        ), name


def test_dashboard_tables_are_replaced_by_the_next_run(spark, sf0001):
    first = refresh.dashboard_refresh_tables(spark, sf0001)
    rows = sorted(map(tuple, first.collect()))
    for name, job in {"kpis_60m": dashboard.gold_kpis_60m, "transactions_clean": dashboard.build_silver_clean, "channel_mix": dashboard.channel_mix}.items():
        expected = job(spark, sf0001)
        assert spark.table(f"dashboard.{name}").columns == expected.columns
        assert spark.table(f"dashboard.{name}").exceptAll(expected).count() == 0 == expected.exceptAll(spark.table(f"dashboard.{name}")).count()
    refresh.dashboard_refresh_tables(spark, sf0001, "2025-03-09 12:00:00")
    assert spark.table("dashboard.kpis_60m").exceptAll(dashboard.gold_kpis_60m(spark, sf0001, "2025-03-09 12:00:00")).count() == 0
    assert sorted(map(tuple, refresh.dashboard_refresh_tables(spark, sf0001).collect())) == rows


def test_refresh_by_load_stops_and_resumes(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/transactions_raw.parquet")
    loads = raw.select("ingested_at").distinct().count()
    found = refresh.incremental_refresh_by_load(spark, sf0001, stop_after=2)
    assert {(r.batches_first_run, r.batches_second_run) for r in found.collect()} == {(2, loads - 2)}
    expected = dashboard.revenue_per_minute_all(spark, sf0001)
    assert found.select(*expected.columns).exceptAll(expected).count() == 0 == expected.exceptAll(found.select(*expected.columns)).count()


def test_version_history_moves_whole_rows_once(spark):
    rows = [_raw_row("a", 1, "APPROVED", False, "1.00", 2)] * 2 + [_raw_row("a", 1, None, False, "1.00", 3), _raw_row("b", 1, "APPROVED", False, "1.00", 3)]
    found = quality.version_history(spark.createDataFrame(rows, RAW_SCHEMA))
    assert [(r.txn_id, r.versions, r.distinct_versions, r.statuses, r.latest_status) for r in found.collect()] == [("a", 3, 2, 1, None)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
