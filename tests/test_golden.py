"""Hand-written RAW rows that pin the dashboard semantics row by row."""

import datetime as dt
from decimal import Decimal

import pytest

from txnlake.operators import clean, gold, health
from txnlake.operators.clean import clean_ingested_since, clean_occurred_since, transactions_clean
from txnlake.schema import RAW_SCHEMA

AS_OF = "2024-01-02 12:00:00"

# Made-up transactions: versions, a NULL id, NULL time and amount, bounds, a future event.
CSV = """\
t01,2024-01-02 11:58:10,CUST-100001,US-EAST,m_a,CARD,USD,100.00,APPROVED,false,2024-01-02 11:58:15
t02,2024-01-02 11:58:50,CUST-100002,US-WEST,m_b,UPI,USD,0.00,DECLINED,false,2024-01-02 11:59:00
t03,2024-01-02 11:30:00,CUST-100003,US-EAST,m_a,WALLET,USD,40.00,APPROVED,false,2024-01-02 11:30:15
t03,2024-01-02 11:30:00,CUST-100003,US-EAST,m_a,WALLET,USD,40.00,REFUNDED,true,2024-01-02 11:55:00
,2024-01-02 11:57:00,CUST-100004,US-WEST,m_b,CARD,USD,999.00,APPROVED,false,2024-01-02 11:57:15
t04,,CUST-100005,US-CENTRAL,m_c,CARD,USD,10.00,APPROVED,false,2024-01-02 11:50:00
t05,2024-01-02 11:40:05,CUST-100006,US-CENTRAL,m_c,BANK_TRANSFER,USD,,APPROVED,false,2024-01-02 11:40:15
t06,2024-01-01 11:59:59,CUST-100007,US-WEST,m_b,UPI,USD,20.00,APPROVED,false,2024-01-02 11:00:00
t07,2024-01-01 12:00:00,CUST-100008,US-WEST,m_b,CARD,USD,30.00,APPROVED,false,2024-01-02 10:59:59
t08,2024-01-02 11:58:30,CUST-100009,US-EAST,m_a,CARD,USD,-5.00,REFUNDED,true,2024-01-02 11:58:45
t09,2024-01-02 12:05:00,CUST-100010,US-CENTRAL,m_c,WALLET,USD,7.50,approved,false,2024-01-02 11:59:30
t10,2024-01-02 11:30:30,CUST-100011,,,UPI,USD,12.00,REFUNDED,false,2024-01-02 11:31:00
t11,2024-01-02 11:20:00,CUST-100012,US-EAST,m_a,CARD,USD,50.00,APPROVED,false,2024-01-02 11:20:15
t11,2023-12-30 09:00:00,CUST-100012,US-EAST,m_a,CARD,USD,50.00,DECLINED,false,2024-01-02 11:45:00
"""


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def _rows():
    out = []
    for line in CSV.strip().split("\n"):
        f = [x if x != "" else None for x in line.split(",")]
        out.append((f[0], _ts(f[1]), f[2], f[3], f[4], f[5], f[6], Decimal(f[7]) if f[7] else None, f[8], f[9] == "true", _ts(f[10])))
    return out


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_rows(), RAW_SCHEMA)


def test_kpi_card(raw):
    card = gold.kpi_card(clean_ingested_since(raw, AS_OF, 60)).first()
    assert card.txn_count_60m == 10
    assert card.amount_total_usd_60m == Decimal("234.50") and card.amount_net_usd_60m == Decimal("154.50")
    assert card.avg_ticket_usd_60m == 26.055555555555557
    assert (card.approved_txns_60m, card.declined_txns_60m, card.refunds_cnt_60m) == (4, 2, 3)
    assert (card.refund_rate_60m, card.decline_rate_60m) == (0.3, 0.2)
    assert card.window_start_utc == dt.datetime(2024, 1, 2, 11, 0) and card.window_end_utc == dt.datetime(2024, 1, 2, 11, 59, 30)


def test_empty_window_card(raw):
    card = gold.kpi_card(clean_ingested_since(raw, "2030-01-01 00:00:00", 60)).first()
    assert card.txn_count_60m == 0 and (card.refund_rate_60m, card.decline_rate_60m) == (0.0, 0.0)
    assert all(
        v is None
        for k, v in card.asDict().items()
        if k not in ("txn_count_60m", "refund_rate_60m", "decline_rate_60m")
    )


def test_trend_and_breakdowns(raw):
    day = clean_occurred_since(raw, AS_OF, 24)
    trend = [tuple(r) for r in gold.revenue_per_minute(day).collect()]
    assert trend == [
        (dt.datetime(2024, 1, 1, 12, 0), Decimal("30.00"), 1),
        (dt.datetime(2024, 1, 2, 11, 30), Decimal("-28.00"), 2),
        (dt.datetime(2024, 1, 2, 11, 40), None, 1),
        (dt.datetime(2024, 1, 2, 11, 58), Decimal("95.00"), 3),
        (dt.datetime(2024, 1, 2, 12, 5), Decimal("7.50"), 1),
    ]
    for dim in ("merchant", "region"):
        rows = gold.minute_rollup(day, dim).collect()
        assert len(rows) == 7
        assert sum(r.amount_net_usd or 0 for r in rows) == Decimal("104.50") and sum(r.txn_count for r in rows) == 8
    top = [(r.merchant, r.amount_net_usd, r.txn_count) for r in gold.top_merchants(day, 10).collect()]
    assert top == [("m_a", Decimal("55.00"), 3), ("m_b", Decimal("30.00"), 2), (None, Decimal("12.00"), 1), ("m_c", Decimal("7.50"), 2)]


def test_mixes_and_health(raw):
    clean = transactions_clean(raw)
    channel = {r.payment_method: (r.txn_count, r.amount_net_usd) for r in gold.mix(clean, "payment_method").collect()}
    assert channel == {"CARD": (5, Decimal("185.00")), "UPI": (3, Decimal("32.00")), "WALLET": (2, Decimal("-32.50")), "BANK_TRANSFER": (1, None)}
    status = {r.status: (r.txn_count, r.amount_net_usd) for r in gold.mix(clean, "status").collect()}
    assert status == {"APPROVED": (5, Decimal("160.00")), "REFUNDED": (3, Decimal("-33.00")), "DECLINED": (2, Decimal("50.00")), "approved": (1, Decimal("7.50"))}
    assert (health.rows_raw(raw).first()[0], health.rows_silver(raw).first()[0]) == (14, 11)
    assert health.rows_ingested_since(raw, AS_OF, 5).first()[0] == 6
    per_minute = [(r.minute_bucket.minute, r.row_count) for r in health.ingest_per_minute(raw, AS_OF, 10).collect()]
    assert per_minute == [(59, 2), (58, 2), (57, 1), (55, 1), (50, 1)]
    clean_recent = clean_ingested_since(raw, AS_OF, 10)
    per_minute = [(r.minute_bucket.minute, r.rows_last_10m) for r in health.ingest_per_minute(clean_recent, AS_OF, 10, "rows_last_10m").collect()]
    assert per_minute == [(59, 2), (58, 2), (55, 1), (50, 1)]


def test_latest_clean_rows(raw):
    newest = [(r.txn_id, r.status) for r in health.latest_clean_rows(raw, 5).collect()]
    assert newest == [("t09", "approved"), ("t02", "DECLINED"), ("t08", "REFUNDED"), ("t01", "APPROVED"), ("t03", "REFUNDED")]
    assert health.latest_clean_rows(raw, 100).count() == 11
    assert health.latest_clean_rows(raw.limit(0), 5).count() == 0


@pytest.mark.parametrize("most_ahead", [1000, 0])
def test_last_day_reads_no_older_versions(spark, monkeypatch, most_ahead):
    """Only ids dated ahead of their load bring in rows from before the window."""
    monkeypatch.setattr(clean, "MOST_AHEAD", most_ahead)
    day = lambda d, hour=12: dt.datetime(2025, 3, d, hour)
    made_up = [
        ("old", day(1), day(1)),
        ("late", day(1), day(9, 20)),
        ("ahead", day(9, 5), day(2)),
        ("ahead then corrected", day(9, 5), day(2)),
        ("ahead then corrected", day(3), day(4)),
        ("moved out", day(9, 5), day(9, 6)),
        ("moved out", day(5), day(9, 7)),
        ("in", day(9, 5), day(9, 6)),
        ("in", day(9, 5), day(1)),
        (None, day(9, 5), day(1)),
    ]
    raw = spark.createDataFrame([(i, ts, "C", "R", "m", "CARD", "USD", None, "APPROVED", False, at) for i, ts, at in made_up], RAW_SCHEMA)
    needed = clean.versions_since(raw, "2025-03-10 00:00:00", 24)
    assert "old" not in {r.txn_id for r in needed.collect()}
    kept = clean.clean_occurred_since(raw, "2025-03-10 00:00:00", 24)
    assert sorted(r.txn_id for r in kept.collect()) == ["ahead", "in"]
