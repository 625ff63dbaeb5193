"""Sketch queries checked against exact answers computed on the same rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from txnlake.operators.clean import clean_ingested_since, clean_occurred_since
from txnlake.plans import dashboard
from txnlake.sources.tables import read_raw

AS_OF = "2025-03-10 00:00:00"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, tables):
    tables_dir = os.path.join(data_root(), tables)
    window = clean_occurred_since(read_raw(spark, tables_dir), AS_OF)
    for job, dim in [
        (dashboard.approx_distinct_customers_per_minute_24h, "txn_minute"),
        (dashboard.approx_distinct_customers_by_merchant_24h, "merchant"),
    ]:
        exact = window.groupBy(dim).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
        got = job(spark, tables_dir)
        joined = got.join(exact, got[dim].eqNullSafe(exact[dim])).collect()
        assert len(joined) == exact.count() == got.count()
        for r in joined:
            assert r.txn_count == r.n
            assert abs(r.approx_customers - r.d) <= 0.05 * r.d


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ticket_quantiles_positions(spark, tables):
    tables_dir = os.path.join(data_root(), tables)
    window = clean_ingested_since(read_raw(spark, tables_dir), AS_OF, 60)
    values = sorted(float(r[0]) for r in window.select("amount_usd").dropna().collect())
    got = dashboard.approx_ticket_quantiles_60m(spark, tables_dir).first()
    n = len(values)
    assert got.n == n
    for q, v in [(0.5, got.p50_usd), (0.9, got.p90_usd), (0.99, got.p99_usd)]:
        target = math.ceil(q * n)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_merchants_bounds(spark, tables):
    tables_dir = os.path.join(data_root(), tables)
    window = clean_occurred_since(read_raw(spark, tables_dir), AS_OF)
    total = window.count()
    exact = {r.merchant: r["count"] for r in window.groupBy("merchant").count().collect()}
    got = {r.merchant: r.est_count for r in dashboard.approx_top_merchants_24h(spark, tables_dir).collect()}
    share = 0.01
    for m, c in exact.items():
        if c >= share * total:
            assert m in got
        if c < share * total / 2:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * total
