"""Published views answer SQL exactly as the DataFrame jobs do."""

from pyspark.sql import functions as F

from tests.oracle import norm
from txnlake.plans import catalog, dashboard


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_views_match_jobs_and_republish(spark, sf001):
    published = catalog.publish_layer_views(spark, sf001)
    assert published.count() == 6
    again = catalog.publish_layer_views(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, published.collect()))
    pairs = {
        "silver.v_transactions_clean": dashboard.build_silver_clean,
        "gold.v_kpis_60m": dashboard.gold_kpis_60m,
        "gold.v_revenue_per_minute_24h": dashboard.gold_revenue_per_minute_24h,
        "gold.v_merchant_minute_24h": dashboard.gold_merchant_minute_24h,
        "gold.v_region_minute_24h": dashboard.gold_region_minute_24h,
    }
    for view, job in pairs.items():
        via_sql = spark.sql(f"SELECT * FROM {view}")
        expected = job(spark, sf001)
        assert via_sql.columns == expected.columns, view
        assert _rows(via_sql) == _rows(expected), view
    assert spark.table("raw.transactions_raw").agg(F.count("*")).first()[0] > 0


def test_views_follow_appends(spark, scratch_dir):
    import datetime as dt
    import os

    from txnlake.schema import RAW_SCHEMA

    # Made-up RAW rows appended in two loads.
    raw_dir = os.path.join(scratch_dir, "raw")
    first = [("a1", dt.datetime(2025, 3, 9, 23, 50), "C", "US-EAST", "m", "CARD", "USD", None, "APPROVED", False, dt.datetime(2025, 3, 9, 23, 55))]
    second = [("a2", dt.datetime(2025, 3, 9, 23, 51), "C", "US-EAST", "m", "CARD", "USD", None, "DECLINED", False, dt.datetime(2025, 3, 9, 23, 56))]
    spark.createDataFrame(first, RAW_SCHEMA).write.mode("append").parquet(raw_dir)
    catalog.publish_layers(spark, raw_dir, os.path.join(scratch_dir, "catalog"), "2025-03-10 00:00:00")
    assert spark.sql("SELECT txn_count_60m FROM gold.v_kpis_60m").first()[0] == 1
    spark.createDataFrame(second, RAW_SCHEMA).write.mode("append").parquet(raw_dir)
    catalog.refresh_raw(spark)
    assert spark.sql("SELECT txn_count_60m, declined_txns_60m FROM gold.v_kpis_60m").first() == (2, 1)
    assert spark.sql("SELECT count(*) FROM silver.v_transactions_clean").first()[0] == 2


def test_silver_over_bucketed_raw_needs_no_shuffle(spark, sf0001):
    from txnlake.operators.clean import dedup_latest
    from txnlake.sources.tables import read_raw

    raw = read_raw(spark, sf0001)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        kept = dedup_latest(catalog.bucketed_raw(spark, raw, "raw_by_id", 4))
        assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
        assert _rows(kept) == _rows(dedup_latest(raw))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
