"""Standard codes, repeated loads, rewritten files, and loads seen through the dashboard views."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from txnlake.plans import corrections, dashboard, live, refresh
from txnlake.schema import AUDIT_SCHEMA, RAW_SCHEMA
from txnlake.session import use_utc
from txnlake.sources.tables import read_history, read_raw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_standard_codes(spark):
    # Made-up codes: other case, outer spaces, a tab, a long s that upper-casing would turn into S.
    texts = [" us-east ", "US-EAST", "\tUS-EAST", "us-eaſt", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "region string")
    found = df.select(corrections.standard_code(F.col("region"), corrections.STANDARD_CODES["region"])).collect()
    assert [r[0] for r in found] == ["US-EAST", "US-EAST", None, None, None, None]


def test_conforming_twice_changes_nothing(spark, sf0001):
    coded = corrections.conform_codes(spark, sf0001)
    assert rows(corrections.with_standard_codes(coded.drop("bad_columns"))) == rows(coded)
    assert coded.count() == dashboard.build_silver_clean(spark, sf0001).count()


def test_repeat_loads(spark):
    # Made-up history: 20 repeats a whole load, 30 also brings a new file, 40 a rewritten one, 60 follows a failed load.
    history = [("x", 1, "LOADED", 10), ("x", 1, "LOADED", 20), ("x", 1, "LOADED", 30), ("y", 1, "LOADED", 30), ("x", 2, "LOADED", 40), ("z", 1, "LOAD_FAILED", 50), ("z", 1, "LOADED", 60)]
    df = spark.createDataFrame(history, "file_name string, file_modified_at int, status string, last_load_time int")
    assert [r[0] for r in corrections.repeat_loads(df).collect()] == [20]


def test_undoing_repeat_loads_restores_transactions(spark, sf0001):
    found = corrections.undo_repeat_loads(spark, sf0001)
    raw = read_raw(spark, sf0001)
    repaired = raw.join(corrections.repeat_loads(read_history(spark, sf0001)), "ingested_at", "left_anti")
    assert rows(found) == rows(corrections.transactions_put_right(raw, repaired))
    assert corrections.transactions_put_right(repaired, repaired).count() == 0


def made_up_raw(spark, folder, versions):
    """A stored RAW table of made-up transactions: id, amount, status, minute of the event, minute of the load."""
    values = [(i, datetime(2025, 3, 10, 0, event), "C1", "US-EAST", "m", "CARD", "USD", Decimal(amount), status, False, datetime(2025, 3, 10, 1, load)) for i, amount, status, event, load in versions]
    spark.createDataFrame(values, RAW_SCHEMA).write.parquet(f"{folder}/transactions_raw.parquet")


def test_undoing_a_repeat_load_of_known_rows(spark, scratch_dir):
    """File f is loaded at 1:10 and again at 1:30. That revives t1 over its refund, and t2 over nothing; t3 is in no other load."""
    use_utc(spark)
    load = lambda name, minute: (name, "LOADED", 2, 0, datetime(2025, 3, 10, 1, minute), datetime(2025, 3, 10))
    spark.createDataFrame([load("f", 10), load("g", 20), load("f", 30)], AUDIT_SCHEMA).write.parquet(f"{scratch_dir}/copy_history.parquet")
    versions = [("t1", "5.00", "APPROVED", 1, 10), ("t1", "5.00", "REFUNDED", 2, 20), ("t1", "5.00", "APPROVED", 1, 30)]
    versions += [("t2", "7.00", "APPROVED", 1, 10), ("t2", "7.00", "APPROVED", 1, 30), ("t3", "9.00", "DECLINED", 3, 30), ("t4", "1.00", "APPROVED", 1, 20), (None, "2.00", "APPROVED", 1, 30)]
    made_up_raw(spark, scratch_dir, versions)
    found = {r.txn_id: (r.change, r.old_status, r.new_status, r.old_amount_net_usd) for r in corrections.undo_repeat_loads(spark, scratch_dir).collect()}
    assert found == {"t1": ("restored", "APPROVED", "REFUNDED", Decimal("5.00")), "t3": ("removed", "DECLINED", None, Decimal("9.00"))}


def test_new_records_of_known_rows(spark, scratch_dir):
    """Equal rows are known whenever they were loaded, also those without an id; a changed amount is new, once."""
    use_utc(spark)
    made_up_raw(spark, f"{scratch_dir}/old", [("t1", "5.00", "APPROVED", 1, 10), (None, "2.00", "APPROVED", 1, 10), ("t9", "5.00", "APPROVED", 1, 10)])
    made_up_raw(spark, f"{scratch_dir}/new", [("t1", "5.00", "APPROVED", 1, 40), ("t1", "6.00", "APPROVED", 1, 40), ("t1", "6.00", "APPROVED", 1, 41), (None, "2.00", "APPROVED", 1, 40), (None, "3.00", "APPROVED", 1, 40)])
    found = corrections.new_records(read_raw(spark, f"{scratch_dir}/new"), read_raw(spark, f"{scratch_dir}/old"))
    assert rows(found.select("txn_id", "amount_usd")) == rows(spark.createDataFrame([("t1", Decimal("6.00")), (None, Decimal("3.00"))], "txn_id string, amount_usd decimal(12,2)"))


def test_reloaded_records_are_new_and_distinct(spark, sf0001):
    added = corrections.reload_rewritten_files(spark, sf0001)
    raw = read_raw(spark, sf0001)
    assert added.count() > 0
    assert corrections.new_records(added, raw).count() == added.count()
    assert corrections.new_records(added, raw.unionByName(added)).count() == 0


def test_merging_again_changes_nothing(spark, sf0001):
    replay = refresh.silver_upsert_replay(spark, sf0001)
    assert rows(replay.drop("merge_no")) == rows(refresh.clean_change_feed(spark, sf0001))
    assert replay.filter("merge_no <> 1").count() == 0


def test_loads_reach_the_dashboard(spark, sf0001):
    shown = refresh.landing_to_dashboard(spark, sf0001)
    totals = {r.view_name: r.n for r in shown.groupBy("view_name").agg(F.sum("txn_count").alias("n")).collect()}
    assert totals["v_kpis_60m"] > 0
    assert totals["v_revenue_per_minute_24h"] == totals["v_merchant_minute_24h"] == totals["v_region_minute_24h"]


def test_live_breakdown_equals_batch(spark, sf0001):
    assert rows(live.live_merchant_minute_rollup(spark, sf0001)) == rows(dashboard.gold_merchant_minute_24h(spark, sf0001))
