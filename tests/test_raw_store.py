"""RAW stored by load time: nothing lost or repeated by compaction, few files, old ones not opened."""

import pytest
from pyspark.sql import functions as F
from txnlake.sources.raw_store import RawStore
from txnlake.sources.tables import read_raw


def same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_recent_rows_come_from_the_newest_folders(spark, sf0001, scratch_dir):
    raw, store = read_raw(spark, sf0001), RawStore(scratch_dir)
    assert store.read(spark).count() == 0
    store.add(spark, raw, "a")
    since = F.lit("2025-03-09 12:00:00").cast("timestamp")
    recent = store.read(spark, since)
    assert same(recent, raw.filter(F.col("ingested_at") >= since))
    assert "PartitionFilters: [isnotnull(ingest_date" in recent._jdf.queryExecution().toString()
