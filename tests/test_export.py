"""Wire export checked against a plain formatter, and the export-load round trip."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from txnlake.plans import exports
from txnlake.sources.tables import read_raw


def wire(row):
    def text(v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        v = str(v)
        if any(ch in v for ch in ',"\n\r'):
            return '"' + v.replace('"', '""') + '"'
        return v

    order = ["txn_id", "txn_ts_utc", "region", "merchant", "customer_id", "payment_method", "currency", "amount_usd", "status", "is_refund", "ingested_at"]
    return ",".join(text(row[c]) for c in order)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_export_lines_and_caps(spark, tables):
    tables_dir = os.path.join(data_root(), tables)
    raw = read_raw(spark, tables_dir)
    want = Counter(wire(r.asDict()) for r in raw.collect())
    got = exports.export_wire_csv(spark, tables_dir, rows_per_file=200)
    assert Counter(r.line for r in got.collect()) == want
    per_file = got.groupBy("file_name").count().collect()
    assert all(1 <= r["count"] <= 200 for r in per_file)


def test_partitioned_export_keeps_hours_apart(spark, sf001):
    got = exports.export_wire_csv_partitioned(spark, sf001, rows_per_file=200)
    rows = got.collect()
    assert len(rows) == read_raw(spark, sf001).count()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, set()).add((r.date, r.hour))
        stamp = r.line.rsplit(",", 1)[1]
        assert stamp[:10] == r.date and stamp[11:13] == r.hour
    assert all(len(v) == 1 for v in by_file.values())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_round_trip_keeps_loaded_columns(spark, tables):
    tables_dir = os.path.join(data_root(), tables)
    raw = read_raw(spark, tables_dir)
    expected = raw.select(
        *[
            F.when(~F.col(c).isin("", "NULL", "null"), F.col(c)).alias(c)
            for c in ["txn_id"]
        ],
        F.date_trunc("second", "txn_ts_utc").cast("timestamp_ntz").alias("txn_ts_utc"),
        *[F.when(~F.col(c).isin("", "NULL", "null"), F.col(c)).alias(c) for c in ["customer_id", "region", "merchant", "payment_method", "currency"]],
        "amount_usd",
        F.when(~F.col("status").isin("", "NULL", "null"), F.col("status")).alias("status"),
        F.coalesce("is_refund", F.lit(False)).alias("is_refund"),
    )
    text_cols = ["txn_id", "customer_id", "region", "merchant", "payment_method", "currency", "status"]
    no_breaks = F.lit(True)
    for c in text_cols:
        no_breaks = no_breaks & ~F.coalesce(F.col(c).rlike("[\r\n]"), F.lit(False))
    expected = expected.filter(no_breaks)
    back = exports.raw_wire_roundtrip(spark, tables_dir)
    assert back.filter(F.col("ingested_at") != F.lit("2025-03-10 02:05:00").cast("timestamp")).count() == 0
    got = back.drop("ingested_at")
    assert got.count() == raw.count()
    assert expected.exceptAll(got).count() == 0
    assert got.exceptAll(expected).count() == 0


def test_round_trip_reads_small_files_without_a_shuffle(spark, sf001):
    back = exports.raw_wire_roundtrip(spark, sf001)
    assert "Exchange" not in back._jdf.queryExecution().executedPlan().toString()
