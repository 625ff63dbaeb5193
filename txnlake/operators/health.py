"""Ingest health: row growth, recent activity, newest rows and the stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.functions.expressions import ingest_minute
from txnlake.operators.clean import transactions_clean
from txnlake.schema import RAW_COLUMNS


def rows_raw(raw: DataFrame) -> DataFrame:
    """All RAW rows, NULL ids and repeats included."""
    return raw.agg(F.count(F.lit(1)).alias("rows_raw"))


def rows_silver(raw: DataFrame) -> DataFrame:
    """SILVER's row count: the distinct non-NULL ids (only the id column is read)."""
    return raw.agg(F.count_distinct("txn_id").alias("rows_silver"))


def rows_ingested_since(raw: DataFrame, as_of: Instant = None, minutes: float = 5) -> DataFrame:
    """RAW rows ingested in the trailing window, as ``rows_last_5min``."""
    recent = raw.filter(F.col("ingested_at") >= instant(as_of, minutes=-minutes))
    return recent.agg(F.count(F.lit(1)).alias("rows_last_5min"))


def ingest_per_minute(rows: DataFrame, as_of: Instant = None, minutes: float = 10, count_name: str = "row_count") -> DataFrame:
    """Rows per ingest minute over the trailing window, newest first."""
    recent = rows.filter(F.col("ingested_at") >= instant(as_of, minutes=-minutes))
    return (
        recent.groupBy(ingest_minute(F.col("ingested_at")).alias("minute_bucket"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col("minute_bucket").desc())
    )


def describe_columns(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """One row per stored column: ordinal, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")


def latest_raw_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """The newest RAW rows: ingest time, then every other column, descending, NULL last."""
    rest = [c for c in RAW_COLUMNS if c != "ingested_at"]
    order = [F.col("ingested_at").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]]
    return raw.orderBy(*order).limit(n).select("txn_id", "txn_ts_utc", "ingested_at", "status")


def latest_clean_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """The newest SILVER rows by ingest time, then id, both descending.

    Two columns give the ingest time of the ``n``-th newest id. Only RAW rows from
    then on are deduplicated: they hold the kept version of every newer id.
    """
    newest = raw.filter(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(F.max("ingested_at").alias("ingested_at"))
    nth = newest.orderBy(F.col("ingested_at").desc_nulls_last()).limit(n).agg(F.min(F.unix_micros("ingested_at"))).first()[0]
    recent = raw if nth is None else raw.filter(F.col("ingested_at") >= F.timestamp_micros(F.lit(nth)))
    return transactions_clean(recent).orderBy(F.col("ingested_at").desc_nulls_last(), F.col("txn_id").desc_nulls_last()).limit(n)
