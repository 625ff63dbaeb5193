"""Jobs that run the live layers over the stored RAW table and read their state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.functions.clock import Instant
from txnlake.plans.defaults import DEFAULT_AS_OF
from txnlake.session import new_work_dir, use_utc
from txnlake.sources.store import is_folder
from txnlake.sources.tables import RAW_TABLE, table_path
from txnlake.streaming.live import LiveLayers, start_live_layers


def _run(spark: SparkSession, tables_dir: str) -> LiveLayers:
    """Stream the RAW table through the live layers until every row is processed."""
    use_utc(spark)
    layers = LiveLayers(new_work_dir(spark, "live"))
    table = table_path(tables_dir, RAW_TABLE)
    # A stream reads folders; a table of one file is picked out of its folder by name.
    root, glob = (table, None) if is_folder(spark, table) else (tables_dir, f"{RAW_TABLE}.parquet")
    query = start_live_layers(spark, root, layers, glob=glob, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"live job failed: {query.exception()}")
    return layers


def live_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming SILVER: the kept version of every id after all RAW rows arrived."""
    return _run(spark, tables_dir).clean(spark)


def live_minute_rollup(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Streaming GOLD trend: per-minute net revenue over the 24 hours before ``as_of``."""
    return _run(spark, tables_dir).minute_rollup(spark, as_of).orderBy("txn_minute")


def live_merchant_minute_rollup(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Streaming GOLD breakdown: net revenue per merchant and minute over the 24 hours before ``as_of``."""
    return _run(spark, tables_dir).minute_rollup(spark, as_of, "merchant_minute")


def live_region_minute_rollup(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Streaming GOLD breakdown: net revenue per region and minute over the 24 hours before ``as_of``."""
    return _run(spark, tables_dir).minute_rollup(spark, as_of, "region_minute")


def live_kpis(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Streaming KPI card read at ``as_of``."""
    return _run(spark, tables_dir).kpis(spark, as_of)
