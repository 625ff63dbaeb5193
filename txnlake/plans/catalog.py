"""Publish RAW, SILVER and GOLD under fixed layered names for SQL clients.

``raw.transactions_raw`` is an external table over the RAW location. SILVER
and GOLD are persistent catalog views written in Spark SQL, so they are
evaluated when read: rows appended to RAW later show up in every view. The
clock is ``current_timestamp()`` unless a fixed ``as_of`` is given. Publishing
is safe to repeat: namespaces are created if absent and views replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.functions.clock import Instant, to_utc_datetime
from txnlake.plans.defaults import DEFAULT_AS_OF
from txnlake.schema import RAW_SCHEMA
from txnlake.session import use_utc, work_root
from txnlake.sources.tables import RAW_TABLE, table_path

LAYERS = ("raw", "silver", "gold")

# SILVER: the kept version per id (latest load, then the other columns), enriched.
SILVER_VIEW_SQL = """
SELECT txn_id, txn_ts_utc, to_date(txn_ts_utc) AS txn_date,
       CAST(date_trunc('MINUTE', txn_ts_utc) AS TIMESTAMP_NTZ) AS txn_minute,
       region, merchant, customer_id, payment_method, currency,
       CAST(amount_usd AS DECIMAL(12,2)) AS amount_usd,
       CAST(CASE WHEN is_refund THEN -abs(amount_usd) ELSE amount_usd END AS DECIMAL(12,2)) AS amount_net_usd,
       status,
       CASE WHEN status = 'APPROVED' THEN 1 ELSE 0 END AS is_approved_int,
       CASE WHEN status = 'DECLINED' THEN 1 ELSE 0 END AS is_declined_int,
       ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id
    ORDER BY ingested_at DESC NULLS LAST, txn_ts_utc DESC NULLS LAST, customer_id DESC NULLS LAST,
             region DESC NULLS LAST, merchant DESC NULLS LAST, payment_method DESC NULLS LAST,
             currency DESC NULLS LAST, amount_usd DESC NULLS LAST, status DESC NULLS LAST,
             is_refund DESC NULLS LAST) AS version_rank
  FROM raw.transactions_raw
  WHERE txn_id IS NOT NULL{versions}
) AS ranked
WHERE version_rank = 1
"""

# GOLD: the last-hour KPI card over ingest time.
KPIS_60M_VIEW_SQL = """
SELECT count(*) AS txn_count_60m,
       CAST(sum(amount_usd) AS DECIMAL(22,2)) AS amount_total_usd_60m,
       CAST(sum(amount_net_usd) AS DECIMAL(22,2)) AS amount_net_usd_60m,
       try_divide(CAST(sum(amount_usd) AS DOUBLE), count(amount_usd)) AS avg_ticket_usd_60m,
       CAST(sum(is_approved_int) AS BIGINT) AS approved_txns_60m,
       CAST(sum(is_declined_int) AS BIGINT) AS declined_txns_60m,
       CAST(sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) AS BIGINT) AS refunds_cnt_60m,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) END AS refund_rate_60m,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(is_declined_int) AS DOUBLE) / count(*) END AS decline_rate_60m,
       min(ingested_at) AS window_start_utc,
       max(ingested_at) AS window_end_utc
FROM ({clean}) AS clean
"""

# Rows loaded in the last hour decide which transactions were loaded then.
LAST_HOUR_SQL = " AND ingested_at >= {clock} - INTERVAL 60 MINUTES"

# The kept version of a transaction is loaded no earlier than any other one. So
# rows from before the first load that holds an event of the window can't be kept in it.
LAST_DAY_SQL = """ AND ingested_at >= (
    SELECT min(ingested_at) FROM raw.transactions_raw
    WHERE txn_ts_utc >= CAST({clock} - INTERVAL 24 HOURS AS TIMESTAMP_NTZ))"""

# GOLD: net revenue and count per event minute over 24 hours, optionally per dimension.
MINUTE_VIEW_SQL = """
SELECT {dims}txn_minute, CAST(sum(amount_net_usd) AS DECIMAL(22,2)) AS amount_net_usd, count(*) AS txn_count
FROM ({clean}) AS clean
WHERE txn_ts_utc >= CAST({clock} - INTERVAL 24 HOURS AS TIMESTAMP_NTZ)
GROUP BY {dims}txn_minute
"""


def _clock(as_of: Instant) -> str:
    dt = to_utc_datetime(as_of)
    if dt is None:
        return "current_timestamp()"
    return f"TIMESTAMP '{dt.strftime('%Y-%m-%d %H:%M:%S.%f')}+00:00'"


def view_definitions(as_of: Instant = None) -> dict[tuple[str, str], str]:
    """The views' SQL. GOLD views bound the load time below the dedup, where the bound reaches the files."""
    clock = _clock(as_of)
    hour, day = [SILVER_VIEW_SQL.format(versions=rows.format(clock=clock)) for rows in (LAST_HOUR_SQL, LAST_DAY_SQL)]
    return {
        ("silver", "v_transactions_clean"): SILVER_VIEW_SQL.format(versions=""),
        ("gold", "v_kpis_60m"): KPIS_60M_VIEW_SQL.format(clean=hour),
        ("gold", "v_revenue_per_minute_24h"): MINUTE_VIEW_SQL.format(dims="", clean=day, clock=clock) + "ORDER BY txn_minute",
        ("gold", "v_merchant_minute_24h"): MINUTE_VIEW_SQL.format(dims="merchant, ", clean=day, clock=clock),
        ("gold", "v_region_minute_24h"): MINUTE_VIEW_SQL.format(dims="region, ", clean=day, clock=clock),
    }


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _location(spark: SparkSession, table: str) -> str | None:
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return found[0]["data_type"].rstrip("/").split(":", 1)[-1] if found else None


def publish_layers(spark: SparkSession, raw_location: str, catalog_root: str, as_of: Instant = None) -> DataFrame:
    """Create the layer namespaces, the RAW table and the five views; returns what was published.

    The RAW table has the fixed RAW columns and reads every Parquet file below its
    location, so it takes plain files and the folders that loads write. Views on
    the current clock (no ``as_of``) live in namespaces of their own, ``live_raw``,
    ``live_silver`` and ``live_gold``, where a fixed clock never replaces them.
    """
    use_utc(spark)
    prefix = "live_" if as_of is None else ""
    for layer in LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {prefix}{layer} LOCATION '{_quote(catalog_root)}/{prefix}{layer}.db'")
    table = f"{prefix}raw.transactions_raw"
    if spark.catalog.tableExists(table) and _location(spark, table) != raw_location.rstrip("/").split(":", 1)[-1]:
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{_quote(raw_location)}'"
    )
    spark.catalog.refreshTable(table)
    published = [(f"{prefix}raw", "transactions_raw", "table")]
    for (layer, name), body in view_definitions(as_of).items():
        body = body.replace("raw.transactions_raw", table)
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{layer}.{name} AS {body}")
        published.append((f"{prefix}{layer}", name, "view"))
    return spark.createDataFrame(published, "namespace string, name string, kind string")


def point_table(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Make ``namespace.name`` the table of the Parquet files at ``path``, in one step if it has those columns already."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{_quote(work_root(spark))}/txnlake/catalog/{namespace}.db'")
    table, schema = f"{namespace}.{name}", spark.read.parquet(path).schema
    if spark.catalog.tableExists(table) and spark.table(table).schema != schema:
        spark.sql(f"DROP TABLE {table}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(path)}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_quote(path)}'")
    spark.catalog.refreshTable(table)


def bucketed_raw(spark: SparkSession, raw: DataFrame, table: str, buckets: int) -> DataFrame:
    """Write RAW as a table bucketed and sorted by ``txn_id``, over which SILVER needs no shuffle.

    For full-history jobs that run often. ``buckets`` should leave about 1 GB in each.
    """
    raw.write.mode("overwrite").bucketBy(buckets, "txn_id").sortBy("txn_id").saveAsTable(table)
    return spark.table(table)


def refresh_raw(spark: SparkSession) -> None:
    """Make rows appended to the RAW location since the last read visible to the views."""
    for table in ("raw.transactions_raw", "live_raw.transactions_raw"):
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def publish_layer_views(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Publish the stored RAW table and its views; returns one row per published name."""
    root = f"{work_root(spark)}/txnlake/catalog"
    return publish_layers(spark, table_path(tables_dir, RAW_TABLE), root, as_of)
