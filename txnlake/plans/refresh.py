"""Incremental refreshes: SILVER upserts, change feeds, per-minute revenue, dashboard tables."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.clock import Instant, instant, to_utc_datetime, wall
from txnlake.functions.expressions import minute_of, net_amount
from txnlake.operators import audit, gold, status
from txnlake.operators.clean import RAW_COLUMNS, dedup_latest, transactions_clean
from txnlake.plans.catalog import point_table, publish_layers, refresh_raw
from txnlake.plans.defaults import DEFAULT_AS_OF, DEFAULT_LOAD_AT
from txnlake.plans.loading import LoadTargets, load_new_landing_files, load_snapshot
from txnlake.session import new_work_dir, use_utc, work_root
from txnlake.sources.store import write_batch
from txnlake.sources.tables import read_history, read_landing, read_raw, read_rewrites, read_status
from txnlake.streaming.live import LiveLayers
from txnlake.streaming.state import CleanStore

# Granularities for cutting RAW into consecutive load batches.
BATCH_UNITS = {"load": None, "minute": "minute", "hour": "hour", "day": "day"}


def load_batches(raw: DataFrame, unit: str = "load", done: str | None = None) -> list[tuple[str, DataFrame]]:
    """RAW cut into consecutive batches of load instants, oldest first, with sortable labels.

    A batch is labelled with its last load instant, in UTC microseconds. ``done``
    is the label of the last batch processed: only later loads follow, so loads
    that arrive after a refresh form a batch of their own, also within the same
    hour or day. One row for each batch reaches the Spark driver, and each batch
    reads a plain range of ``ingested_at``.
    """
    trunc = BATCH_UNITS[unit]
    key = F.col("ingested_at") if trunc is None else F.date_trunc(trunc, "ingested_at")
    at = F.col("ingested_at")
    later = raw if done is None else raw.filter(at > F.timestamp_micros(F.lit(int(done.removeprefix("load-")))))
    ranges = later.groupBy(key.alias("k")).agg(F.min(F.unix_micros(at)), F.max(F.unix_micros(at))).orderBy("k").collect()
    return [
        (f"load-{last:020d}", raw.filter(at.between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))))
        for _, first, last in ranges
    ]


def apply_batches(spark: SparkSession, raw: DataFrame, layers: LiveLayers, unit: str = "load", most: int | None = None) -> int:
    """Bring the stored layers up to date, one load batch at a time; returns how many it took.

    Batches already processed (by label) are skipped, so a stopped refresh
    resumes after its last completed batch. Each batch adds its own changes to the
    SILVER store and to the totals of the minutes they touch. ``most`` stops after so many batches.
    Single loads are many and small, so one job finds the changes of all; each is still added by itself.
    """
    if unit == "load":
        at = F.unix_micros("ingested_at")
        done = layers.rollups.last_label(spark)
        later = raw.filter("ingested_at IS NOT NULL") if done is None else raw.filter(at > int(done.removeprefix("load-")))
        labels = [f"load-{row[0]:020d}" for row in later.select(at.alias("at")).distinct().orderBy("at").collect()][:most]
        layers.apply_loads(spark, raw, labels)
        return len(labels)
    batches = load_batches(raw, unit, layers.rollups.last_label(spark))[:most]
    for label, batch in batches:
        layers.apply(spark, batch, label)
    return len(batches)


def refresh_revenue_per_minute(spark: SparkSession, raw: DataFrame, layers: LiveLayers, unit: str = "load") -> DataFrame:
    """The stored per-minute revenue, after all batches that it lacks."""
    apply_batches(spark, raw, layers, unit)
    return layers.rollups.current(spark, "minute").orderBy("txn_minute")


def incremental_refresh_by_load(spark: SparkSession, tables_dir: str, stop_after: int | None = None) -> DataFrame:
    """Per-minute revenue kept current load by load, by two runs: one stops midway, the other resumes.

    Each row says how many loads each run processed.
    """
    use_utc(spark)
    raw, layers = read_raw(spark, tables_dir), LiveLayers(new_work_dir(spark, "refresh-by-load"))
    if stop_after is None:
        stop_after = raw.select("ingested_at").distinct().count() // 2
    first = apply_batches(spark, raw, layers, "load", stop_after)
    second = apply_batches(spark, raw, layers, "load")
    counts = {"batches_first_run": first, "batches_second_run": second}
    return layers.rollups.current(spark, "minute").select("*", *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()]).orderBy("txn_minute")


def incremental_gold_refresh(spark: SparkSession, tables_dir: str, unit: str = "day") -> DataFrame:
    """Per-minute revenue kept current batch by batch, consecutive loads grouped by ingest ``unit``.

    Any grouping of consecutive loads gives the same table; a whole day per
    batch keeps a backfill over stored history to a few merges, while a live
    deployment calls ``refresh_revenue_per_minute`` with ``unit="load"``.
    """
    use_utc(spark)
    layers = LiveLayers(new_work_dir(spark, "incremental-gold"))
    return refresh_revenue_per_minute(spark, read_raw(spark, tables_dir), layers, unit)


def upsert_clean_from_landing(spark: SparkSession, tables_dir: str, load_at: Instant = DEFAULT_LOAD_AT) -> DataFrame:
    """Seed a stored SILVER table from RAW, load the landing folder and merge it in by id."""
    use_utc(spark)
    root = new_work_dir(spark, "silver-upsert")
    store = CleanStore(f"{root}/silver")
    store.seed(spark, read_raw(spark, tables_dir))
    loaded = load_snapshot(spark, read_landing(spark, tables_dir), LoadTargets.under(root), load_at)
    store.merge(spark, loaded.rows, loaded.label)
    return store.read(spark)


def silver_upsert_replay(spark: SparkSession, tables_dir: str, load_at: Instant = DEFAULT_LOAD_AT) -> DataFrame:
    """Merge the landing load into stored SILVER twice; returns what each merge changed.

    The second merge has a label of its own, so it compares all rows again
    instead of reading the first one's change log.
    """
    use_utc(spark)
    root = new_work_dir(spark, "silver-replay")
    store = CleanStore(f"{root}/silver")
    store.seed(spark, read_raw(spark, tables_dir))
    loaded = load_snapshot(spark, read_landing(spark, tables_dir), LoadTargets.under(root), load_at)
    first, second = [
        store.merge(spark, loaded.rows, f"{loaded.label}-{n}").select(
            F.lit(n).alias("merge_no"),
            "txn_id",
            F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
            *[F.col(f"{side}.status").alias(f"{side}_status") for side in ("old", "new")],
            *[
                net_amount(F.col(f"{side}.amount_usd"), F.col(f"{side}.is_refund")).cast("decimal(12,2)").alias(f"{side}_amount_net_usd")
                for side in ("old", "new")
            ],
            *[minute_of(F.col(f"{side}.txn_ts_utc")).alias(f"{side}_txn_minute") for side in ("old", "new")],
        )
        for n in (1, 2)
    ]
    return first.unionByName(second)


def landing_to_dashboard(spark: SparkSession, tables_dir: str, load_at: Instant = DEFAULT_LOAD_AT) -> DataFrame:
    """Load two landing snapshots, ten minutes apart, and read the GOLD views over the result.

    The views are published before the loads and show them all the same.
    """
    use_utc(spark)
    targets = LoadTargets.under(new_work_dir(spark, "landing-to-dashboard"))
    later = to_utc_datetime(load_at) + timedelta(minutes=10)
    write_batch(read_raw(spark, tables_dir), targets.raw, "stored")
    publish_layers(spark, targets.raw, f"{work_root(spark)}/txnlake/catalog", later)
    history = read_history(spark, tables_dir)
    load_new_landing_files(spark, read_landing(spark, tables_dir), history, targets, load_at)
    load_new_landing_files(spark, read_rewrites(spark, tables_dir), history, targets, later)
    refresh_raw(spark)

    def shown(view: str, group: str = "CAST(NULL AS STRING)", minute: str = "txn_minute", suffix: str = "") -> DataFrame:
        return spark.table(f"gold.{view}").selectExpr(
            f"'{view}' view_name", f"{group} group_value", f"{minute} txn_minute", f"txn_count{suffix} txn_count", f"amount_net_usd{suffix} amount_net_usd"
        )

    card = shown("v_kpis_60m", minute="CAST(NULL AS TIMESTAMP_NTZ)", suffix="_60m")
    minutes = shown("v_revenue_per_minute_24h").unionByName(shown("v_merchant_minute_24h", "merchant"))
    return card.unionByName(minutes).unionByName(shown("v_region_minute_24h", "region"))


def change_feed(before_raw: DataFrame, batch: DataFrame) -> DataFrame:
    """SILVER changes caused by ``batch``: inserted and updated ids with old and new values.

    Only ids present in the batch can change. The dedup comes first: it keeps one
    row for each id before any shuffle, however often an id was sent.
    """
    ids = batch.filter(F.col("txn_id").isNotNull()).select("txn_id").distinct()
    kept = dedup_latest(before_raw).join(ids, "txn_id", "left_semi").select(*RAW_COLUMNS)
    before = transactions_clean(kept)
    after = transactions_clean(kept.unionByName(batch.select(*RAW_COLUMNS)))
    old = before.select("txn_id", F.struct(*[F.col(c) for c in before.columns]).alias("old"))
    new = after.select("txn_id", F.struct(*[F.col(c) for c in after.columns]).alias("new"))
    pairs = new.join(old, "txn_id", "left").filter(~F.col("old").eqNullSafe(F.col("new")))
    return pairs.select(
        "txn_id",
        F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("old.amount_net_usd").alias("old_amount_net_usd"),
        F.col("new.amount_net_usd").alias("new_amount_net_usd"),
        F.col("old.txn_minute").alias("old_txn_minute"),
        F.col("new.txn_minute").alias("new_txn_minute"),
    )


def clean_change_feed(spark: SparkSession, tables_dir: str, load_at: Instant = DEFAULT_LOAD_AT) -> DataFrame:
    """The SILVER change feed of loading the landing folder on top of RAW."""
    use_utc(spark)
    loaded = load_snapshot(
        spark, read_landing(spark, tables_dir), LoadTargets.under(new_work_dir(spark, "change-feed")), load_at
    )
    return change_feed(read_raw(spark, tables_dir), loaded.rows)


def write_dashboard(spark: SparkSession, tables_dir: str, root: str, as_of: Instant) -> dict[str, str]:
    """Compute every dashboard dataset at one ``as_of`` and write it below ``root``; returns their paths.

    SILVER is deduplicated once and written; every GOLD dataset is then read
    from that table, which cuts the lineage and spares repeated shuffles.
    """
    paths = {"silver_transactions_clean": f"{root}/silver_transactions_clean"}
    transactions_clean(read_raw(spark, tables_dir)).write.parquet(paths["silver_transactions_clean"])
    clean = spark.read.parquet(paths["silver_transactions_clean"])
    last_hour = clean.filter(F.col("ingested_at") >= instant(as_of, minutes=-60))
    last_day = clean.filter(F.col("txn_ts_utc") >= wall(as_of, hours=-24))
    datasets = {
        "gold_kpis_60m": gold.kpi_card(last_hour),
        "gold_revenue_per_minute_24h": gold.revenue_per_minute(last_day),
        "gold_merchant_minute_24h": gold.minute_rollup(last_day, "merchant"),
        "gold_region_minute_24h": gold.minute_rollup(last_day, "region"),
        "top_merchants_24h": gold.top_merchants(last_day, 10),
        "channel_mix": gold.mix(clean, "payment_method"),
        "status_breakdown": gold.mix(clean, "status"),
        "ingest_status": status.ingest_status(read_status(spark, tables_dir), as_of),
        "recent_file_loads": audit.recent_file_loads(read_history(spark, tables_dir), as_of),
    }
    for name, df in datasets.items():
        paths[name] = f"{root}/{name}"
        df.write.parquet(paths[name])
    return paths


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Recompute every dashboard dataset and write each to its own folder; returns dataset, path and row count."""
    use_utc(spark)
    paths = write_dashboard(spark, tables_dir, new_work_dir(spark, "dashboard"), as_of)
    written = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(written, "dataset string, path string, rows bigint")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: position, rows of the table, values that aren't NULL, and the sum of a number column."""
    is_number = {f.name: isinstance(f.dataType, T.NumericType) for f in table.schema.fields}
    total = lambda c: F.sum(c).cast("double") if is_number[c] else F.lit(None).cast("double")
    rows = F.count(F.lit(1)).alias("row_count")
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.count(c).alias("filled"), total(c).alias("total"))
        for i, c in enumerate(table.columns, start=1)
    ]
    profile = table.agg(rows, F.array(*columns).alias("columns")).select("row_count", F.explode("columns").alias("c"))
    return profile.select(F.lit(name).alias("table_name"), "c.column_name", "c.position", "row_count", "c.filled", "c.total")


def dashboard_refresh_tables(spark: SparkSession, tables_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the tables of the namespace ``dashboard``, which the reporting tool reads by name.

    Every run writes new files first. Each table is then pointed to its new ones in one
    step, so readers find the old rows or the new. Returns a profile of every column.
    """
    use_utc(spark)
    paths = write_dashboard(spark, tables_dir, new_work_dir(spark, "dashboard-tables"), as_of)
    tables = {name.removeprefix("silver_").removeprefix("gold_"): path for name, path in paths.items()}
    for name, path in tables.items():
        point_table(spark, "dashboard", name, path)
    return reduce(DataFrame.unionByName, [column_profile(spark.table(f"dashboard.{name}"), name) for name in tables])
