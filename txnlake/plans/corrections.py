"""Jobs that put stored transactions right: standard codes, repeated loads, rewritten files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.operators.clean import TIE_COLUMNS, transactions_clean
from txnlake.plans.defaults import DEFAULT_RELOAD_AT
from txnlake.plans.loading import LoadTargets, files_label
from txnlake.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from txnlake.session import new_work_dir, use_utc
from txnlake.sources.landing import landing_records, load_audit, typed_rows
from txnlake.sources.store import read_batches, write_batch
from txnlake.sources.tables import read_history, read_raw, read_rewrites

# The codes that dashboards group by.
STANDARD_CODES = {
    "region": ("US-EAST", "US-WEST", "US-CENTRAL"),
    "payment_method": ("CARD", "WALLET", "UPI", "BANK_TRANSFER"),
    "currency": ("USD",),
    "status": ("APPROVED", "DECLINED", "REFUNDED"),
}


def standard_code(text: Column, codes: tuple[str, ...]) -> Column:
    """The standard code that ``text`` spells, whatever its case and outer spaces; else NULL."""
    plain = F.translate(F.trim(text), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(plain.isin(*codes), plain)


def with_standard_codes(clean: DataFrame) -> DataFrame:
    """Coded columns in standard form; ``bad_columns`` names those that can't be mapped."""
    coded = clean.withColumns({name: standard_code(F.col(name), codes) for name, codes in STANDARD_CODES.items()})
    bad = F.concat_ws(",", *[F.when(F.col(name).isNull(), F.lit(name)) for name in STANDARD_CODES])
    return coded.withColumn("bad_columns", bad)


def conform_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean transaction with standard codes.

    Rows whose codes all map are written to a conformed table, the others to a
    quarantine table with the codes they came with.
    """
    use_utc(spark)
    root = new_work_dir(spark, "conformed-codes")
    columns = ["txn_id", "txn_minute", "merchant", *STANDARD_CODES, "amount_net_usd"]
    transactions_clean(read_raw(spark, tables_dir)).select(*columns).write.parquet(f"{root}/clean")
    clean = spark.read.parquet(f"{root}/clean")
    coded = with_standard_codes(clean)
    coded.filter("bad_columns = ''").drop("bad_columns").write.parquet(f"{root}/conformed")
    unmapped = [standard_code(F.col(name), codes).isNull() for name, codes in STANDARD_CODES.items()]
    clean.filter(reduce(or_, unmapped)).write.parquet(f"{root}/quarantine")
    return coded


def repeat_loads(history: DataFrame) -> DataFrame:
    """Load times at which every file had been loaded before, unchanged since."""
    file = ["file_name", "file_modified_at"]
    first = history.filter("status = 'LOADED'").groupBy(*file).agg(F.min("last_load_time").alias("_first"))
    again = F.coalesce(F.col("_first") < F.col("last_load_time"), F.lit(False))
    loads = history.join(first, file, "left").groupBy("last_load_time").agg(F.bool_and(again).alias("_again"))
    return loads.filter("_again").select(F.col("last_load_time").alias("ingested_at"))


def transactions_put_right(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """Transactions whose clean row differs between two states of RAW, load time aside."""
    compared = [c for c in CLEAN_COLUMNS if c not in ("txn_id", "ingested_at")]
    side = lambda rows, name: transactions_clean(rows).select("txn_id", F.struct(*compared).alias(name))
    pairs = side(raw, "old").join(side(repaired, "new"), "txn_id", "left").filter(~F.col("old").eqNullSafe(F.col("new")))
    values = [F.col(f"{when}.{c}").alias(f"{when}_{c}") for c in ("status", "amount_net_usd", "txn_ts_utc") for when in ("old", "new")]
    return pairs.select("txn_id", F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"), *values)


def undo_repeat_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write RAW without the rows of repeated loads; returns the transactions this puts right.

    Only transactions that lose a row can change, so only their versions are compared.
    """
    use_utc(spark)
    raw, repeats = read_raw(spark, tables_dir), repeat_loads(read_history(spark, tables_dir))
    root = new_work_dir(spark, "repaired")
    raw.join(repeats, "ingested_at", "left_anti").select(*RAW_COLUMNS).write.parquet(f"{root}/transactions_raw")
    raw.join(repeats, "ingested_at", "left_semi").select("txn_id").distinct().write.parquet(f"{root}/touched")
    touched = spark.read.schema("txn_id string").parquet(f"{root}/touched")
    repaired = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/transactions_raw")
    return transactions_put_right(with_ids(raw, touched), with_ids(repaired, touched))


def with_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of RAW whose ``txn_id`` is among ``ids``; NULL equals NULL."""
    wanted = ids.select(F.col("txn_id").alias("_wanted"))
    return raw.join(wanted, F.col("txn_id").eqNullSafe(F.col("_wanted")), "left_semi")


def new_records(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Each distinct row that RAW does not hold yet, whenever it was loaded.

    Rows of RAW with other ids are left out first. One grouping of the rest finds the
    new ones. It counts NULLs as equal, and copies of a row are merged before the shuffle.
    """
    columns = ["txn_id", *TIE_COLUMNS]
    held = with_ids(raw, rows.select("txn_id").distinct())
    both = rows.select(*columns, F.lit(False).alias("_held")).unionByName(held.select(*columns, F.lit(True).alias("_held")))
    return both.groupBy(*columns).agg(F.bool_or("_held").alias("_held")).filter("NOT _held").drop("_held")


def reload_rewritten_files(spark: SparkSession, tables_dir: str, load_at: Instant = DEFAULT_RELOAD_AT) -> DataFrame:
    """Load what is new in files rewritten after their load; returns the rows appended to RAW."""
    use_utc(spark)
    loaded = read_history(spark, tables_dir).select(F.col("file_name").alias("file_path"))
    records = landing_records(read_rewrites(spark, tables_dir).join(loaded, "file_path", "left_semi"))
    targets, label = LoadTargets.under(new_work_dir(spark, "reload")), files_label(records)
    added = new_records(typed_rows(records, load_at), read_raw(spark, tables_dir))
    write_batch(added.withColumn("ingested_at", instant(load_at)).select(*RAW_COLUMNS), targets.raw, label)
    write_batch(load_audit(records, load_at), targets.history, label)
    return read_batches(spark, targets.raw, RAW_SCHEMA, label)
