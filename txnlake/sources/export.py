"""Wire-format CSV export: transactions as the producer writes them.

Eleven fields in producer order, one upper-case header per file, at most
``rows_per_file`` records per file. NULL is an empty field, timestamps are
UTC to the second, amounts carry two decimals and booleans are lower case; a
field holding a comma, quote or line break is quoted with inner quotes doubled.
Spark's CSV writer produces the files (it starts every file with the header and
rolls files at ``maxRecordsPerFile``); the records are then read back from the
written files so callers see exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.csv_text import records_of_written_file
from txnlake.sources.landing import relative_path
from txnlake.schema import PRODUCER_LAYOUT

WIRE_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

# Writer options: keep spaces, write empty text unquoted, double embedded quotes.
WIRE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Number of write tasks a single date-hour folder is spread over.
HOUR_SPREAD = 16


def _wire_value(name: str) -> Column:
    c = F.col(name)
    if name in ("txn_ts_utc", "ingested_at"):
        return F.date_format(c, WIRE_TIMESTAMP)
    if name == "amount_usd":
        return c.cast("decimal(12,2)").cast("string")
    if name == "is_refund":
        return c.cast("string")
    return c


def wire_frame(transactions: DataFrame) -> DataFrame:
    """Eleven text columns in producer order, named as the header spells them."""
    return transactions.select(*[_wire_value(n).alias(n.upper()) for n in PRODUCER_LAYOUT])


def _writer(df: DataFrame, rows_per_file: int):
    return df.write.mode("errorifexists").options(**WIRE_OPTIONS).option("maxRecordsPerFile", rows_per_file)


def _spread(df: DataFrame) -> DataFrame:
    """Give the writer at least one task per core when the input has fewer partitions.

    Capped files are small, so a table read as a handful of partitions would
    otherwise be written file after file by a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def export_wire_csv(transactions: DataFrame, path: str, rows_per_file: int = 200) -> None:
    """Write every row once into uniquely named files of 1 to ``rows_per_file`` records."""
    _writer(_spread(wire_frame(transactions)), rows_per_file).csv(path)


def export_wire_csv_partitioned(transactions: DataFrame, path: str, rows_per_file: int = 200) -> None:
    """As ``export_wire_csv``, under ``date=YYYY-MM-DD/hour=HH/`` of each row's load time (UTC).

    Rows are spread over write tasks by date, hour and a hash salt, so one busy
    hour is written by several tasks instead of one.
    """
    frame = wire_frame(transactions).select(
        "*",
        F.date_format(F.col("INGESTED_AT"), "yyyy-MM-dd").alias("date"),
        F.substring(F.col("INGESTED_AT"), 12, 2).alias("hour"),
        F.pmod(F.xxhash64(*[F.col(n.upper()) for n in PRODUCER_LAYOUT]), F.lit(HOUR_SPREAD)).alias("_salt"),
    )
    spread = frame.repartition("date", "hour", "_salt").drop("_salt")
    _writer(spread, rows_per_file).partitionBy("date", "hour").csv(path)


def written_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files under ``path`` (header excluded), with their file (relative path) and folders."""
    files = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(path)
    )
    records = files.select(
        F.col("_metadata.file_path").alias("_path"),
        relative_path(F.col("_metadata.file_path"), path).alias("file_name"),
        F.posexplode(records_of_written_file(F.col("value"))).alias("_pos", "line"),
    ).filter(F.col("_pos") > 0)
    return records.select(
        F.regexp_extract("_path", r"/date=([^/]+)/", 1).alias("date"),
        F.regexp_extract("_path", r"/hour=([^/]+)/", 1).alias("hour"),
        "file_name",
        "line",
    )
