"""The landing folder: CSV files split into numbered lines, records and typed rows.

Two inputs give the same numbered lines. A landing snapshot has one row per
file (``file_path`` relative to the landing root, ``modified_at``,
``content``), as in the stored ``landing_files`` table. A folder of files is
read line by line, so a large file is split into blocks and parsed by many
tasks, and line numbers are rebuilt from the blocks.

Records are exploded from the text with their line numbers, so the header and
malformed lines are identified per file without any loop on the Spark driver. A record
is accepted when its field count equals the layout's; everything else is kept
for the audit and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.clock import Instant, instant
from txnlake.functions.csv_text import fields, split_lines, strip_cr, unquote_all
from txnlake.functions.expressions import null_tokens, parse_amount, parse_refund_flag, parse_timestamp
from txnlake.operators.ordered import with_rank
from txnlake.schema import LOAD_FAILED, LOAD_OK, LOAD_PARTIAL, PRODUCER_LAYOUT, RAW_COLUMNS


def landing_from_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (flat or in ``date=/hour=`` folders) as a snapshot row.

    Folder names never become columns: the lookup is recursive, which also
    keeps flat files that sit beside partition folders.
    """
    reader = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return relative_snapshot(df, root)


def relative_path(path: Column, root: str) -> Column:
    """A file URI as a path relative to the folder ``root``."""
    plain = root.split("://", 1)[-1].split(":", 1)[-1] if root.startswith("file:") else root.split("://", 1)[-1]
    plain = "/" + plain.strip("/")
    # The path is a URI: a space reads %20 in it, while a plus sign stands for itself.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, r"^.*?\Q" + plain + r"\E/", "")


def relative_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Snapshot rows from a whole-text file read, paths relative to ``root``."""
    return df.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def snapshot_lines(snapshot: DataFrame) -> DataFrame:
    """Every line of every snapshot file: file_path, modified_at, line_number (1-based), text."""
    lines = snapshot.select(
        "file_path",
        "modified_at",
        F.posexplode(split_lines(F.col("content"))).alias("_pos", "_line"),
    )
    return lines.select(
        "file_path",
        "modified_at",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        strip_cr(F.col("_line")).alias("record"),
    )


def folder_lines(lines: DataFrame, root: str) -> DataFrame:
    """Line numbers for a line-by-line text read of the landing folder.

    Large files are split into blocks read by different tasks. Within a block,
    lines keep their order (``monotonically_increasing_id`` rises through a
    task). A line's number is its rank in its block plus the lines of the
    file's earlier blocks. One row per block carries those counts, so no file
    is ever gathered into one row or one task.
    """
    read = lines.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("_line"),
    )
    numbered = with_rank(read, ["file_path"], [F.col("_block"), F.col("_seq")], F.col("_block"), "line_number")
    return numbered.select(
        "file_path",
        "modified_at",
        F.col("line_number").cast("int").alias("line_number"),
        strip_cr(F.col("_line")).alias("record"),
    )


def read_folder_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every line of every file under ``root`` (recursively), numbered per file."""
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return folder_lines(reader.load(root), root)


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Record lines (non-empty, after each file's header) with their raw fields.

    Columns: file_path, modified_at, line_number (header is line 1), record
    (line text without its line end), tokens (raw field texts) and field_count.
    """
    records = lines.filter((F.col("line_number") > 1) & (F.col("record") != ""))
    return records.withColumn("tokens", fields(F.col("record"))).withColumn(
        "field_count", F.size("tokens").cast("int")
    )


def landing_records(snapshot: DataFrame) -> DataFrame:
    """Records of a landing snapshot (one row per file with its whole text)."""
    return records_from_lines(snapshot_lines(snapshot))


def typed_rows(records: DataFrame, load_at: Instant = None, layout: tuple[str, ...] = PRODUCER_LAYOUT) -> DataFrame:
    """RAW rows from the accepted records, stamped with the load time.

    Fields bind by position through ``layout``; a producer clock field, when the
    layout has one, is never loaded.
    """
    accepted = records.filter(F.col("field_count") == len(layout))
    values = accepted.select(unquote_all(F.col("tokens")).alias("_v"))
    text = {name: null_tokens(F.col("_v")[i]) for i, name in enumerate(layout)}
    typed = {
        "txn_id": text["txn_id"],
        "txn_ts_utc": parse_timestamp(text["txn_ts_utc"]),
        "customer_id": text["customer_id"],
        "region": text["region"],
        "merchant": text["merchant"],
        "payment_method": text["payment_method"],
        "currency": text["currency"],
        "amount_usd": parse_amount(text["amount_usd"]),
        "status": text["status"],
        "is_refund": parse_refund_flag(text["is_refund"]),
        "ingested_at": instant(load_at),
    }
    return values.select(*[typed[c].alias(c) for c in RAW_COLUMNS])


def load_audit(records: DataFrame, load_at: Instant = None, layout: tuple[str, ...] = PRODUCER_LAYOUT) -> DataFrame:
    """One audit row per file holding at least one record line."""
    good = F.col("field_count") == len(layout)
    per_file = records.groupBy("file_path", "modified_at").agg(
        F.count_if(good).alias("row_count"),
        F.count_if(~good).alias("error_count"),
    )
    state = (
        F.when(F.col("error_count") == 0, F.lit(LOAD_OK))
        .when(F.col("row_count") == 0, F.lit(LOAD_FAILED))
        .otherwise(F.lit(LOAD_PARTIAL))
    )
    return per_file.select(
        F.col("file_path").alias("file_name"),
        state.alias("status"),
        F.col("row_count").cast("bigint"),
        F.col("error_count").cast("bigint"),
        instant(load_at).alias("last_load_time"),
        F.col("modified_at").alias("file_modified_at"),
    )


def rejected_records(records: DataFrame, rejected_at: Instant = None, layout: tuple[str, ...] = PRODUCER_LAYOUT) -> DataFrame:
    """Malformed records with file, line, text and field count, for replay."""
    return records.filter(F.col("field_count") != len(layout)).select(
        F.col("file_path").alias("file_name"),
        "line_number",
        "record",
        "field_count",
        instant(rejected_at).alias("rejected_at"),
    )
