"""Export jobs: RAW as wire-format CSV, flat or by load date and hour, and the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.functions.clock import Instant
from txnlake.plans.defaults import DEFAULT_LOAD_AT
from txnlake.session import new_work_dir, use_utc
from txnlake.sources import export
from txnlake.sources.landing import landing_from_folder, landing_records, typed_rows
from txnlake.sources.tables import read_raw


def export_wire_csv(spark: SparkSession, tables_dir: str, rows_per_file: int = 200) -> DataFrame:
    """Write RAW as capped wire-format CSV files; returns each written record."""
    use_utc(spark)
    target = new_work_dir(spark, "wire-export")
    export.export_wire_csv(read_raw(spark, tables_dir), target, rows_per_file)
    return export.written_records(spark, target).select("file_name", "line")


def export_wire_csv_partitioned(spark: SparkSession, tables_dir: str, rows_per_file: int = 200) -> DataFrame:
    """Write RAW as wire-format CSV under load date and hour folders; returns each record."""
    use_utc(spark)
    target = new_work_dir(spark, "wire-export-by-hour")
    export.export_wire_csv_partitioned(read_raw(spark, tables_dir), target, rows_per_file)
    return export.written_records(spark, target)


def raw_wire_roundtrip(spark: SparkSession, tables_dir: str, load_at: Instant = DEFAULT_LOAD_AT) -> DataFrame:
    """Export RAW to wire CSV and load the files back with the landing rules.

    The files are small, so each is read whole; numbering its lines needs no shuffle.
    """
    use_utc(spark)
    target = new_work_dir(spark, "wire-roundtrip")
    export.export_wire_csv(read_raw(spark, tables_dir), target)
    return typed_rows(landing_records(landing_from_folder(spark, target, glob="*.csv")), load_at)
