"""Stored tables, one Parquet dataset per name under a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.schema import AUDIT_SCHEMA, LANDING_SCHEMA, RAW_SCHEMA

RAW_TABLE = "transactions_raw"
LANDING_TABLE = "landing_files"
REWRITES_TABLE = "landing_rewrites"
HISTORY_TABLE = "copy_history"
STATUS_TABLE = "pipe_status"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Project to a fixed schema by name and type, in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW rows with the fixed RAW schema."""
    return conform(read_table(spark, tables_dir, RAW_TABLE), RAW_SCHEMA)


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-folder snapshot: one row per file (path, modification time, text)."""
    return conform(read_table(spark, tables_dir, LANDING_TABLE), LANDING_SCHEMA)


def read_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A later landing snapshot: files added or rewritten since, in the same form."""
    return conform(read_table(spark, tables_dir, REWRITES_TABLE), LANDING_SCHEMA)


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history: one row per file load."""
    return conform(read_table(spark, tables_dir, HISTORY_TABLE), AUDIT_SCHEMA)


def read_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled loader status documents."""
    return read_table(spark, tables_dir, STATUS_TABLE).select(
        F.col("polled_at").cast("timestamp").alias("polled_at"),
        F.col("pipe_name").cast("string").alias("pipe_name"),
        F.col("status_json").cast("string").alias("status_json"),
    )
