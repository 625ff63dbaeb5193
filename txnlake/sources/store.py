"""Writable tables kept as Parquet folders partitioned by load batch.

Each load has its own ``load_batch=<label>`` partition in every table that it
writes. Readers select the fixed schema, so the partition column never leaks into results.

A load that writes several tables first puts its files where no reader looks. Then one
record in the journal lists all of them, which decides the load. Only after that are the folders
moved into the tables. A load that stops before the record shows nowhere; one that stops after it
is finished by whoever opens the tables next. This relies on a file system that moves
a folder in one step.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.sources.tables import conform

BATCH_COLUMN = "load_batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible URI)."""
    files, hadoop_path = files_at(spark, path)
    return files.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    files, hadoop_path = files_at(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def files_at(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files and folders in ``folder``; none if it doesn't exist."""
    files, path = files_at(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_record(spark: SparkSession, path: str) -> dict:
    files, hadoop_path = files_at(spark, path)
    stream = files.open(hadoop_path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> bool:
    """Write a small file that appears whole or not at all. False if ``path`` is taken."""
    folder, name = os.path.split(path)
    files, final = files_at(spark, path)
    _, hidden = files_at(spark, os.path.join(folder, f"_{name}-{uuid.uuid4().hex}"))
    stream = files.create(hidden, False)
    stream.write(json.dumps(record).encode())
    stream.close()
    return not files.exists(final) and files.rename(hidden, final)


def stage_batch(df: DataFrame, location: str) -> str:
    """Write ``df`` beside the partitions of the table at ``location``, where readers don't look."""
    folder = os.path.join(location, "_unfinished", uuid.uuid4().hex)
    df.write.parquet(folder)
    return folder


def commit_batches(spark: SparkSession, journal: str, label: str, staged: dict[str, str]) -> None:
    """Make staged folders the partitions ``label`` of their tables (``staged``: location to folder), all or none."""
    if not write_record(spark, os.path.join(journal, "decided", label), staged):
        raise RuntimeError(f"load {label} was committed by another writer")
    finish_commits(spark, journal)


def is_committed(spark: SparkSession, journal: str, label: str) -> bool:
    return any(path_exists(spark, os.path.join(journal, state, label)) for state in ("decided", "finished"))


def finish_commits(spark: SparkSession, journal: str) -> None:
    """Move what decided loads have staged into their tables."""
    for label in names_in(spark, os.path.join(journal, "decided")):
        record = os.path.join(journal, "decided", label)
        moves = [(os.path.join(location, f"{BATCH_COLUMN}={label}"), folder) for location, folder in read_record(spark, record).items()]
        for target, source in [*moves, (os.path.join(journal, "finished", label), record)]:
            files, source_path = files_at(spark, source)
            _, target_path = files_at(spark, target)
            files.mkdirs(target_path.getParent())
            if files.exists(source_path) and (files.exists(target_path) or not files.rename(source_path, target_path)):
                raise RuntimeError(f"{target} is taken")


def write_batch(df: DataFrame, location: str, label: str) -> None:
    """Replace the ``label`` partition of the table at ``location`` with ``df``."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(location)
    )


def read_batches(spark: SparkSession, location: str, schema, label: str | None = None) -> DataFrame:
    """The table at ``location`` (or one batch of it) with the fixed schema."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType())])
    df = spark.read.schema(stored).parquet(location)
    if label is not None:
        df = df.filter(F.col(BATCH_COLUMN) == F.lit(label))
    return conform(df, schema)
