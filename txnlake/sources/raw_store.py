"""RAW stored in order of load time, for tables that grow by many small loads.

Files lie in folders by ingest date. A load writes one file for each minute of load
time. ``compact`` merges them into few large ones, which follow one another in time. So a
reader of recent rows opens only the newest files. The old files stay in place until a commit
names the new ones; readers see every row once, also if a job stops midway.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schema import RAW_COLUMNS, RAW_SCHEMA
from txnlake.sources.runs import StoredRuns

# Each folder ``part`` of a date holds one file.
FOLDERS = ("ingest_date", "part")
STORED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("ingest_date", T.DateType()), T.StructField("part", T.LongType())])


def in_folders(rows: DataFrame, part: Column) -> DataFrame:
    """Rows with their folder, all rows of a folder in one task, in order of load time."""
    placed = rows.withColumns({"ingest_date": F.to_date("ingested_at"), "part": part.cast("bigint")})
    return placed.repartition(*FOLDERS).sortWithinPartitions(*FOLDERS, "ingested_at")


@dataclass(frozen=True)
class RawStore:
    location: str

    @property
    def _runs(self) -> StoredRuns:
        return StoredRuns(self.location, STORED_SCHEMA, FOLDERS)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return self._runs.read(spark, self._runs.newest(spark).runs)

    def read(self, spark: SparkSession, since: Column | None = None) -> DataFrame:
        """RAW rows; with ``since``, those loaded from that time on, from the folders of these dates."""
        rows = self._stored(spark)
        if since is not None:
            rows = rows.filter((F.col("ingest_date") >= F.to_date(since)) & (F.col("ingested_at") >= since))
        return rows.select(*RAW_COLUMNS)

    def add(self, spark: SparkSession, rows: DataFrame, label: str) -> None:
        """Append the rows of one load, unless a load of that label was added before."""
        state = self._runs.newest(spark)
        if label not in state.batches:
            minute = F.floor(F.unix_seconds("ingested_at") / 60)
            self._runs.add(spark, state, in_folders(rows, minute), label)

    def compact(self, spark: SparkSession, rows_per_file: int = 1_000_000) -> None:
        """Merge all files of a date into at most ``1 + rows / rows_per_file`` ones.

        The rows loaded before a load say which file it begins in. A load too large for
        one file is spread over the following ones by the place where each row is stored now.
        """
        runs, state = self._runs, self._runs.newest(spark)
        if not state.runs:
            return
        stored = runs.read(spark, state.runs).select(*RAW_COLUMNS, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
        earlier = Window.partitionBy(F.to_date("_load")).orderBy("_load").rowsBetween(Window.unboundedPreceding, -1)
        loads = stored.groupBy(F.col("ingested_at").alias("_load")).agg(F.count(F.lit(1)).alias("_rows"))
        loads = loads.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        placed = stored.join(loads, F.col("ingested_at") == F.col("_load"))
        part = F.floor((F.col("_before") + F.pmod("_place", "_rows")) / rows_per_file)
        run = runs.write(spark, in_folders(placed, part))
        runs.commit(spark, replace(state, runs=(run,)))

    def files_by_date(self, spark: SparkSession) -> DataFrame:
        """For each ingest date its files, rows and total amount."""
        return self._stored(spark).groupBy("ingest_date").agg(
            F.count_distinct("_metadata.file_path").alias("files"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.sum("amount_usd").cast("decimal(22,2)").alias("amount_usd"),
        )
