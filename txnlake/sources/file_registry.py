"""Which landing files earlier loads brought in, found without reading the whole load history.

File names are copied from the load history once and kept in folders by a hash of the
name. A lookup opens only the folders that its own names fall into, so a few new
files cost the same however many were ever loaded.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.sources.store import names_in, read_record, write_record

SLOTS = 256


def slot_of(file_name: Column) -> Column:
    return F.pmod(F.xxhash64(file_name), F.lit(SLOTS)).cast("int")


@dataclass(frozen=True)
class FileRegistry:
    """File names under ``root``, taken from the partitions of one load history."""

    root: str

    def catch_up(self, spark: SparkSession, history: str, leave_out: str) -> None:
        """Take in the partitions of ``history`` not seen yet, but for those whose names begin with ``leave_out``.

        A run that stops midway is repeated; names that are then stored twice do no harm.
        """
        records = [os.path.join(self.root, "seen", name) for name in names_in(spark, os.path.join(self.root, "seen"))]
        seen = {partition for record in records for partition in read_record(spark, record)["partitions"]}
        new = [name for name in names_in(spark, history) if name not in seen and not name.startswith(leave_out)]
        if not new:
            return
        files = spark.read.schema("file_name string").parquet(*[os.path.join(history, name) for name in new])
        slotted = files.filter("file_name is not null").distinct().withColumn("slot", slot_of(F.col("file_name")))
        slotted.repartition("slot").write.mode("append").partitionBy("slot").parquet(os.path.join(self.root, "names"))
        write_record(spark, os.path.join(self.root, "seen", uuid.uuid4().hex), {"partitions": new})

    def names_like(self, files: DataFrame) -> DataFrame:
        """Known names (``file_name``) in the slots that the names in ``files`` fall into."""
        spark, folder = files.sparkSession, os.path.join(self.root, "names")
        held = names_in(spark, folder)
        # At most one number for each slot comes back.
        slots = files.select(slot_of(F.col("file_name")).alias("slot")).distinct().collect() if held else []
        paths = [os.path.join(folder, name) for name in {f"slot={row.slot}" for row in slots} & set(held)]
        return spark.read.schema("file_name string").parquet(*paths) if paths else spark.createDataFrame([], "file_name string")
