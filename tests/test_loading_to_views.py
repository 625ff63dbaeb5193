"""Loads reach the published views; every file is loaded once, whatever its date."""

import os
import time

import pytest
from pyspark.sql import functions as F
from txnlake.operators.status import parse_status
from txnlake.plans import catalog
from txnlake.schema import PRODUCER_LAYOUT

AS_OF = "2025-03-10 00:00:00"


def put(folder, name, ids, age_days=0.0, amount="10.00"):
    """A made-up landing file with one approved payment for each id."""
    os.makedirs(folder, exist_ok=True)
    lines = [f"{i},2025-03-09 23:50:00,US-EAST,Shop,CUST-1,CARD,USD,{amount},APPROVED,false,x" for i in ids]
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write("\n".join([",".join(PRODUCER_LAYOUT), *lines, ""]))
    then = time.time() - age_days * 86400
    os.utime(path, (then, then))


def test_status_documents_are_read_strictly(spark):
    # Made-up documents: trailing text, two objects, and counts that are no whole numbers.
    texts = ['{"pendingFileCount": 3}', '{"pendingFileCount": 3} xyz', '{"a":1},{"a":2}', '{"pendingFileCount": true}', '{"pendingFileCount": 3.7}', "", None]
    polls = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, status_json string")
    parsed = parse_status(polls.select(F.timestamp_seconds("i").alias("polled_at"), F.lit("p").alias("pipe_name"), "status_json"))
    rows = [(r.is_valid, r.pending_files) for r in parsed.orderBy("polled_at").collect()]
    assert rows == [(True, 3), (False, None), (False, None), (True, None), (True, None), (False, None), (False, None)]
