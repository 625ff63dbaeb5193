"""Loader status documents: tolerant parsing, newest readable choice, local wall-clock times."""

import datetime as dt

from txnlake.operators import status

UTC = dt.timezone.utc


def polls(spark, rows):
    return spark.createDataFrame(rows, "polled_at timestamp, pipe_name string, status_json string")


def test_parsing_and_newest_readable(spark):
    # Made-up status documents, including a truncated one and a failed (NULL) poll.
    rows = [
        (dt.datetime(2024, 1, 2, 11, 0, tzinfo=UTC), "p1", '{"executionState":"RUNNING","lastIngestedTimestamp":null,"pendingFileCount":0}'),
        (dt.datetime(2024, 1, 2, 11, 5, tzinfo=UTC), "p1", '{"lastIngestedFilePath":"dirty.csv","executionState":"RUNNING","lastIngestedTimestamp":"2024-01-02T11:59:00.000Z","lastReceivedMessageTimestamp":"2024-01-02T11:58:58.000Z","extra":1}'),
        (dt.datetime(2024, 1, 2, 11, 10, tzinfo=UTC), "p1", '{"executionState":"PAUSED","lastIngested'),
        (dt.datetime(2024, 1, 2, 11, 15, tzinfo=UTC), "p1", None),
        (dt.datetime(2024, 1, 2, 11, 20, tzinfo=UTC), "p2", "[1, 2]"),
    ]
    parsed = {(r.pipe_name, r.polled_at.minute): r for r in status.parse_status(polls(spark, rows)).collect()}
    assert parsed[("p1", 0)].is_valid and parsed[("p1", 0)].last_ingested_utc is None and parsed[("p1", 0)].pending_files == 0
    assert not parsed[("p1", 10)].is_valid and parsed[("p1", 10)].exec_state is None
    assert not parsed[("p1", 15)].is_valid and not parsed[("p2", 20)].is_valid
    newest = status.ingest_status(polls(spark, rows), "2024-01-02 12:00:00").collect()
    assert len(newest) == 1
    row = newest[0]
    assert (row.pipe_name, row.exec_state, row.last_file) == ("p1", "RUNNING", "dirty.csv")
    assert row.last_ingested_utc == dt.datetime(2024, 1, 2, 11, 59)
    assert row.last_msg_utc == dt.datetime(2024, 1, 2, 11, 58, 58)


def test_local_times_across_daylight_saving(spark):
    instants = [
        (dt.datetime(2024, 1, 2, 11, 59), dt.datetime(2024, 1, 2, 17, 29), dt.datetime(2024, 1, 2, 5, 59)),
        (dt.datetime(2025, 3, 9, 7, 59, 59), dt.datetime(2025, 3, 9, 13, 29, 59), dt.datetime(2025, 3, 9, 1, 59, 59)),
        (dt.datetime(2025, 3, 9, 8, 0), dt.datetime(2025, 3, 9, 13, 30), dt.datetime(2025, 3, 9, 3, 0)),
    ]
    df = spark.createDataFrame(
        [(f"p{i}", "f.csv", u.replace(tzinfo=UTC)) for i, (u, _, _) in enumerate(instants)],
        "pipe_name string, last_file string, last_ingested_utc timestamp",
    )
    got = {r.pipe_name: (r.last_ingested_utc, r.last_ingested_ist, r.last_ingested_ct) for r in status.last_ingest_local_times(df).collect()}
    assert got == {f"p{i}": row for i, row in enumerate(instants)}
