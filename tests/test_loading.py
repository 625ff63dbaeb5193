"""Landing loads checked against a plain-Python reading of the same rules."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest
from txnlake.sources.landing import landing_records, load_audit, read_folder_lines, records_from_lines, typed_rows

LOAD_AT = dt.datetime(2025, 3, 10, 2, 5)


def split_fields(line):
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def unquote(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def ts(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?", text):
        return None
    text = text.replace("T", " ")
    base, _, frac = text.partition(".")
    try:
        value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else value


def amount(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e10") else None


def brute_force(files):
    rows, audit = [], {}
    for path, modified, content in files:
        good = bad = 0
        for line in content.split("\n")[1:]:
            if line.endswith("\r"):
                line = line[:-1]
            if line == "":
                continue
            fields = split_fields(line)
            if len(fields) != 11:
                bad += 1
                continue
            good += 1
            v = [None if unquote(f) in ("", "NULL", "null") else unquote(f) for f in fields]
            refund = v[9] is not None and v[9].lower() in ("1", "true", "t", "y", "yes", "refunded")
            rows.append((v[0], ts(v[1]), v[4], v[2], v[3], v[5], v[6], amount(v[7]), v[8], refund, LOAD_AT))
        if good + bad:
            audit[path] = (good, bad)
    return rows, audit


def _key(row):
    return tuple("" if x is None else str(x) for x in row)


def test_dirty_file_rules(spark):
    # Made-up landing file exercising quoting, NULL tokens and lenient parsing.
    content = (
        "TXN_ID,TXN_TS_UTC,REGION,MERCHANT,CUSTOMER_ID,PAYMENT_METHOD,CURRENCY,AMOUNT_USD,STATUS,IS_REFUND,INGESTED_AT\n"
        "c1,2024-01-02 11:00:00,US-EAST,m_a,CUST-100001,CARD,USD,12.345,APPROVED,false,1999-01-01 00:00:00\n"
        'c2,not-a-time,US-WEST,"m, ""b""",CUST-100002,UPI,USD,abc,REFUNDED,Refunded,1999-01-01 00:00:00\r\n'
        'NULL,2024-01-02T11:00:02,null,"",,CARD,USD,10000000000,APPROVED,,1999-01-01 00:00:00\n'
        "c4,2024-02-30 00:00:00,Null,m_a,CUST-100004,WALLET,USD,-3,REFUNDED,Y,1999-01-01 00:00:00\n"
        "\n"
        "c5,2024-01-02 11:00:04,US-EAST,m_c,CUST-100005,CARD,USD,1.00,REFUNDED, true,1999-01-01 00:00:00\n"
        "c6,2024-01-02 11:00:05,US-EAST\n"
    )
    snapshot = spark.createDataFrame(
        [("dirty.csv", dt.datetime(2024, 1, 2, 11, 1), content), ("header_only.csv", dt.datetime(2024, 1, 2), "H\n"), ("empty.csv", dt.datetime(2024, 1, 2), "")],
        "file_path string, modified_at timestamp, content string",
    )
    records = landing_records(snapshot)
    rows = {r.txn_id: r for r in typed_rows(records, "2024-01-02 12:00:00").collect()}
    assert set(rows) == {"c1", "c2", None, "c4", "c5"}
    assert rows["c1"].amount_usd == Decimal("12.35") and rows["c1"].is_refund is False
    assert rows["c2"].merchant == 'm, "b"' and rows["c2"].txn_ts_utc is None and rows["c2"].is_refund is True
    assert rows[None].region is None and rows[None].merchant is None and rows[None].amount_usd is None
    assert rows[None].txn_ts_utc == dt.datetime(2024, 1, 2, 11, 0, 2)
    assert rows["c4"].region == "Null" and rows["c4"].txn_ts_utc is None and rows["c4"].amount_usd == Decimal("-3.00")
    assert rows["c5"].is_refund is False
    assert all(r.ingested_at == dt.datetime(2024, 1, 2, 12, 0) for r in rows.values())
    audit = {r.file_name: (r.status, r.row_count, r.error_count) for r in load_audit(records, "2024-01-02 12:00:00").collect()}
    assert audit == {"dirty.csv": ("PARTIALLY_LOADED", 5, 1)}


def test_large_file_read_in_blocks_numbers_lines_like_whole_read(spark, scratch_dir):
    # Made-up landing files: one large enough to be split into many blocks.
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(landing, "date=2025-03-10", "hour=00"))
    big = ["TXN_ID,REST"]
    for i in range(6000):
        big.append(f"b{i},2025-03-10 00:00:01,US-EAST,m,C,CARD,USD,{i}.5,APPROVED,false,x" if i % 97 else f"bad{i},x")
    texts = {
        "big.csv": "\n".join(big) + "\n",
        "date=2025-03-10/hour=00/small.csv": "H\r\ns1,2025-03-10T00:00:02,US-WEST,\"m, x\",C,UPI,USD,2,DECLINED,0,x\r\n\r\nshort\n",
        "header_only.csv": "H\n",
    }
    for rel, text in texts.items():
        with open(os.path.join(landing, rel), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        lines = read_folder_lines(spark, landing)
        got = {(r.file_path, r.line_number): r.record for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {}
    for rel, text in texts.items():
        for i, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"), start=1):
            want[(rel, i)] = line[:-1] if line.endswith("\r") else line
    assert got == want
    snapshot = spark.createDataFrame(
        [(rel, dt.datetime(2025, 3, 10), text) for rel, text in texts.items()],
        "file_path string, modified_at timestamp, content string",
    )
    by_block = typed_rows(records_from_lines(read_folder_lines(spark, landing)), LOAD_AT)
    whole = typed_rows(landing_records(snapshot), LOAD_AT)
    assert by_block.exceptAll(whole).count() == 0 and whole.exceptAll(by_block).count() == 0
    assert by_block.count() == 6000 - 62 + 1


def test_loader_layout_binds_ten_fields_by_position(spark):
    from txnlake.schema import LOADER_LAYOUT

    # Made-up file in the 10-field order (customer, region, merchant in positions 3 to 5).
    content = "H\nL1,2024-01-02 11:00:00,CUST-1,US-WEST,m_b,UPI,USD,3.50,REFUNDED,yes\nL2,2024-01-02 11:00:00,CUST-2,US-EAST,m_a,CARD,USD,1.00,APPROVED,false,extra\n"
    snapshot = spark.createDataFrame(
        [("l.csv", dt.datetime(2024, 1, 2), content)], "file_path string, modified_at timestamp, content string"
    )
    records = landing_records(snapshot)
    rows = typed_rows(records, "2024-01-02 12:00:00", LOADER_LAYOUT).collect()
    assert [(r.txn_id, r.customer_id, r.region, r.merchant, r.is_refund) for r in rows] == [("L1", "CUST-1", "US-WEST", "m_b", True)]
    audit = load_audit(records, "2024-01-02 12:00:00", LOADER_LAYOUT).first()
    assert (audit.row_count, audit.error_count, audit.status) == (1, 1, "PARTIALLY_LOADED")


def landing_snapshot(spark):
    """A made-up landing file with one good and one malformed record."""
    text = "H\nx1,2024-01-02 11:00:00,US-EAST,m,C,CARD,USD,1.00,APPROVED,false,t\ntoo,few\n"
    return spark.createDataFrame([("a.csv", dt.datetime(2024, 1, 2), text)], "file_path string, modified_at timestamp, content string")
