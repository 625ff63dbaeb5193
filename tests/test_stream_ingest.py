"""The continuous loader: each file once, across restarts, rewrites and replays."""

import os
from txnlake.sources.file_registry import FileRegistry
from txnlake.sources.store import write_batch

HEADER = "TXN_ID,TXN_TS_UTC,REGION,MERCHANT,CUSTOMER_ID,PAYMENT_METHOD,CURRENCY,AMOUNT_USD,STATUS,IS_REFUND,INGESTED_AT\n"


def record(txn_id, amount="1.00"):
    # Made-up payment record in the producer's field order.
    return f"{txn_id},2025-03-10 00:00:01,US-EAST,m_a,CUST-100001,CARD,USD,{amount},APPROVED,false,2025-03-10 00:00:02\n"


def put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_registry_opens_only_the_slots_asked_for(spark, scratch_dir):
    history, registry = os.path.join(scratch_dir, "history"), FileRegistry(os.path.join(scratch_dir, "known"))
    names = lambda *found: spark.createDataFrame([(name,) for name in found], "file_name string")
    assert registry.names_like(names("f1")).count() == 0
    for label, own in (("one", range(300)), ("mine-1", range(300, 310)), ("two", range(310, 320))):
        write_batch(names(*[f"f{i}" for i in own], None), history, label)
        registry.catch_up(spark, history, leave_out="load_batch=mine-")
        registry.catch_up(spark, history, leave_out="load_batch=mine-")
    found = registry.names_like(names("f7", "f305", "f315"))
    assert len(found.inputFiles()) <= 6
    held = [r.file_name for r in found.collect()]
    assert {"f7", "f315"} <= set(held) and "f305" not in held and len(held) == len(set(held)) < 20
