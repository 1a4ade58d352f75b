"""Landing manifest, next date to load and the load ledger."""

from __future__ import annotations

import datetime as dt

from aislehouse.sources import arrivals as A

DOCS = "doc_path string, feed string, landed_at timestamp, body string"
TILL = "_source_file_path string"
T = dt.datetime(2024, 1, 1)


def frames(spark):
    # Landed paths made up for the test, one per naming pattern plus odd ones.
    docs = spark.createDataFrame(
        [
            ("landing/erp/po/2024-01-02_po_1.json", "purchase_order", T, '{"a": 1}'),
            ("landing/erp/po/2024-01-02_po_1.json", "purchase_order", T, '{"a": 1}'),
            ("landing/erp/xfer/2024-01-03/xfer_1.json", "transfer", T, "{broken"),
            ("landing/erp/xfer/2024-01-03/xfer_2.json", "transfer", T, '{"b": 2}'),
            ("landing/erp/po/2024-01-04.json", "purchase_order", T, "nope"),
            ("landing/erp/po/2024-02-30_po_2.json", "purchase_order", T, "{}"),
            ("landing/erp/po/_staging/2024-01-05_po_3.json", "purchase_order", T, "{}"),
            ("landing/erp/po/.tmp/2024-01-05_po_4.json", "purchase_order", T, "{}"),
            ("landing/erp/po/notes.json", "purchase_order", T, "{}"),
        ],
        DOCS,
    )
    till = spark.createDataFrame([("landing/pos/pos_txn/2024-01-02/store_1.json",)] * 2, TILL)
    return docs, till


def test_manifest_patterns(spark):
    docs, till = frames(spark)
    got = sorted(tuple(r) for r in A.arrival_manifest(docs, till).collect())
    assert got == [
        ("landing/erp/po/2024-01-02_po_1.json", "po", dt.date(2024, 1, 2), 8),  # a repeated row is one file
        ("landing/erp/po/2024-01-04.json", "po", dt.date(2024, 1, 4), 4),
        ("landing/erp/xfer/2024-01-03/xfer_1.json", "xfer", dt.date(2024, 1, 3), 7),
        ("landing/erp/xfer/2024-01-03/xfer_2.json", "xfer", dt.date(2024, 1, 3), 8),
        ("landing/pos/pos_txn/2024-01-02/store_1.json", "pos_txn", dt.date(2024, 1, 2), None),
    ]


def test_pending_and_ledger(spark):
    docs, till = frames(spark)
    manifest = A.arrival_manifest(docs, till)
    first = {r["business_date"] for r in A.pending_arrivals(manifest).collect()}
    assert first == {dt.date(2024, 1, 2)}
    ledger = spark.createDataFrame([(dt.date(2024, 1, 2),)], "business_date date")
    nxt = {r["path"] for r in A.pending_arrivals(manifest, ledger).collect()}
    assert nxt == {"landing/erp/xfer/2024-01-03/xfer_1.json", "landing/erp/xfer/2024-01-03/xfer_2.json"}
    done = spark.createDataFrame([(dt.date(2024, 1, 9),)], "business_date date")
    assert A.pending_arrivals(manifest, done).count() == 0
    rows = {r["business_date"]: r for r in A.load_ledger(A.arrival_manifest(docs, till, keep_errors=True)).collect()}
    assert (rows[dt.date(2024, 1, 2)]["files"], rows[dt.date(2024, 1, 2)]["status"]) == (2, "success")
    assert (rows[dt.date(2024, 1, 3)]["errors"], rows[dt.date(2024, 1, 3)]["status"]) == (1, "partial")
    assert rows[dt.date(2024, 1, 4)]["status"] == "failed"
