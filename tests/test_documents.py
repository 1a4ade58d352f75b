"""Supply documents: flattening, rescue of misfit values, quarantine and new fields."""

from __future__ import annotations

import datetime as dt
import json

from aislehouse.sources import documents as DOC

SCHEMA = "doc_path string, feed string, landed_at timestamp, body string"
T = dt.datetime(2024, 6, 1)


def po(po_id, lines, receipts=(), **extra):
    # Purchase-order documents made up for the test.
    return json.dumps(
        {
            "po_id": po_id, "vendor_id": 7, "ship_to_location_id": 901, "order_date": "2024-05-01",
            "expected_date": "2024-05-08", "currency": "USD", "status": "pending",
            "last_update_dttm": "2024-05-01T10:00:00", "lines": lines, "receipts": list(receipts), **extra,
        }
    )


def line(i, price=1.5):
    return {"po_line_id": i, "po_id": 1, "product_id": 100 + i, "ordered_qty": 3, "uom_id": 1,
            "unit_price": price, "tax_rate": 10.0, "due_date": "2024-05-08", "status": "open"}


def test_flatten_rescue_quarantine_and_new_fields(spark):
    docs = [
        ("landing/erp/po/2024-05-01_po_1.json", "purchase_order", T, po(1, [line(1), line(2, "3,45")])),
        ("landing/erp/po/2024-05-01_po_1_resend.json", "purchase_order", T, po(1, [line(1), line(2, "3,45")])),
        ("landing/erp/po/2024-06-02_po_2.json", "purchase_order", T,
         po(2, [], receipts=[{"grn_id": 5, "po_id": 2, "received_by_user_id": 1, "receipt_date": "2024-06-02",
                              "status": "completed", "lines": [{"grn_line_id": 9, "grn_id": 5, "po_line_id": 1,
                                                                "product_id": 101, "received_qty": 2,
                                                                "rejected_qty": 1, "lot_number": "L1"}]}],
            incoterm="EXW")),
        ("landing/erp/po/2024-06-03_po_3.json", "purchase_order", T, '{"po_id": 3, "lines": ['),
        ("landing/erp/po/2024-06-04_po_4.json", "purchase_order", T, po(4, None)),
    ]
    df = spark.createDataFrame(docs, SCHEMA)
    tables = DOC.supply_tables(df)
    lines = tables["purchase_order_lines"].collect()
    assert len(lines) == 4  # the re-sent document repeats its lines; NULL lines give none
    bad = [r for r in lines if r["po_line_id"] == 2]
    assert all(r["unit_price"] is None and json.loads(r["_rescued_data"]) == {"unit_price": "3,45"} for r in bad)
    assert all(r["_rescued_data"] is None for r in lines if r["po_line_id"] == 1)
    headers = {r["po_id"]: r for r in tables["purchase_order_headers"].collect()}
    assert 3 not in headers and headers[2]["incoterm"] == "EXW" and headers[1]["incoterm"] is None
    receipt_lines = tables["receipt_lines"].collect()
    assert [(r["po_id"], r["grn_id"], r["lot_number"]) for r in receipt_lines] == [(2, 5, "L1")]
    assert [r["doc_path"] for r in DOC.quarantine(df).collect()] == ["landing/erp/po/2024-06-03_po_3.json"]
