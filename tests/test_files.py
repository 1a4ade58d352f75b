"""CSV and whole-file JSON ingestion, transactional appends and consuming extracts in order."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from decimal import Decimal

from aislehouse.operators.extracts import next_snapshot
from aislehouse.sources.documents import supply_tables
from aislehouse.streaming.files import infer_types, ingest_csv_feed, ingest_json_documents
from aislehouse.streaming.ingest import append_transactional_fact


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_types_rescue_and_new_columns(spark, scratch):
    # Feed files made up for the test.
    write(f"{scratch}/landing/2024-01-01/a.csv", "id,qty,price\n1,5,2.50\n2,7,3.00\n")
    target, ckpt = f"{scratch}/bronze", f"{scratch}/ckpt"
    first = ingest_csv_feed(spark, f"{scratch}/landing", target, ckpt)
    assert first.count() == 2 and dict(first.dtypes)["qty"] == "int"
    write(f"{scratch}/landing/2024-01-02/b.csv", "id,qty,price,note\n3,lots,4.00,new\n")
    rows = {r["id"]: r for r in ingest_csv_feed(spark, f"{scratch}/landing", target, ckpt).collect()}
    assert rows[3]["qty"] is None and json.loads(rows[3]["_rescued_data"]) == {"qty": "lots"}
    assert rows[3]["note"] == "new" and rows[1]["note"] is None and rows[1]["_rescued_data"] is None
    assert len(rows) == 3


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    # Feed files made up for the test: columns in another order, missing ones, new ones, and odd files.
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    write(f"{landing}/day=1/a.csv", "id,qty,name\n1,5,one\n")
    write(f"{landing}/day=1/b [copy].csv", 'name,id\n"two, too",2\n')
    write(f"{landing}/day=1/empty.csv", "")
    write(f"{landing}/day=1/header.csv", "qty,id\n")
    assert ingest_csv_feed(spark, landing, target, ckpt).count() == 2
    write(f"{landing}/day=2/c.csv", "Name,price,ID\nthree,1.5,3\n")
    write(f"{landing}/day=2/d.csv", "price,qty,id\n2,many,4\n")
    rows = ingest_csv_feed(spark, landing, target, ckpt)
    assert {(r.id, r.name, r.qty, r.price, r._rescued_data) for r in rows.collect()} == {
        (1, "one", 5, None, None),
        (2, "two, too", None, None, None),
        (3, "three", None, 1.5, None),
        (4, None, None, 2.0, '{"qty":"many"}'),
    }
    assert sorted(r._source_file_path.rsplit("/", 1)[1][0] for r in rows.collect()) == ["a", "b", "c", "d"]
    assert ingest_csv_feed(spark, landing, target, ckpt).count() == 4


def test_types_that_fit_every_value(spark):
    rows = [("1", "3000000000", "1", "true", "2024-01-01", "2024-01-01 10:00:00", "12d", "y", None), (None, "1", "-2.5e3", "FALSE", None, "2024-01-02", "1", "n", None)]
    text = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(9)))
    kinds = [f.dataType.simpleString() for f in infer_types(text, text.columns)]
    assert kinds == ["int", "bigint", "double", "boolean", "date", "timestamp", "string", "string", "string"]


def test_json_files_one_row_each(spark, scratch):
    # Documents made up for the test.
    doc = {"po_id": 1, "vendor_id": 2, "status": "pending", "last_update_dttm": "2024-01-01T00:00:00",
           "lines": [{"po_line_id": 5, "po_id": 1, "product_id": 9, "ordered_qty": 2, "unit_price": 1.25}]}
    write(f"{scratch}/landing/po/2024-01-01_po_1.json", json.dumps(doc, indent=2))
    write(f"{scratch}/landing/po/2024-01-02_po_2.json", '{"po_id": 2, "lines": [')
    docs = ingest_json_documents(spark, f"{scratch}/landing", f"{scratch}/docs", f"{scratch}/ckpt",
                                 feed=__import__("pyspark.sql.functions", fromlist=["lit"]).lit("purchase_order"))
    assert docs.count() == 2
    lines = supply_tables(docs)["purchase_order_lines"].collect()
    assert [(r["po_line_id"], r["unit_price"]) for r in lines] == [(5, Decimal("1.25"))]


def test_many_json_files_are_one_batch(spark, scratch):
    for i in range(120):
        write(f"{scratch}/landing/{i}.json", "{}")
    docs = ingest_json_documents(spark, f"{scratch}/landing", f"{scratch}/docs", f"{scratch}/ckpt")
    assert docs.count() == 120
    assert [name for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit()] == ["0"]


def test_files_with_old_times_are_loaded(spark, scratch):
    for name, age in (("new", 0), ("old", 40)):
        write(f"{scratch}/landing/{name}.json", "{}")
        os.utime(f"{scratch}/landing/{name}.json", times=(time.time() - age * 86400,) * 2)
        docs = ingest_json_documents(spark, f"{scratch}/landing", f"{scratch}/docs", f"{scratch}/ckpt")
    assert sorted(row.file_name for row in docs.collect()) == ["new.json", "old.json"]


def test_transactional_fact_keeps_repeats(spark, scratch):
    rows = [(1, "2024-01-01 10:00:00"), (1, "2024-01-01 10:00:00")]
    spark.createDataFrame(rows, "event_id bigint, at string").write.parquet(f"{scratch}/landing/a")
    out = append_transactional_fact(spark, f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/ckpt", {"at": "timestamp"})
    again = append_transactional_fact(spark, f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/ckpt", {"at": "timestamp"})
    assert out.count() == 2 and again.count() == 2 and dict(out.dtypes)["at"] == "timestamp"


def test_next_snapshot_in_order(spark):
    df = spark.createDataFrame(
        [(1, "p/HIST_all.csv"), (1, "p/2024-02-01_x.csv"), (2, "p/2024-03-01/x.csv"), (3, "p/undated.csv")],
        "product_id bigint, _source_file_path string",
    )
    versions = []
    after = None
    while True:
        rows = next_snapshot(df, after).collect()
        if not rows:
            break
        after = rows[0]["_snapshot_date"]
        versions.append(after)
    assert versions == [dt.date(2000, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
