"""Incremental jobs: reruns add nothing, batch splits do not matter, late rows land in place."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from aislehouse.functions.columns import first_date_in
from aislehouse.operators.history import scd2
from aislehouse.plans.histories import LINEAGE
from aislehouse.streaming.history import maintain_history
from aislehouse.streaming.ingest import ingest_parquet_feed, ingest_till_documents, till_tables


def land(df, folder: str, mtime: float) -> None:
    df.coalesce(1).write.parquet(folder)
    for dirpath, _, names in os.walk(folder):
        for n in names:
            os.utime(os.path.join(dirpath, n), (mtime, mtime))


def test_parquet_feed_rerun_adds_nothing(spark, odd_dir, scratch):
    stock = spark.read.parquet(f"{odd_dir}/shelf_stock.parquet")
    parts = stock.randomSplit([1.0, 1.0, 1.0], seed=7)
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    now = time.time() - 600
    land(parts[0], f"{landing}/a", now)
    land(parts[1], f"{landing}/b", now + 1)
    first = ingest_parquet_feed(spark, landing, bronze, ckpt).count()
    again = ingest_parquet_feed(spark, landing, bronze, ckpt).count()
    land(parts[2], f"{landing}/c", now + 2)
    final = ingest_parquet_feed(spark, landing, bronze, ckpt)
    assert first == again == parts[0].count() + parts[1].count()
    assert final.count() == stock.count()
    assert final.where(F.col("row_key").isNull()).count() == 0


def test_till_documents_in_small_batches_equal_one_batch(spark, odd_dir, scratch):
    txns = spark.read.parquet(f"{odd_dir}/till_txns.parquet")
    landing = f"{scratch}/landing"
    now = time.time() - 600
    for i, part in enumerate(txns.randomSplit([1.0] * 4, seed=3)):
        land(part, f"{landing}/p{i}", now + i)
    tables = ingest_till_documents(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files=1)
    again = ingest_till_documents(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files=1)
    expected = till_tables(txns)
    for name in ("till_headers", "till_lines", "till_payments"):
        cols = [c for c in expected[name].columns if c != "_processing_timestamp"]
        got = sorted(map(tuple, tables[name].select(*cols).collect()), key=repr)
        assert got == sorted(map(tuple, expected[name].select(*cols).collect()), key=repr)
        assert again[name].count() == len(got)


def test_incremental_history_places_late_rows(spark, odd_dir, scratch):
    stock = spark.read.parquet(f"{odd_dir}/shelf_stock.parquet").withColumn(
        "__day", first_date_in("_source_file_path").cast("string")
    )
    days = sorted(r[0] for r in stock.select("__day").distinct().collect())
    cuts = [days[len(days) // 3], days[2 * len(days) // 3]]
    waves = [
        stock.where(F.col("__day") < cuts[0]),
        stock.where((F.col("__day") >= cuts[0]) & (F.col("__day") < cuts[1])),
        stock.where(F.col("__day") >= cuts[1]),
    ]
    landing = f"{scratch}/landing"
    now = time.time() - 600
    args = (f"{scratch}/bronze", f"{scratch}/history", f"{scratch}/ckpt", ["store_inventory_id"], "last_update_dttm", LINEAGE)
    seen = None
    for i, wave in enumerate(waves):
        land(wave.drop("__day"), f"{landing}/w{i}", now + i)
        history = maintain_history(spark, landing, *args, buckets=8, max_files=1)
        seen = wave if seen is None else seen.unionByName(wave)
        expected = scd2(seen.drop("__day"), ["store_inventory_id"], "last_update_dttm", LINEAGE)
        assert sorted(map(tuple, history.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    rerun = maintain_history(spark, landing, *args, buckets=8, max_files=1)
    assert rerun.count() == history.count()


def test_history_is_rebuilt_once_a_run_and_after_a_stop(spark, odd_dir, scratch, monkeypatch):
    stock = spark.read.parquet(f"{odd_dir}/shelf_stock.parquet")
    landing, now = f"{scratch}/landing", time.time() - 600
    for i, part in enumerate(stock.randomSplit([1.0, 1.0, 1.0], seed=3)):
        land(part, f"{landing}/w{i}", now + i)
    args = (f"{scratch}/bronze", f"{scratch}/history", f"{scratch}/ckpt", ["store_inventory_id"], "last_update_dttm", LINEAGE)
    rebuilds = []

    def stopping(*given):
        rebuilds.append(given)
        if len(rebuilds) == 1:
            raise InterruptedError
        return scd2(*given)

    monkeypatch.setattr("aislehouse.streaming.history.scd2", stopping)
    with pytest.raises(InterruptedError):
        maintain_history(spark, landing, *args, buckets=4, max_files=1)
    history = maintain_history(spark, landing, *args, buckets=4, max_files=1)
    expected = scd2(stock, ["store_inventory_id"], "last_update_dttm", LINEAGE)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    maintain_history(spark, landing, *args, buckets=4, max_files=1)
    assert len(rebuilds) == 2
