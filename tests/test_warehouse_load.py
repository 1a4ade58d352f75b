"""Loading by landing day: the same warehouse however its days are split, wherever a run stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aislehouse import jobs
from aislehouse.plans import histories as H
from aislehouse.plans import warehouse_load as WL
from aislehouse.sources.feeds import Feeds


@pytest.fixture(scope="module")
def whole(spark, data_dir, tmp_path_factory):
    """A warehouse loaded in one run, from the smallest tables."""
    load = WL.WarehouseLoad(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("whole")))
    load.run()
    return load, load.summary().collect()


def test_gold_equals_the_separate_jobs(spark, data_dir, whole):
    found = {row.table_name: row for row in whole[1]}
    folder = os.path.join(data_dir, "sf0.001")
    assert len(found) == 16
    for name, job, amount in (
        ("dim_customer", jobs.dim_customer, None),
        ("fact_sales", jobs.build_sales_fact, "total_amount"),
        ("fact_inventory", jobs.build_inventory_fact, "cost_value"),
        ("fact_purchase", jobs.build_purchase_fact, "total_amount"),
    ):
        rows = job(spark, folder)
        total = rows.agg(F.sum(amount)).first()[0] if amount else None
        assert (found[name].row_count, found[name].amount) == (rows.count(), total)


def test_a_stopped_run_is_taken_up(spark, data_dir, whole, scratch, monkeypatch):
    load = WL.WarehouseLoad(spark, os.path.join(data_dir, "sf0.001"), scratch)
    days = sorted(load.landed_days())
    stops = {"web_order_changes": len(days) // 3, "site_history": None, "fact_sales": None}
    store = WL.write_table

    def stopping(rows, name, **where):
        if name in stops:
            del stops[name]
            raise InterruptedError(name)
        return store(rows, name, **where)

    monkeypatch.setattr(WL, "write_table", stopping)
    monkeypatch.setattr(WL, "HISTORY_TABLES", {"site_history": WL.HISTORY_TABLES["site_history"]})
    monkeypatch.setattr(WL, "GOLD_TABLES", {name: WL.GOLD_TABLES[name] for name in ("dim_location", "fact_sales")})
    for most in (len(days) // 3, len(days) // 3, None):
        with pytest.raises(InterruptedError):
            load.run(most)
    load.run()
    assert not stops
    assert load.summary().collect() == [row for row in whole[1] if row.table_name in WL.GOLD_TABLES]
    loaded = load.ledger().where(F.col("stage") == WL.CLEANED)
    assert sorted(row.load_day for row in loaded.collect()) == days


def test_a_run_with_nothing_new_changes_nothing(whole):
    load, summary = whole
    before = sorted(load.ledger().collect())
    load.run()
    assert (sorted(load.ledger().collect()), load.summary().collect()) == (before, summary)


def test_gold_reads_the_stored_histories(spark, data_dir, scratch, monkeypatch):
    read, store = {}, WL.write_table

    def noting(rows, name, **where):
        read[name] = rows.inputFiles()
        return store(rows, name, **where)

    monkeypatch.setattr(WL, "write_table", noting)
    monkeypatch.setattr(WL, "HISTORY_TABLES", {"stock_level_history": WL.HISTORY_TABLES["stock_level_history"]})
    monkeypatch.setattr(WL, "GOLD_TABLES", {"fact_inventory": WL.GOLD_TABLES["fact_inventory"]})
    WL.WarehouseLoad(spark, os.path.join(data_dir, "sf0.001"), scratch).run()
    assert any("/histories/" in file for file in read["fact_inventory"])
    assert not any("/shelf_stock/" in file for file in read["fact_inventory"])


def test_days_in_paths(spark):
    paths = ["a/2024-13-45/2024-02-01_x", "a/HIST_b", "a/2024-02-03.json/2024-02-04", None]
    found = spark.createDataFrame([(p,) for p in paths], "p string").select(WL.landing_day("p")).collect()
    assert [row[0] for row in found] == ["2024-02-01", WL.UNDATED, "2024-02-03", WL.UNDATED]


def test_later_columns_are_kept(spark, data_dir, scratch):
    """The second landing, made up for the test, has a column that the first one lacks."""
    load = WL.WarehouseLoad(spark, os.path.join(data_dir, "sf0.001"), scratch)
    sites = load.landed.sites
    load._clean({"2000-01-01"})
    later = sites.limit(1).withColumns({"_source_file_path": F.lit("landing/erp/sites/2031-01-01_x"), "floor_area": F.lit(7)})
    load.landed.put("sites", later)
    load._clean({"2031-01-01"})
    assert [row.floor_area for row in load.cleaned().sites.select("floor_area").collect()] == [7]


def test_current_rows_come_from_stored_histories_without_a_shuffle(spark, odd_dir):
    feeds, stored = Feeds(spark, odd_dir), Feeds(spark, odd_dir)
    stored.histories = {build.__name__: build(feeds).localCheckpoint() for build in (H.web_order_status_history, H.shipment_status_history, H.site_history)}
    for current in (H.current_orders, H.current_shipments, H.current_sites):
        found, expected = current(stored), current(feeds)
        assert found.schema.names == expected.schema.names
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
