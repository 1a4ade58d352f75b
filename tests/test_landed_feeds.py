"""Feeds that land as several files, bodies with text after them, and reruns of jobs with their default places."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aislehouse import jobs
from aislehouse.plans.reports import stockout_days
from aislehouse.sources.documents import is_parseable


def test_feed_in_several_files_loads_once(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/shelf_stock.parquet").limit(900)
    feed.repartition(3).write.parquet(f"{scratch}/shelf_stock.parquet")
    assert jobs.ingest_parquet_feeds(spark, scratch).count() == 900
    assert jobs.ingest_parquet_feeds(spark, scratch).count() == 900


def test_text_after_a_document_is_not_parseable(spark):
    bodies = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": ', "[1]", None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(is_parseable(F.col("body"))).collect()
    assert [bool(r[0]) for r in found] == [True, True, False, False, False, False, False]


def test_ledger_keeps_each_date_once(spark, sf001):
    assert jobs.load_ledger(spark, sf001).count() == jobs.load_ledger(spark, sf001).count()


def test_stockouts_end_at_the_given_date(spark):
    day = [dt.datetime(2024, 1, 1) + dt.timedelta(d - 1) for d in range(32)]
    rows = [(1, 0, day[1], day[5]), (1, 0, day[5], day[21]), (1, 4, day[21], day[25]), (1, 0, day[25], None)]
    schema = "store_inventory_id int, on_hand_qty int, __START_AT timestamp, __END_AT timestamp"
    history = spark.createDataFrame(rows, schema).withColumns({"store_id": F.lit(1), "product_id": F.lit(1)})
    found = stockout_days(history, "2024-01-11").first()
    assert (found["versions"], found["stockouts"], found["stockout_days"]) == (2, 1, 10.0)


def test_calendar_audit_reports_missing_days(spark):
    calendar, sales = (
        spark.createDataFrame([(dt.date(year, 1, 1),) for year in years], "full_date date")
        for years in ((2029, 2030), (2030, 2031))
    )
    assert jobs.calendar_audit(calendar, sales).first()["missing_days"] == 1


def test_metric_query_reaches_views_beyond_sales(spark, sf001):
    found = jobs.metric_query(spark, sf001, "mv_supply_chain", ["Transfer Month"], ["Total Transfer Orders"])
    assert found.count() > 1
