"""Calendar dimension attributes on hand-checked days."""

from __future__ import annotations

import datetime as dt

from aislehouse.plans.dimensions import dim_date, dim_sales_channel


def test_calendar_days(spark):
    days = {r["full_date"]: r for r in dim_date(spark, "2024-06-29", "2024-07-02", as_of="2024-07-15").collect()}
    sunday, monday = days[dt.date(2024, 6, 30)], days[dt.date(2024, 7, 1)]
    assert (sunday["date_key"], sunday["day_of_week"], sunday["day_name"], sunday["is_weekend"]) == (20240630, 1, "Sunday", True)
    assert (sunday["fiscal_year"], sunday["fiscal_quarter"], sunday["fiscal_month"]) == (2024, 4, 12)
    assert sunday["week_start_date"] == dt.date(2024, 6, 24) and sunday["week_end_date"] == dt.date(2024, 6, 30)
    assert (monday["day_of_week"], monday["is_business_day"], monday["quarter_name"]) == (2, True, "Q3")
    assert (monday["fiscal_year"], monday["fiscal_quarter"], monday["fiscal_month"]) == (2025, 1, 1)
    assert monday["is_current_month"] and not sunday["is_current_month"] and sunday["is_last_month"]
    assert monday["days_from_today"] == -14 and monday["is_holiday"] is False
    assert len(days) == 4


def test_full_calendar_span(spark):
    cal = dim_date(spark)
    assert cal.count() == 4018
    assert cal.agg({"full_date": "min"}).first()[0] == dt.date(2020, 1, 1)


def test_sales_channels(spark):
    rows = {r["channel_key"]: r for r in dim_sales_channel(spark).collect()}
    assert rows[1]["channel_name"] == "POS" and rows[2]["channel_type"] == "Digital" and not rows[3]["is_active"]
