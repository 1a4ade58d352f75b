"""The stored product history equals a full rebuild, however extracts arrive. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aislehouse.operators.extract_merge import ExtractHistory
from aislehouse.plans import histories as H
from aislehouse.sources.feeds import Feeds

SCHEMA = "product_id bigint, name string, cost bigint, updated_at timestamp, _source_file_path string"
OPTIONS = (["product_id"], ["updated_at", "_source_file_path"], ["updated_at", "name"])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def random_extracts():
    chance = random.Random(3)
    rows = []
    for month in range(1, 7):
        for product in range(12):
            if chance.random() < 0.7:
                name = chance.choice(["a", "b", None])
                row = (product, name, chance.choice([1, None]), dt.datetime(2024, month, 1), f"prd/2024-0{month}-01_full.csv")
                rows += [row] * chance.choice([1, 1, 2])
    rows.append((None, "no key", 1, dt.datetime(2024, 1, 1), "prd/2024-09-01_full.csv"))
    return rows + [(50, "undated", 1, dt.datetime(2024, 1, 1), "prd/full.csv")]


def until(rows, month):
    return [row for row in rows if row[4] <= f"prd/2024-0{month}-31" or row[4] == "prd/full.csv"]


def test_history_equals_a_rebuild_after_every_extract_and_with_a_late_one(spark, scratch):
    from aislehouse.operators.extracts import history_from_extracts

    rows = random_extracts()
    late = [row for row in rows if "2024-03" in row[4]]
    history = ExtractHistory(spark, f"{scratch}/history", *OPTIONS)
    with pytest.raises(ValueError):
        history.history()
    assert history.take_in(spark.createDataFrame([], SCHEMA)) == 0 and history.report().count() == 0
    for landed, taken in [(until(rows, 1), 1), (until(rows, 2), 1), ([r for r in rows if r not in late], 3), (rows, 4), (rows, 0)]:
        extracts = spark.createDataFrame(landed, SCHEMA)
        assert history.take_in(extracts) == taken
        rebuilt = history_from_extracts(extracts, *OPTIONS)
        assert rows_of(history.history().select(*rebuilt.columns)) == rows_of(rebuilt)

    products = {m: {} for m in range(1, 7)}
    for product, name, cost, updated, path in rows[:-2]:
        products[updated.month][product] = (name, cost)
    expected, seen = [], set()
    for month, now in products.items():
        before = products.get(month - 1, {})
        both = now.keys() & before.keys()
        changed = sum(now[p] != before[p] for p in both)
        new = len(now.keys() - seen)
        expected.append((dt.date(2024, month, 1), len(now), new, len(now) - new - len(both), changed, len(both) - changed, len(before.keys() - now.keys())))
        seen |= now.keys()
    assert rows_of(history.report()) == expected


def test_a_new_column_opens_versions_like_a_rebuild(spark, scratch):
    history = ExtractHistory(spark, f"{scratch}/history", ["product_id"], ["_source_file_path"])
    first = spark.createDataFrame([(1, "x/2024-01-01.csv"), (2, "x/2024-01-01.csv")], "product_id long, _source_file_path string")
    history.take_in(first)
    second = spark.createDataFrame(
        [(1, "x/2024-01-01.csv", None), (1, "x/2024-02-01.csv", None), (2, "x/2024-02-01.csv", "red")],
        "product_id long, _source_file_path string, colour string",
    )
    history.take_in(second)
    found = history.history().select("product_id", "colour", "__START_AT", "__END_AT")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows_of(found) == [(1, None, january, None), (2, "red", february, None), (2, None, january, february)]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_products_in_several_runs(spark, request, which, scratch):
    feeds = Feeds(spark, request.getfixturevalue(which))
    history = ExtractHistory(feeds.spark, f"{scratch}/history", ["product_id"], H.PRODUCT_UNTRACKED, H.PRODUCT_PREFER)
    while history.take_in(feeds.product_extracts, most=4):
        pass
    rebuilt = H.product_history(feeds)
    assert rows_of(history.history().select(*rebuilt.columns)) == rows_of(rebuilt)
