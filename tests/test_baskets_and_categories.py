"""Basket pairs against brute force, and category sales worked out by hand."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from aislehouse.plans.baskets import bought_together
from aislehouse.plans.categories import ancestors, category_sales

SALES = "channel_key int, transaction_id long, product_id long, quantity long, is_cancelled boolean"


@pytest.mark.parametrize("block", [4, 500])
def test_pairs_match_brute_force(spark, block):
    chance = random.Random(4)
    rows = [(1 + i % 2, i // 2, 7, 1, None if i % 3 else False) for i in range(60)]  # one product in every basket
    rows += [(1 + chance.randrange(2), chance.randrange(30), chance.randrange(12), chance.choice([-1, 0, 1, 2]), chance.random() < 0.1) for _ in range(300)]
    rows += [(1, 99, product, 1, False) for product in range(40)]  # a large basket
    rows += [(2, 98, None, 1, False), (2, 97, 5, None, False), (2, 96, 5, 1, False)]
    baskets = collections.defaultdict(set)
    for channel, transaction, product, quantity, cancelled in rows:
        if product is not None and (quantity or 0) > 0 and not cancelled:
            baskets[channel, transaction].add(product)
    held = collections.Counter(p for basket in baskets.values() for p in basket)
    pairs = collections.Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    expected = {
        (a, b, n, held[a], held[b], n / len(baskets), n / held[a], n / held[b]): n * len(baskets) / (held[a] * held[b])
        for (a, b), n in pairs.items()
        if n >= 3
    }
    found = {tuple(row)[:-1]: row.lift for row in bought_together(spark.createDataFrame(rows, SALES), 3, block).collect()}
    assert found == pytest.approx(expected)


CATEGORIES = [
    (1, None, "Food", 1),
    (2, 1, "Dairy", 2),
    (3, 2, "Cheese", 3),
    (4, 99, "Orphan", 2),  # its parent is absent
    (5, 6, "Loop a", 2),
    (6, 5, "Loop b", 2),
    (7, 7, "Own parent", 1),
]


def test_category_sales_count_each_line_once_in_every_category_above(spark):
    categories = spark.createDataFrame(CATEGORIES, "category_id long, parent_category_id long, name string, level long")
    above = {(1, 1), (2, 2), (2, 1), (3, 3), (3, 2), (3, 1), (4, 4), (5, 5), (5, 6), (6, 6), (6, 5), (7, 7)}
    assert sorted(tuple(row) for row in ancestors(categories).collect()) == sorted(above)
    products = spark.createDataFrame([(10, 3), (11, 2), (12, 5), (13, 55), (14, None)], "product_id long, category_id long")
    may, june = dt.datetime(2024, 5, 31, 23), dt.datetime(2024, 6, 1)
    sales = [
        (10, may, "10.00", "1.00", 2),
        (10, may, "5.00", None, None),
        (11, may, "3.00", "-1.00", 1),
        (12, june, "7.00", "2.00", 4),
        (13, june, "1.00", "0.50", 1),  # a category that no master row has
        (14, june, "2.00", None, 1),
        (15, june, "4.00", None, 1),  # an unknown product
    ]
    rows = [(p, day, Decimal(amount), profit and Decimal(profit), n) for p, day, amount, profit, n in sales]
    schema = "product_id long, order_date timestamp, total_amount decimal(10,2), gross_profit decimal(10,2), quantity long"
    found = {
        (row.category_id, row.month.month): tuple(None if x is None else float(x) for x in (row.own_revenue, row.revenue, row.gross_profit, row.units))
        for row in category_sales(spark.createDataFrame(rows, schema), products, categories).collect()
    }
    assert found == {
        (3, 5): (15, 15, 1, 2),
        (2, 5): (3, 18, 0, 3),
        (1, 5): (0, 18, 0, 3),
        (5, 6): (7, 7, 2, 4),
        (6, 6): (0, 7, 2, 4),
        (None, 6): (7, 7, 0.5, 3),
    }
