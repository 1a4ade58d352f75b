"""Type-2 history: hand cases, brute-force comparison, invariants and real feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reference_history import brute_scd2

from aislehouse.operators.history import END, START, latest_rows, scd2
from aislehouse.plans import histories as H
from aislehouse.sources.feeds import Feeds

SCHEMA = "k bigint, v string, w bigint, audit string, seq timestamp"
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def run(spark, rows, untracked=("audit",)):
    df = spark.createDataFrame(rows, SCHEMA)
    got = scd2(df, ["k"], "seq", untracked).collect()
    exp = brute_scd2([r.asDict() for r in df.collect()], ["k"], "seq", list(untracked))
    cols = df.columns + [START, END]
    got_t = sorted((tuple(r[c] for c in cols) for r in got), key=repr)
    exp_t = sorted((tuple(r[c] for c in cols) for r in exp), key=repr)
    return got_t, exp_t, got


def test_versions_follow_tracked_changes(spark):
    rows = [
        (1, "a", 1, "x", ts(0)),
        (1, "a", 1, "y", ts(1)),  # audit-only change: extends the version
        (1, "b", 1, "y", ts(30)),  # next day, tracked change
        (1, "a", 1, "z", ts(60)),  # back to the first value: a new version
        (2, None, None, None, ts(2)),
        (2, None, None, "q", ts(3)),  # NULLs compare equal
    ]
    got, exp, raw = run(spark, rows)
    assert got == exp
    by_key = sorted((r["k"], r[START]) for r in raw)
    assert by_key == [(1, ts(0)), (1, ts(30)), (1, ts(60)), (2, ts(2))]
    first = [r for r in raw if r["k"] == 1 and r[START] == ts(0)][0]
    assert first["audit"] == "y" and first[END] == ts(30)


def test_ties_keep_greatest_text_and_copies_collapse(spark):
    rows = [
        (1, "a", 9, "x", ts(0)),
        (1, "a", 10, "x", ts(0)),  # same key and time: "9" > "10" as text, so w=9 wins
        (1, "a", 9, "x", ts(0)),  # exact copy
        (1, None, 1, "x", ts(5)),
        (1, "", 1, "x", ts(5)),  # NULL is lowest, so "" wins
    ]
    got, exp, raw = run(spark, rows)
    assert got == exp
    assert sorted((r[START], r["v"], r["w"]) for r in raw) == [(ts(0), "a", 9), (ts(5), "", 1)]


def test_null_keys_and_sequences_are_rejected(spark):
    rows = [(None, "a", 1, "x", ts(0)), (1, "a", 1, "x", None), (1, "b", 1, "x", ts(1))]
    got, exp, raw = run(spark, rows)
    assert got == exp and len(raw) == 1


def test_hot_key_spanning_many_days(spark):
    # One key with changes on every hour of ten days, with repeats.
    rows = []
    for h in range(240):
        rows.append((7, "v%d" % (h // 5), (h // 5) % 3, "a%d" % h, ts(h)))
    rows.append((8, "z", 1, "a", ts(3)))
    got, exp, raw = run(spark, rows)
    assert got == exp
    assert len([r for r in raw if r["k"] == 7]) == 48


def test_runs_inside_and_across_hours(spark):
    minutes = [
        ("a", 0), ("a", 5), ("b", 10), (None, 20), (None, 30), ("c", 50), ("c", 55),  # first hour: four runs
        ("c", 61), ("c", 70), ("d", 80),  # the first run goes on with the last of the hour before
        ("d", 130), ("d", 190),  # whole hours inside one version
        ("a", 250), ("a", 250), ("b", 260), ("a", 270),
    ]
    rows = [(1, v, None, "at %d" % m, ts(m / 60)) for v, m in minutes] + [(None, "a", 1, "x", ts(0)), (2, "a", 1, "x", ts(0.5))]
    got, exp, raw = run(spark, rows)
    assert got == exp
    versions = sorted((r[START], r["v"], r["audit"]) for r in raw if r["k"] == 1)
    assert [(v, audit) for _, v, audit in versions] == [
        ("a", "at 5"), ("b", "at 10"), (None, "at 30"), ("c", "at 70"), ("d", "at 190"), ("a", "at 250"), ("b", "at 260"), ("a", "at 270"),
    ]


row_strategy = st.tuples(
    st.integers(1, 3),
    st.sampled_from([None, "a", "b"]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "p", "q"]),
    st.integers(0, 7 * 24).map(lambda h: ts(h * 7 % 97)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=30))
def test_matches_brute_force(spark, rows):
    got, exp, raw = run(spark, rows)
    assert got == exp
    # Intervals of a key never overlap and at most one version is open.
    by_key: dict[int, list] = {}
    for r in raw:
        by_key.setdefault(r["k"], []).append((r[START], r[END]))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < s2


@settings(max_examples=6, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=30), st.randoms())
def test_input_order_does_not_matter(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a, _, _ = run(spark, rows)
    b, _, _ = run(spark, shuffled)
    assert a == b


def test_latest_rows_equal_open_versions(spark):
    rows = [(1, "a", 9, "x", ts(0)), (1, "a", 10, "y", ts(0)), (1, "b", 1, "z", ts(4)), (2, "c", 1, "x", ts(1))]
    df = spark.createDataFrame(rows, SCHEMA)
    current = {tuple(r) for r in latest_rows(df, ["k"], "seq", ["audit"]).collect()}
    history = scd2(df, ["k"], "seq", ["audit"]).where(f"{END} is null").drop(START, END)
    assert current == {tuple(r) for r in history.collect()}


@pytest.mark.parametrize(
    "feed,keys,untracked",
    [
        ("shopper_changes", ["customer_id"], H.CUSTOMER_UNTRACKED),
        ("staff", ["user_id"], H.STAFF_UNTRACKED),
        ("shelf_stock", ["store_inventory_id"], H.LINEAGE),
        ("web_order_changes", ["order_id"], H.ORDER_UNTRACKED),
    ],
)
def test_real_feeds_match_brute_force(spark, odd_dir, feed, keys, untracked):
    df = Feeds(spark, odd_dir).table(feed)
    got = sorted((tuple(r) for r in scd2(df, keys, "last_update_dttm", untracked).collect()), key=repr)
    exp_rows = brute_scd2([r.asDict() for r in df.collect()], keys, "last_update_dttm", list(untracked))
    cols = df.columns + [START, END]
    exp = sorted((tuple(r[c] for c in cols) for r in exp_rows), key=repr)
    assert got == exp
