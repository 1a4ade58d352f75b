"""Expectations, change feed, milestones and row keys on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aislehouse.operators.changes import change_feed
from aislehouse.operators.expectations import Rule, violations
from aislehouse.operators.milestones import accumulating_snapshot
from aislehouse.operators.standardize import row_key

T = dt.datetime(2024, 1, 1)


def test_null_predicate_counts_as_violation(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "id bigint, s string")
    rules = [Rule("id_present", F.col("id").isNotNull(), "fail"), Rule("s_is_a", F.col("s") == "a")]
    got = {r["rule"]: (r["severity"], r["violations"]) for r in violations(df, rules).collect()}
    assert got == {"id_present": ("fail", 1), "s_is_a": ("warn", 2)}


def test_change_feed_insert_update_delete(spark):
    h = spark.createDataFrame(
        [
            (1, "a", T, T.replace(day=2)),
            (1, "b", T.replace(day=2), None),
            (2, "x", T, T.replace(day=5)),  # closed with nothing after: deleted
        ],
        "k bigint, seg string, __START_AT timestamp, __END_AT timestamp",
    )
    got = sorted(tuple(r) for r in change_feed(h, ["k"], ["seg"], ["seg"]).collect())
    assert got == [
        (1, T, "insert", "a", None),
        (1, T.replace(day=2), "update", "b", "a"),
        (2, T, "insert", "x", None),
        (2, T.replace(day=5), "delete", "x", "x"),
    ]


def test_accumulating_snapshot(spark):
    h = spark.createDataFrame(
        [
            (1, "pending", T, T.replace(day=2), "c1"),
            (1, "shipped", T.replace(day=2), T.replace(day=3), "c2"),
            (1, "pending", T.replace(day=3), None, "c3"),
        ],
        "k bigint, status string, __START_AT timestamp, __END_AT timestamp, carried string",
    )
    (row,) = accumulating_snapshot(h, ["k"], "status", ["pending", "shipped", "delivered"], "__START_AT", ["carried"]).collect()
    assert (row["pending_date"], row["shipped_date"], row["delivered_date"]) == (T, T.replace(day=2), None)
    assert (row["current_status"], row["carried"], row["last_updated"]) == ("pending", "c3", T.replace(day=3))


def test_row_key_sees_null_positions(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(row_key(["x", "y"])).collect()]
    assert keys[0] != keys[1] and keys[1] == keys[2]


def test_casts_renames_and_field_drops(spark):
    from aislehouse.operators.standardize import cast_columns, drop_fields, rename_and_cast

    df = spark.createDataFrame([("7", "2024-01-02", (1, "x"))], "n string, d string, s struct<a:int,b:string>")
    out = rename_and_cast(cast_columns(df, {"n": "bigint"}), {"d": ("fulfillment_date", "date")})
    assert dict(out.dtypes) == {"n": "bigint", "fulfillment_date": "date", "s": "struct<a:int,b:string>"}
    assert drop_fields(out, ["b"], struct="s").schema["s"].dataType.names == ["a"]
    assert drop_fields(out, ["n"]).columns == ["s", "fulfillment_date"]


def test_validity_and_current_rows(spark):
    from aislehouse.operators.history import current_rows, with_validity

    h = spark.createDataFrame(
        [(1, T, T.replace(day=2)), (1, T.replace(day=2), None)], "k bigint, __START_AT timestamp, __END_AT timestamp"
    )
    v = with_validity(h).collect()
    assert [(r["effective_from"], r["is_current"]) for r in sorted(v, key=lambda r: r["__START_AT"])] == [
        (T, False),
        (T.replace(day=2), True),
    ]
    assert current_rows(h).count() == 1


def test_refresh_replaces_stored_result(spark, scratch):
    from aislehouse.sources.tables import refresh_materialized

    path = f"{scratch}/snapshot"
    refresh_materialized(spark.range(5).toDF("id"), path)
    again = refresh_materialized(spark.range(3).toDF("id"), path)
    assert again.count() == 3 and spark.read.parquet(path).count() == 3


def test_refresh_of_partitioned_table_drops_old_partitions(spark, scratch):
    from aislehouse.sources.tables import write_table

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = f"{scratch}/by_month"
        write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, m string"), "t", ["m"], path=path)
        out = write_table(spark.createDataFrame([(3, "a")], "x int, m string"), "t", ["m"], path=path)
        assert sorted(map(tuple, out.collect())) == [(3, "a")]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
