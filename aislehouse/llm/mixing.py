"""Mixing the documents of several sources to target shares by weighted fair queueing.

Each source hands out its documents in a shuffled order, again from the start
when they run out. A copy's virtual finish time is the number of words that its
source has handed out by then, divided by the source's target: the clock reads
one when a source has met its target. The mix takes copies in the order of that
time until the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.sources.tables import write_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Ranges of the shuffled order whose sizes are summed first, so that no source is summed in one task.
RANGE_BITS = 12
#: Ranges of one unit of virtual time, and the last unit in which copies are counted.
TICKS = 10_000
LAST_UNIT = 4


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words that each source shall give: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn and
    share the sum of all sizes by weight. No target exceeds three times its
    source's size; what that leaves is shared by weight among the others. The
    windows see one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(WEIGHTS)))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int")))
        .withColumn("most", MOST_COPIES * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    return (
        sources.withColumn("level", (total - before) / rest)
        .withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight")))
        .select("source", "source_size", "target")
    )


def queue(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each row's place in its source's shuffled order: ``passed``, the words up to the row's end.

    ``rows`` has ``id``, ``source`` and ``size`` among its columns.
    """
    shuffled = rows.withColumn("turn", F.xxhash64(F.lit(11), F.col("id"))).withColumn(
        "range", F.shiftrightunsigned("turn", 64 - RANGE_BITS)
    )
    ranges = (
        shuffled.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("upto", F.sum("range_size").over(Window.partitionBy("source").orderBy("range")))
        .select(F.col("source").alias("s"), F.col("range").alias("r"), (F.col("upto") - F.col("range_size")).alias("base"))
    )
    spread = ranges.join(targets, ranges["s"].eqNullSafe(targets["source"])).drop("source")
    inside = Window.partitionBy("source", "range").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        shuffled.join(spread, shuffled["source"].eqNullSafe(spread["s"]) & (shuffled["range"] == spread["r"]))
        .withColumn("passed", F.col("base") + F.sum("size").over(inside))
        .drop("turn", "range", "s", "r", "base")
    )


def finish_time(copy: Column | int) -> Column:
    """The virtual time at which a row's copy (0, 1, 2) has been handed out."""
    return F.try_divide(F.col("source_size") * copy + F.col("passed"), F.col("target"))


def _middle(copy: Column | int) -> Column:
    """The virtual time at half of the copy: a source stops at the whole document nearest to its target."""
    return finish_time(copy) - F.try_divide(F.col("size") / 2, F.col("target"))


def budget_time(queued: DataFrame) -> float:
    """The virtual time at which the copies taken come nearest to the budget, the sum of all sizes."""
    copies = queued.select(
        "size", F.explode(F.array(*[F.floor(_middle(i) * TICKS) for i in range(MOST_COPIES)])).alias("tick")
    )
    ticks = copies.where(F.col("tick") < LAST_UNIT * TICKS).groupBy("tick").agg(F.sum("size").alias("words"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    spent = ticks.withColumn("over", F.abs(F.sum("words").over(Window.orderBy("tick")) - budget))
    last = spent.agg(F.min_by("tick", F.struct("over", "tick"))).first()[0]
    return (0 if last is None else last + 1) / TICKS


def _sized(docs: DataFrame, doc_id: str, source: str, text: str) -> list[Column]:
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return [
        F.col(doc_id).alias("id"),
        F.col(source).alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
    ]


def _copies(until: float) -> Column:
    taken = [F.when(_middle(i) < until, 1).otherwise(0) for i in range(MOST_COPIES)]
    return F.when(F.col("size") > 0, sum(taken[1:], taken[0])).otherwise(0)


def mix_plan(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How much of each document the mix takes.

    Returns for each row its id, ``size`` in words (a null text has none),
    ``source_size``, ``target`` (its source's), ``copies`` and ``taken`` (words,
    repeats counted). Reruns take the same. Rows that repeat an id are documents
    of their own; other columns are not read.
    """
    sizes = write_table(docs.select(*_sized(docs, doc_id, source, text)), "sizes")
    queued = write_table(queue(sizes, source_targets(sizes)), "queued")
    return queued.withColumn("copies", _copies(budget_time(queued))).select(
        F.col("id").alias(doc_id), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: the documents that it takes, once for each copy, in the order of their virtual finish times."""
    sizes = write_table(docs.select(*_sized(docs, doc_id, source, text)), "sizes")
    targets = write_table(source_targets(sizes), "targets")
    until = budget_time(write_table(queue(sizes, targets), "queued"))
    whole = docs.select(F.struct("*").alias("row"), *_sized(docs, doc_id, source, text))
    copies = [F.struct(finish_time(i).alias("at"), (_middle(i) < until).alias("taken")) for i in range(MOST_COPIES)]
    return (
        queue(whole, targets)
        .where("size > 0")
        .select("row", "id", F.explode(F.array(*copies)).alias("copy"))
        .where("copy.taken")
        .orderBy("copy.at", "id")
        .select("row.*")
    )
