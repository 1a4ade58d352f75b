"""Exact search for similar shingle sets by their rarest shingles.

All sets order their shingles in the same way, rare ones first. Two sets of a
given similarity then share one among their first few. Sets that share such a
shingle are compared; where too many do, every two blocks of them are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.batches import sampled, slices, whole_groups
from aislehouse.llm.hashing import mix64
from aislehouse.llm.shingles import shingle_sets

#: Sets from which common shingles are learned, and the most of these. They only decide the order, not what is found.
SAMPLE = 1000
MOST_COMMON = 100_000


def _shingles(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, shingle_sets(part.column("text").to_pylist(), words)


def sharing_rare_shingles(texts: DataFrame, percent: int, words: int, most_weight: int, least_weight: int) -> DataFrame:
    """Groups (``region``, ``doc``) in which every two similar sets of different components meet.

    ``texts`` has the columns ``doc``, ``text`` and ``component``. A set weighs
    as much as it has shingles, ``least_weight`` at least, and a group about
    ``most_weight`` at most.
    """

    def every(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _shingles(batches, words):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["shingle"])

    counted = sampled(texts, "doc", SAMPLE).select("text").mapInArrow(every, "shingle long").groupBy("shingle").count()
    common = counted.where("count > 1").orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).collect()
    known = np.array([row["shingle"] for row in common], np.int64).view(np.uint64)
    order = np.argsort(known)
    sent = texts.sparkSession.sparkContext.broadcast(
        (known[order], np.array([row["count"] for row in common], np.int64)[order])
    )

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = sent.value
        for part, sets in _shingles(batches, words):
            first = []
            for found in sets:
                often = np.zeros(len(found), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    often = np.where(known[at] == found, counts[at], 0)
                # Similar sets share at least this part of each one, so they can't differ in all shingles before it.
                shared = -(-percent * len(found) // 100)
                first.append(found[np.lexsort((found, often))[: len(found) - shared + 1]])
            owner = pa.array(np.repeat(np.arange(len(sets)), [len(f) for f in first]))
            weight = np.maximum([len(s) for s in sets], least_weight)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(first).view(np.int64)),
                    part.column("doc").take(owner),
                    part.column("component").take(owner),
                    pa.array(weight.astype(np.int64)).take(owner),
                ],
                names=["shingle", "doc", "component", "weight"],
            )

    rare = texts.mapInArrow(rarest, "shingle long, doc long, component long, weight long")
    # Two blocks make a group.
    blocks = F.when(F.col("total") > most_weight, F.ceil(2 * F.col("total") / most_weight)).otherwise(1)
    shared = (
        rare.groupBy("shingle")
        .agg(F.sum("weight").alias("total"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most")
        .select("shingle", blocks.alias("blocks"))
    )
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    sets = ("doc", "component")
    met = (
        rare.join(shared, "shingle")
        .select("*", own.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .where("blocks = 1 OR own != other")
        .select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), *sets)
    )

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, docs, component = (table.column(name).to_numpy() for name in ("cell", "doc", "component"))
            starts = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1])
            mixed = np.minimum.reduceat(component, starts) < np.maximum.reduceat(component, starts)
            with np.errstate(over="ignore"):
                names = np.add.reduceat(mix64(docs.astype(np.uint64)), starts).view(np.int64)
            sizes = np.diff(np.append(starts, len(cell)))
            kept = np.repeat(mixed, sizes)
            yield pa.RecordBatch.from_arrays([np.repeat(names, sizes)[kept], docs[kept]], names=["region", "doc"])

    cells = met.repartition("cell").sortWithinPartitions("cell")
    # Groups of the same sets, found by several shingles, have the same name.
    return cells.mapInArrow(named, "region long, doc long").distinct()
