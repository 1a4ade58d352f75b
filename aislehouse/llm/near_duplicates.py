"""Near-duplicate documents through an LSH forest over MinHash signatures.

Every distinct shingle set gets a signature of MinHash values. The forest has
several trees; each one is the list of all signatures, read from another value
on, in sorted order. Sets that agree in their first values stand together and
form a region. A region that is too large to compare at once is covered by
overlapping windows, so that its sets meet the neighbours with which they share
the longest prefixes: the denser a region, the deeper its prefixes. What no
window holds together, and is not linked over others either, is then searched
exactly by rare shingles. Both only propose candidates; links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.batches import map_texts, slices, whole_groups
from aislehouse.llm.components import components
from aislehouse.llm.hashing import mix64
from aislehouse.llm.rare_shingles import sharing_rare_shingles
from aislehouse.llm.shingles import shingle_sets
from aislehouse.sources.tables import write_table

WORDS = 5
TREES = 10
LEAST_DEPTH = 3
DEPTH = 16
VALUES = TREES * LEAST_DEPTH
REGION_SETS = 2048
REGION_SHINGLES = 2_000_000

_MULTIPLIERS = mix64(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets: one row of 16-bit values for each set."""
    out = np.zeros((len(sets), VALUES), np.uint16)
    if sets:
        starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
        together = np.concatenate(sets)
        with np.errstate(over="ignore"):
            for k in range(VALUES):
                least = np.minimum.reduceat(together * _MULTIPLIERS[k], starts)
                out[:, k] = mix64(least) >> np.uint64(48)
    return out


def _sketch(texts: list[str | None]) -> list:
    sets = shingle_sets(texts, WORDS)
    full = [i for i, s in enumerate(sets) if len(s)]
    marks = np.zeros((len(sets), 2), np.uint64)
    keys = [b""] * len(sets)
    if full:
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        together = np.concatenate([sets[i] for i in full])
        with np.errstate(over="ignore"):
            marks[full, 0] = np.add.reduceat(mix64(together), starts)
            marks[full, 1] = np.add.reduceat(mix64(together ^ np.uint64(0x5851F42D4C957F2D)), starts)
        for i, row in zip(full, signatures([sets[i] for i in full])):
            keys[i] = row.astype(">u2").tobytes()
    marks = marks.view(np.int64)
    return [np.array([len(s) for s in sets], np.int64), marks[:, 0], marks[:, 1], pa.array(keys, pa.binary())]


def _windows(weights: np.ndarray, most_sets: int) -> Iterator[tuple[int, int]]:
    """Cover sorted rows by overlapping runs of at most the allowed sets and shingles (two rows at least)."""
    reach = np.cumsum(np.maximum(weights, REGION_SHINGLES // most_sets))
    a = 0
    while True:
        before = reach[a - 1] if a else 0
        b = min(max(int(np.searchsorted(reach, before + REGION_SHINGLES, "right")), a + 2), len(weights))
        yield a, b
        if b == len(weights):
            return
        a = max(a + 1, (a + b) // 2)


def regions(trees: Iterable[pa.RecordBatch], most_sets: int = REGION_SETS) -> Iterator[pa.RecordBatch]:
    """Rows (region, doc, cut) for the sets that stand together in one stretch of the sorted orders.

    ``cut`` tells that the set may have neighbours outside of the region: its
    stretch has several windows, or may go on before or after these rows.
    """
    rows = pa.Table.from_batches(trees) if (trees := list(trees)) else None
    if rows is None or not rows.num_rows:
        return
    docs = rows.column("doc").to_numpy()
    weights = rows.column("n").to_numpy()
    lead = np.frombuffer(b"".join(k[: 1 + 2 * LEAST_DEPTH] for k in rows.column("key").to_pylist()), np.uint8)
    lead = lead.reshape(len(docs), -1)
    cuts = np.flatnonzero((lead[1:] != lead[:-1]).any(axis=1)) + 1
    bounds = np.concatenate([[0], cuts, [len(docs)]])
    hashed = mix64(docs.astype(np.uint64))
    found, members, cut = [], [], []
    last_stretch = len(bounds) - 2
    for i in sorted({0, last_stretch, *np.flatnonzero(np.diff(bounds) > 1).tolist()}):
        first, last = int(bounds[i]), int(bounds[i + 1])
        for a, b in _windows(weights[first:last], most_sets):
            with np.errstate(over="ignore"):
                name = mix64(hashed[first + a : first + b].sum(keepdims=True, dtype=np.uint64))
            found.append(np.repeat(name.view(np.int64), b - a))
            members.append(docs[first + a : first + b])
            cut.append(np.full(b - a, i in (0, last_stretch) or b - a < last - first))
    if found:
        yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in (found, members, cut)], names=["region", "doc", "cut"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it can reach over pairs of at least ``percent`` similarity.

    A set's overlaps with all others come from one pass over the postings of
    its shingles. The set that shares most comes first; whatever joins its
    component is skipped, since a link from there to any other set is found from
    that other set.
    """
    sizes = np.array([len(s) for s in sets])
    leader = np.arange(len(sets))
    together = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(together, kind="stable")
    ordered = together[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(ordered)))
    rank = np.empty(len(ordered), np.int64)
    rank[order] = np.cumsum(new) - 1
    posted = owner[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    shared = np.add.reduceat(count[rank], starts[:-1])
    hub, *rest = np.argsort(-shared, kind="stable").tolist()
    for i in [hub, *rest]:
        if i != hub and leader[i] == leader[hub]:
            continue
        mine = rank[starts[i] : starts[i + 1]]
        mine = mine[count[mine] > 1]
        if not len(mine):
            continue
        lengths = count[mine]
        at = np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(posted[at], minlength=len(sets))
        near = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        near[i] = True
        groups = np.unique(leader[near])
        if len(groups) > 1:
            leader[np.isin(leader, groups)] = groups[0]
    return leader


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    percent: int = 80,
    region_sets: int = REGION_SETS,
) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` or more.

    Returns a row for each document: its id, ``n_shingles``, ``component_id``
    (the least id it can reach over such links) and ``kept`` (it is that least
    one). A null text or one without words has no shingles and no links. Equal
    texts always link. The ids are integers; a row without one is left out,
    since nothing could refer to it, and rows that repeat an id repeat in the
    result. Other columns are not read. At most ``region_sets`` sets are compared
    at once, which doesn't change what is found.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    sketches = write_table(
        map_texts(rows, "text", "n long, mark long, mark2 long, key binary", _sketch).drop("text"), "sketches"
    )
    distinct = write_table(
        sketches.where("n > 0").groupBy("n", "mark", "mark2").agg(F.min("doc").alias("doc"), F.first("key").alias("key")),
        "distinct_sets",
    )
    trees = distinct.select(
        "doc",
        "n",
        F.explode(
            F.array(
                *[
                    F.concat(
                        F.lit(bytes([t])),
                        F.substring(F.concat("key", "key"), 1 + 2 * LEAST_DEPTH * t, 2 * DEPTH),
                    )
                    for t in range(TREES)
                ]
            )
        ).alias("key"),
    )
    members = (
        trees.repartitionByRange("key")
        .sortWithinPartitions("key", "doc")
        .mapInArrow(partial(regions, most_sets=region_sets), "region long, doc long, cut boolean")
        .groupBy("region", "doc")
        .agg(F.max("cut").alias("cut"))
    )

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "region"):
            region, ids = table.column("region").to_numpy(), table.column("doc").to_numpy()
            parts = (part.column("text").to_pylist() for part in slices(table, "text"))
            sets = [found for part in parts for found in shingle_sets(part, WORDS)]
            bounds = [0, *(np.flatnonzero(np.diff(region)) + 1).tolist(), len(region)]
            for a, b in zip(bounds, bounds[1:]):
                if b - a > 1:
                    hub = ids[a + linked(sets[a:b], percent)]
                    yield pa.RecordBatch.from_arrays(
                        [ids[a:b][hub != ids[a:b]], hub[hub != ids[a:b]]], names=["u", "v"]
                    )

    members = write_table(members, "regions")

    def links(members: DataFrame) -> DataFrame:
        # Sorted on both sides at every size: the texts are moved once, and hot documents can be split.
        return (
            members.select("region", "doc")
            .join(rows.hint("merge"), "doc")
            .repartition("region")
            .sortWithinPartitions("region", "doc")
            .mapInArrow(confirm, "u long, v long")
        )

    reached = components(links(members))
    cut = members.where("cut").select("doc").distinct().join(reached, F.col("doc") == F.col("node"), "left")
    cut = cut.select("doc", F.coalesce("component", "doc").alias("component"))
    if cut.agg(F.min("component") < F.max("component")).first()[0]:
        texts = write_table(cut.join(rows.hint("merge"), "doc"), "cut_regions")
        apart = sharing_rare_shingles(texts, percent, WORDS, REGION_SHINGLES, REGION_SHINGLES // region_sets)
        more = write_table(links(write_table(apart, "rare_regions")), "links")
        if not more.isEmpty():
            reached = components(more.union(reached.select("node", "component")))
    grouped = (
        distinct.join(reached, distinct["doc"] == reached["node"], "left")
        .select("n", "mark", "mark2", F.coalesce("component", "doc").alias("component"))
    )
    return (
        sketches.join(grouped, ["n", "mark", "mark2"], "left")
        .select(
            F.col("doc").alias(doc_id),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "doc").alias("component_id"),
        )
        .withColumn("kept", F.col(doc_id) == F.col("component_id"))
    )
