"""Running Python over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def slices(
    batch: pa.RecordBatch | pa.Table, text: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, or as many list items, each.

    A longer text is a run of its own.
    """
    column = batch.column(text)
    lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    bounds = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(
    docs: DataFrame,
    text: str,
    columns: str,
    compute: Callable[..., Sequence],
    beside: Sequence[str] = (),
    limit: int = SLICE_BYTES,
    arrow: bool = False,
    after: Callable[[], None] | None = None,
) -> DataFrame:
    """Add columns computed from the texts of many rows at once.

    ``columns`` names the new columns with their types. ``compute`` gets the
    list of texts, then a list for each column in ``beside``, and returns one
    array for each new column. With ``arrow`` it gets Arrow arrays, not lists. Every other column is carried along; one with
    the name of a new column, in any case, is replaced. ``after`` is called when a task has no more texts.
    """
    added = StructType.fromDDL(columns)
    new = {f.name.lower() for f in added}
    kept = [f.name for f in docs.schema if f.name.lower() not in new]
    schema = StructType([docs.schema[name] for name in kept] + list(added))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                given = [part.column(name) for name in (text, *beside)]
                results = compute(*(given if arrow else [x.to_pylist() for x in given]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept] + [x if isinstance(x, pa.Array) else pa.array(x) for x in results],
                    names=[f.name for f in schema],
                )
        if after:
            after()

    return docs.mapInArrow(run, schema)


def free_name(rows: DataFrame, name: str) -> str:
    """The name, with as many underscores in front as no column of the rows has."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of their key, the same ones on every run; all rows if there are fewer."""
    total = rows.count()
    if total <= most:
        return rows
    share = int(most / total * (1 << 32))
    return rows.where(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1 << 32)) < share)
