"""Encoding texts by their distinct parts.

Texts are split into parts with independent results. The distinct parts of many
texts make a table, each is encoded once, and the results are put back by the
parts' positions in the texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from itertools import batched
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Memory in which a worker remembers distinct parts for the texts that follow.
REMEMBERED_BYTES = 80 << 20
#: Parts encoded in one call, which bounds the memory.
CALL = 20_000

#: What tokenizers take for white space.
_CODES = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SPACES = "".join(map(chr, _CODES))
# A space at the start or after white space isn't the start of a part.
_ODD = f"^ |[{SPACES}] "
_CUT = re.compile(f"(?<=[^{SPACES}]) ")


# A letter and a punctuation mark after it, but for apostrophes and the bar in special tokens' names.
_MARK = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([!-&(-/:-@\[-`{}~])"
_BETWEEN = "\ufdd0"


def without(texts: pa.StringArray, gone: np.ndarray) -> pa.StringArray:
    """The texts with nulls in place of those that are gone."""
    return texts.take(pa.array(np.arange(len(texts)), mask=gone))


def ahead_of_marks(parts: pa.StringArray) -> pa.ListArray:
    """Cut parts where a letter meets punctuation, which tokenizers that split texts into words never join."""
    if pc.any(pc.match_substring(parts, _BETWEEN)).as_py():
        return pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1), pa.int32()), parts)
    return pc.split_pattern(pc.replace_substring_regex(parts, _MARK, rf"\1{_BETWEEN}\2"), _BETWEEN)


def words(texts: pa.StringArray) -> pa.ListArray:
    """What stands between spaces and line ends; a text's words may be empty."""
    return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


def spaced_parts(texts: pa.StringArray, led: bool) -> pa.ListArray:
    """Cut texts in front of each space that follows another character than white space.

    Tokenizers that keep white space don't join it to what stands before it, so
    these parts are encoded independently. ``led`` texts get a space in front. A
    null or empty text has no parts.
    """
    texts = without(texts, pc.fill_null(pc.equal(texts, ""), True).to_numpy(zero_copy_only=False))
    odd = pc.fill_null(pc.match_substring_regex(texts, _ODD), False).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern(without(texts, odd), " ")
    if odd.any():
        at = np.arange(len(texts))
        at[odd] = len(texts) + np.arange(odd.sum())
        cut = pa.array([_CUT.split(text) for text in texts.filter(pa.array(odd)).to_pylist()], parts.type)
        parts = pa.concat_arrays([parts, cut]).take(pa.array(at))
    sizes = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    bounds = np.cumsum([0, *sizes], dtype=np.int32)
    flat = parts.flatten()
    spaces = np.ones(len(flat), np.int64)
    if not led:
        spaces[bounds[:-1][sizes > 0]] = 0
    led_by = pa.array(["", " "]).take(pa.array(spaces))
    return pa.ListArray.from_arrays(pa.array(bounds), pc.binary_join_element_wise(led_by, flat, ""))


class PartTable:
    """Distinct parts and their results, a row of Arrow columns for each.

    ``cut`` splits texts, ``encode`` makes the rows of new parts, ``room`` is for remembered ones.
    """

    def __init__(
        self,
        cut: Callable[[pa.StringArray], pa.ListArray],
        encode: Callable[[list[str]], pa.Table],
        room: int = REMEMBERED_BYTES,
    ) -> None:
        self.cut, self.encode, self.room = cut, encode, room
        self.forget()

    def forget(self) -> None:
        """Give back the memory of all remembered parts."""
        self.known: dict[str, int] = {}
        self.rows = self.encode([])
        self.left = self.room
        pa.default_memory_pool().release_unused()

    def __call__(self, texts: pa.StringArray) -> tuple[pa.Table, np.ndarray]:
        """The results of all parts in a row, and each text's first position in them (one more at the end)."""
        parts = self.cut(texts)
        first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(parts), 0).to_numpy(), dtype=np.int64)])
        flat = parts.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        at = np.fromiter((self.known.get(part, -1) for part in distinct), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        fresh = [distinct[i] for i in new.tolist()]
        at[new] = self.rows.num_rows + np.arange(len(fresh))
        added = pa.concat_tables([self.encode([]), *(self.encode(list(some)) for some in batched(fresh, CALL))])
        rows = pa.concat_tables([self.rows, added]).combine_chunks()
        size = added.nbytes + sum(map(len, fresh)) + 170 * len(fresh)
        if size <= self.left:
            self.left -= size
            self.known.update(zip(fresh, at[new].tolist()))
            self.rows = rows
        return rows.take(pa.array(at[flat.indices.to_numpy()])), first


def column(rows: pa.Table, name: str) -> pa.Array:
    """A column of results as one array."""
    found = rows.column(name).combine_chunks()
    return found if isinstance(found, pa.Array) else pa.concat_arrays(found.chunks)


def joined(lists: pa.ListArray, first: np.ndarray) -> pa.ListArray:
    """One list for each text from those of its parts."""
    bounds = lists.offsets.to_numpy()[first]
    return pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), lists.flatten())


def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One sum for each text from its parts' values."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def worker_table(name: str, make: Callable[[], PartTable]) -> PartTable:
    """The table of this name in the running process, so that a reused worker's next task knows what the last one saw."""
    kept = vars(sys.modules.setdefault("_part_tables", ModuleType("_part_tables")))
    if name not in kept:
        kept[name] = make()
    return kept[name]
