"""Removal of lines that many documents share.

A first pass over the texts fills two Bloom filters: one for line keys seen
once, one for those seen again. Only lines that the second filter suspects are
shuffled, as their whole keys, to count their documents exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.batches import map_texts, slices
from aislehouse.sources.tables import write_table

SPACE = b" \t\n\r\x0b\x0c"
HASHES = 4
BITS_PER_LINE = 8
#: A filter has at most 2**29 bits, 64 MB. Beyond that it fills up and more lines are counted exactly.
MOST_BITS = 1 << 29
SLICE = 1 << 16
#: Shared keys of up to this many bytes in all are sent to every task; more are joined to their documents.
SENT_BYTES = 32 << 20


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line: stripped of ASCII white space, A-Z lower-cased."""
    return [line.strip(SPACE) for line in (text or "").encode().lower().split(b"\n")]


def _distinct_keys(text: str | None) -> list[bytes]:
    return [key for key in dict.fromkeys(line_keys(text)) if key]


class SeenTwice:
    """Two Bloom filters over hashed keys: those seen at least once, and those seen more often."""

    def __init__(self, bits: int) -> None:
        self.mask = np.uint64(bits - 1)
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        with np.errstate(over="ignore"):
            places = (hashes + np.arange(HASHES, dtype=np.uint64)[:, None] * step) & self.mask
        return (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Record keys; those that come twice in ``hashes`` or were there before count as seen again."""
        keys, counts = np.unique(hashes, return_counts=True)
        at, bit = self._places(keys)
        again = (counts > 1) | ((self.once[at] & bit) != 0).all(axis=0)
        np.bitwise_or.at(self.twice, at[:, again], bit[:, again])
        np.bitwise_or.at(self.once, at, bit)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Which keys may have been seen more than once; never false for one that was."""
        at, bit = self._places(hashes)
        return ((self.twice[at] & bit) != 0).all(axis=0)


def merge(once: np.ndarray, twice: np.ndarray, more_once: np.ndarray, more_twice: np.ndarray) -> None:
    """Add one part's filters to another's: a key in both parts was seen twice."""
    twice |= more_twice | (once & more_once)
    once |= more_once


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def repeated_filter(texts: DataFrame, bits: int) -> bytes:
    """The filter of line keys in at least two rows of ``texts`` (column ``text``)."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            for part in slices(batch, "text"):
                seen.add(_hashes([k for t in part.column("text").to_pylist() for k in _distinct_keys(t)]))
        width = min(SLICE, bits // 8)
        for i in range(0, bits // 8, width):
            once, twice = seen.once[i : i + width], seen.twice[i : i + width]
            if once.any():
                row = [[i // width], [zlib.compress(once, 1)], [zlib.compress(twice, 1)]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["part", "once", "twice"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                more = [np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "twice")]
                if row["part"] in parts:
                    merge(*parts[row["part"]], *more)
                else:
                    parts[row["part"]] = (more[0].copy(), more[1].copy())
        for part, (_, twice) in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([twice.tobytes()])], names=["part", "twice"])

    merged = (
        texts.mapInArrow(fill, "part long, once binary, twice binary")
        .repartition("part")
        .mapInArrow(join, "part long, twice binary")
    )
    whole = bytearray(bits // 8)
    for part, twice in merged.toLocalIterator():
        whole[part * len(twice) : (part + 1) * len(twice)] = twice
    return bytes(whole)


def shared_lines(texts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Line keys found in at least ``least_docs`` rows (``key``, ``first``), and the suspected ones by row (``id``, ``key``).

    ``texts`` has the columns ``id`` and ``text``; ``first`` is a key's least id.
    """
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    lines = texts.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 1
    bits = min(1 << max(12, (BITS_PER_LINE * lines - 1).bit_length()), MOST_BITS)
    twice = texts.sparkSession.sparkContext.broadcast(repeated_filter(texts.select("text"), bits))

    def suspected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(8)
        seen.mask, seen.twice = np.uint64(bits - 1), np.frombuffer(twice.value, np.uint8)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(i, k) for i, t in enumerate(part.column("text").to_pylist()) for k in _distinct_keys(t)]
                found = np.flatnonzero(seen.suspects(_hashes([k for _, k in rows])))
                at = pa.array([rows[j][0] for j in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(at), pa.array([rows[j][1] for j in found], pa.binary())],
                    names=["id", "key"],
                )

    suspects = texts.mapInArrow(suspected, f"id {texts.schema['id'].dataType.simpleString()}, key binary")
    counted = suspects.groupBy("key").agg(F.count("*").alias("docs"), F.min("id").alias("first"))
    return write_table(counted.where(F.col("docs") >= least_docs).drop("docs"), "shared_lines"), suspects


def drop_shared_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_docs: int = 10,
    keep_first: bool = False,
    sent_bytes: int = SENT_BYTES,
) -> DataFrame:
    """Remove lines whose key is found in at least ``least_docs`` documents.

    A key is the line without white space at its ends, A-Z lower-cased; an
    empty key never counts as shared. With ``keep_first`` the document with the
    least id keeps its first such line. Returns the documents with the shortened text, ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced, all others
    stay. A null text is one empty line and comes back empty. Every row counts
    as a document of its own, also one that repeats another.
    """
    shared, suspects = shared_lines(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), least_docs)

    def shorten(raw: str | None, own: object, first: dict[bytes, object]) -> tuple[str, int, int]:
        keys, lines, left = line_keys(raw), (raw or "").split("\n"), set()
        kept = []
        for key, line in zip(keys, lines):
            if key not in first:
                kept.append(line)
            elif keep_first and first[key] == own and key not in left:
                left.add(key)
                kept.append(line)
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    columns = f"{text} string, n_lines long, n_dropped long"
    size = shared.agg(F.sum(F.length("key") + 16)).first()[0] or 0
    if size <= sent_bytes:
        sent = docs.sparkSession.sparkContext.broadcast({bytes(r["key"]): r["first"] for r in shared.collect()})

        def compute(texts: list, ids: list) -> list:
            return list(zip(*(shorten(t, i, sent.value) for t, i in zip(texts, ids))))

        return map_texts(docs, text, columns, compute, beside=[doc_id])

    by_doc = (
        suspects.join(shared, "key")
        .groupBy("id")
        .agg(F.collect_set(F.struct("key", "first")).alias("_shared_lines"))
    )

    def compute_joined(texts: list, ids: list, found: list) -> list:
        firsts = ({r["key"]: r["first"] for r in rows or []} for rows in found)
        return list(zip(*(shorten(t, i, first) for t, i, first in zip(texts, ids, firsts))))

    joined = docs.join(by_doc, docs[doc_id].eqNullSafe(by_doc["id"]), "left").drop(by_doc["id"])
    return map_texts(joined, text, columns, compute_joined, beside=[doc_id, "_shared_lines"]).drop("_shared_lines")
