"""Drawing the documents that look most like a target: importance resampling by hashed word runs.

Each batch's distinct words go into an Aho-Corasick automaton, bounded by
delimiters so that only whole words match. A word's payload leads to its CRC-32
and length, from which those of any run of adjacent words follow. Runs are
counted in buckets over the corpus and over the target texts. The more a
document's buckets are those of the target, the likelier it is drawn.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.llm.batches import map_texts
from aislehouse.sources.tables import write_table

BUCKETS = 10_000
SLICE = 8 << 20
# Every byte as itself, A-Z in lower case, and other ASCII characters than letters and digits as a space.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Longer words are matched by a number in their place, since an automaton has a node for each byte.
_LONG = re.compile(rb"[^ ]{65,}")


def _zeros_table(n: int) -> np.ndarray:
    """What a CRC-32 becomes after ``n`` zero bytes, for each value of each of its four bytes."""
    zeros = bytes(n)
    bits = [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for byte in range(4):
        for bit in range(8):
            table[byte, np.arange(256) >> bit & 1 == 1] ^= np.uint32(bits[8 * byte + bit])
    return table


def joined_crc(first: np.ndarray, second: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two byte strings in a row, from both and the length of the second."""
    first = first.astype(np.uint32)
    for bit in range(int(length.max(initial=0)).bit_length()):
        table, on = _zeros_table(1 << bit), length >> bit & 1 == 1
        part = first[on]
        first[on] = table[0, part & 255] ^ table[1, part >> 8 & 255] ^ table[2, part >> 16 & 255] ^ table[3, part >> 24]
    return first ^ np.asarray(second, np.uint32)


def hashed_runs(texts: Sequence[str | None], most_words: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of 1 to ``most_words`` words, each text's first position in them, and its number of words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    import ahocorasick

    long: dict[bytes, int] = {}
    raw = [(text or "").encode("utf-8", "surrogatepass").translate(_FOLDED) for text in texts]
    raw = [_LONG.sub(lambda m: b"\1%d" % long.setdefault(m[0], len(long)), text) for text in raw]
    scanned = [f" {text.decode('latin-1')} " for text in raw]
    words = list({word for text in raw for word in text.split(b" ")} - {b""})
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", i)
    automaton.make_automaton()
    numbers = [b"\1%d" % i for i in long.values()]
    whole = dict(zip(numbers, long))
    words = [whole.get(word, word) for word in words]
    crc = np.array([zlib.crc32(word) for word in words], np.uint32)
    length = np.array([len(word) for word in words], np.int64)

    found = [np.array([i for _, i in automaton.iter(text)] if words else [], np.int64) for text in scanned]
    n_words = np.array([len(x) for x in found], np.int64)
    word, text = np.concatenate([*found, np.zeros(0, np.int64)]), np.repeat(np.arange(len(found)), n_words)
    run, runs, owners = crc[word], [crc[word]], [text]
    space = zlib.crc32(b" ")
    for n in range(1, min(most_words, len(word))):
        inside = text[n:] == text[:-n]
        run = joined_crc(run[:-1], space, np.ones(len(word) - n, np.int64))
        run = joined_crc(run, crc[word[n:]], length[word[n:]])
        runs.append(run[inside])
        owners.append(text[n:][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(runs)[order] % np.uint32(buckets), np.searchsorted(owner[order], np.arange(len(found) + 1)), n_words


def with_buckets(docs: DataFrame, text: str = "text", most_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Add ``buckets``, those of all word runs of a text, and ``n_words``; a null or empty text has none."""

    def compute(texts: Sequence[str | None]) -> list:
        found, first, n_words = hashed_runs(texts, most_words, buckets)
        return [pa.ListArray.from_arrays(first.astype(np.int32), found.astype(np.int32)), n_words]

    return map_texts(docs, text, "buckets array<int>, n_words long", compute, limit=SLICE)


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all rows; tasks add up their own before that."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.toLocalIterator():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a bucket speaks for the target: 1000 times the log ratio of its smoothed shares, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def numbered(rows: DataFrame, *order: object) -> DataFrame:
    """Sort rows over all partitions and add ``rank``, from 1 on; no task gets more than its range of them."""
    placed = write_table(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    # The upper bits of a place are its partition, the lower 33 the row's number in it.
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = placed.withColumn("part", part).join(F.broadcast(parts), "part")
    return ranked.withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    most_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document by its likeness to the target texts, and draw ``percent`` of those with enough words.

    Returns a row per document: its id, ``n_features`` (word runs), ``weight``
    (sum of its buckets' gains), ``score`` (the weight and Gumbel noise, fixed by
    seed and id) and ``rank`` among the drawn ones, else null. The highest scores
    are drawn, which is sampling without replacement with chances that follow the
    weights. Documents without words weigh 0. Null ids score null and are never
    drawn; rows that repeat an id have the same noise.
    """
    kept = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = write_table(with_buckets(kept, "text", most_words, buckets).drop("text"), "word_runs")
    wanted = bucket_counts(with_buckets(target.select(F.col(text).alias("text")), "text", most_words, buckets), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(found, buckets), wanted))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sizes = np.diff(lists.offsets.to_numpy())
            sums = np.concatenate([[0], np.cumsum(gains.value[lists.flatten().to_numpy(zero_copy_only=False)])])
            ends = np.cumsum(sizes)
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes.astype(np.int64)), pa.array(sums[ends] - sums[ends - sizes])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / (1 << 32))))
    scored = found.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")
    scored = scored.withColumn("score", F.col("weight") + noise)
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    ranked = numbered(scored.withColumn("able", able), F.desc("able"), F.desc("score"), "doc_id", "weight", "n_features")
    drawn = ranked.where("able").count() * percent // 100
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("able") & (F.col("rank") <= drawn), F.col("rank")).alias("rank")
    )
