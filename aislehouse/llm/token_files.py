"""Token ids of a corpus as flat binary files that training code can map into memory.

Each file holds the ids of consecutive documents as little-endian unsigned
integers, of 16 bits where the vocabulary allows it and else of 32. Beside it
lie a file of 64-bit offsets, one for each document and one for the end, and a
file of the documents' 64-bit ids. A file's ids come after those of all files
before it: the prefix sums over the files' totals give each one its base.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.llm.batches import slices
from aislehouse.llm.byte_tokens import ByteTokenizer
from aislehouse.llm.parts import PartTable, column, joined, spaced_parts, worker_table
from aislehouse.session import new_table_path
from aislehouse.sources.tables import write_table

INDEX = "ids_file string, offsets_file string, docs_file string, width long, first_doc long, docs long, tokens long"


def id_type(ids: int) -> str:
    """The smallest of the two stored types that holds so many ids."""
    return "<u2" if ids <= 1 << 16 else "<u4"


def _token_table(tokenizer_file: str, width: str) -> PartTable:
    """Encodes texts with a byte-level tokenizer of the tokenizers library."""
    tokenizer = ByteTokenizer(tokenizer_file)

    def encode(parts: list[str]) -> pa.Table:
        ids = tokenizer.encode(parts)
        return pa.table({"ids": pa.ListArray.from_arrays(ids.offsets, ids.values.to_numpy().astype(width))})

    return PartTable(lambda texts: spaced_parts(texts, led=False), encode)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all texts and write them in ascending order of their ids; returns the index of the files.

    A null text has only the end id; a null document id is stored as -1. A row
    of the index has the paths of one set of files (``ids_file``,
    ``offsets_file``, ``docs_file``), the bytes of an id (``width``), the least
    document id (``first_doc``), the numbers of ``docs`` and ``tokens``, and
    those of all files before it (``base_doc``, ``base_token``). A task that runs
    again writes new files, and the index names those of the run that counts.
    """
    from tokenizers import Tokenizer

    width = id_type(max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end + 1))
    folder = new_table_path(docs.sparkSession, "token_files")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{uuid.uuid4().hex}"
        numbers, sizes, sink = [], [], None
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                if sink is None:
                    encode = worker_table(f"{tokenizer_file} {width}", lambda: _token_table(tokenizer_file, width))
                    files, path = pafs.FileSystem.from_uri(name) if "://" in name else (pafs.LocalFileSystem(), name)
                    files.create_dir(path.rpartition("/")[0], recursive=True)
                    sink = files.open_output_stream(path + ".ids")
                rows, first = encode(part.column("text"))
                ids = joined(column(rows, "ids"), first)
                ends = ids.offsets.to_numpy()[1:]
                numbers.append(part.column("id").fill_null(-1).to_numpy(zero_copy_only=False))
                sizes.append(np.diff(ids.offsets.to_numpy()).astype(np.int64) + 1)
                sink.write(np.insert(ids.values.to_numpy(), ends, end).astype(width).tobytes())
        if sink is not None:
            sink.close()
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("<i8")
            numbers = np.concatenate(numbers).astype("<i8")
            for kind, values in (("offsets", offsets), ("docs", numbers)):
                with files.open_output_stream(f"{path}.{kind}") as out:
                    out.write(values.tobytes())
            row = [*(f"{name}.{kind}" for kind in ("ids", "offsets", "docs")), int(width[2]), numbers[0], len(numbers), offsets[-1]]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=INDEX.replace(",", "").split()[::2])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    written = write_table(
        rows.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, INDEX),
        "token_index",
    )
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumns(
        {f"base_{k}": F.coalesce(F.sum(f"{k}s").over(before), F.lit(0)) for k in ("doc", "token")}
    )


def open_file(name: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where it lies on a local or mounted disk, else read."""
    files, path = pafs.FileSystem.from_uri(name) if "://" in name else (pafs.LocalFileSystem(), name)
    if isinstance(files, pafs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with files.open_input_file(path) as source:
        return source.read_buffer()


def read_token_files(index: DataFrame) -> DataFrame:
    """Read the files back: for each document its id (``doc_id``), ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(open_file(row["ids_file"]), f"<u{row['width']}")
                offsets = np.frombuffer(open_file(row["offsets_file"]), "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(open_file(row["docs_file"]), "<i8")),
                        pa.array(offsets[:-1] + row["base_token"]),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = index.repartition("ids_file")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
