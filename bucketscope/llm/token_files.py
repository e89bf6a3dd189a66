"""Binary files of token ids that readers can open at any document.

A file is a row of independent zstandard frames followed by a seek table. A frame holds the ids of some
consecutive documents as little-endian 32-bit integers; the table names, for each frame, its place, size,
checksum and documents, so a reader fetches and decompresses only the frames it needs. The last 16 bytes
are the table's compressed size, its CRC-32 and a format mark.

Files are written under names of their own per attempt. A file counts once the table of files that
``write_token_files`` returns lists it, so leftovers of failed or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketscope.llm.packing import END_ID, vocabulary
from bucketscope.llm.tables import read_documents, written
from bucketscope.llm.tokens import tokenizer_at
from bucketscope.llm.words import slices
from bucketscope.session import scratch_dir

MARK = b"TOKSEEK1"
FRAME_IDS = 1 << 18
_TAIL = struct.Struct("<II8s")


class TokenFileWriter:
    """Appends documents to an open binary stream, in frames of about ``frame_ids`` ids."""

    def __init__(self, stream, frame_ids: int = FRAME_IDS):
        self.stream, self.frame_ids, self.place, self.frames = stream, frame_ids, 0, []
        self.documents: list[tuple[int, int]] = []
        self.held: list[bytes] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.held.append(ids.astype("<u4").tobytes())
        self.documents.append((doc_id, len(ids)))
        self.waiting += len(ids)
        if self.waiting >= self.frame_ids:
            self.flush()

    def flush(self) -> None:
        if self.documents:
            raw = b"".join(self.held)
            packed = zstandard.compress(raw, 3)
            self.stream.write(packed)
            self.frames.append((self.place, len(packed), zlib.crc32(raw), self.documents))
            self.place += len(packed)
            self.documents, self.held, self.waiting = [], [], 0

    def finish(self) -> None:
        self.flush()
        parts = [struct.pack("<I", len(self.frames))]
        for place, size, checksum, documents in self.frames:
            parts.append(struct.pack("<QIII", place, size, checksum, len(documents)))
            parts.append(np.array(documents, dtype="<i8").tobytes())
        table = zstandard.compress(b"".join(parts), 3)
        self.stream.write(table + _TAIL.pack(len(table), zlib.crc32(table), MARK))


class TokenFileReader:
    """Reads a token file from a seekable stream; only the frames asked for are fetched."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - _TAIL.size)
        length, checksum, mark = _TAIL.unpack(stream.read(_TAIL.size))
        if mark != MARK:
            raise ValueError("not a token file")
        stream.seek(size - _TAIL.size - length)
        packed = stream.read(length)
        if zlib.crc32(packed) != checksum:
            raise ValueError("the seek table is damaged")
        table, at = zstandard.decompress(packed), 4
        self.frames = []
        for _ in range(struct.unpack_from("<I", table)[0]):
            *frame, count = struct.unpack_from("<QIII", table, at)
            documents = np.frombuffer(table, dtype="<i8", count=2 * count, offset=at + 20).reshape(-1, 2)
            self.frames.append((*frame, documents))
            at += 20 + 16 * count

    def frame(self, number: int) -> Iterator[tuple[int, np.ndarray]]:
        """The documents of one frame: id and token ids."""
        place, size, checksum, documents = self.frames[number]
        self.stream.seek(place)
        raw = zstandard.decompress(self.stream.read(size))
        if zlib.crc32(raw) != checksum:
            raise ValueError(f"frame {number} is damaged")
        ids, ends = np.frombuffer(raw, dtype="<u4"), np.cumsum(documents[:, 1])
        for (doc_id, count), end in zip(documents.tolist(), ends.tolist()):
            yield doc_id, ids[end - count : end]

    def document(self, doc_id: int) -> np.ndarray:
        """The token ids of one document, from its frame alone."""
        for number, frame in enumerate(self.frames):
            if (frame[3][:, 0] == doc_id).any():
                return next(ids for found, ids in self.frame(number) if found == doc_id)
        raise KeyError(doc_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, parts: int | None = None) -> DataFrame:
    """Encode ``docs`` and write one file per range of ``doc_id``; returns the table of files.

    The table has ``path``, ``size``, ``first_doc``, ``documents``, ``tokens`` and ``start``, the number of
    ids in all files before. ``folder`` is a URI that every executor can write to. A null text is written
    as the end id alone; rows that share a ``doc_id`` lie next to each other, one entry per row.
    """
    order = docs.select(F.col("doc_id").cast("long"), "text")
    order = order.repartitionByRange(parts, "doc_id") if parts else order.repartitionByRange("doc_id")

    def write(batches):
        encoder, stream = tokenizer_at(tokenizer), None
        first_doc, documents, tokens = None, 0, 0
        for batch in (part for whole in batches for part in slices(whole)):
            if stream is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path, recursive=True)
                path = f"{path}/{uuid.uuid4().hex}.tok"
                stream = store.open_output_stream(path)
                writer, first_doc = TokenFileWriter(stream), batch.column("doc_id")[0].as_py()
            ids, first = encoder.encode(batch.column("text"), end_id)
            for number, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                writer.add(doc_id, ids[first[number] : first[number + 1]])
            documents, tokens = documents + batch.num_rows, tokens + len(ids)
        if stream is not None:
            writer.finish()
            stream.close()
            row = {"name": path.rpartition("/")[2], "size": store.get_file_info(path).size, "first_doc": first_doc}
            yield pa.RecordBatch.from_pylist([row | {"documents": documents, "tokens": tokens}])

    schema = "name string, size long, first_doc long, documents long, tokens long"
    files = written(order.sortWithinPartitions("doc_id").mapInArrow(write, schema), "token-files")
    earlier = Window.orderBy("first_doc", "name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    start = F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).cast("long")
    return files.select(F.concat(F.lit(f"{folder}/"), "name").alias("path"), "size", "first_doc", "documents", "tokens", start.alias("start"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read the files of a table of files back: one row per document, with its place among all ids."""

    def read(batches):
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(file["path"])
            start = file["start"]
            with store.open_input_file(path) as stream:
                reader = TokenFileReader(stream, file["size"])
                for number in range(len(reader.frames)):
                    found = list(reader.frame(number))
                    counts = np.array([len(ids) for _, ids in found], dtype=np.int64)
                    columns = {
                        "doc_id": [doc_id for doc_id, _ in found],
                        "start": start + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "ids_crc32": [zlib.crc32(ids) for _, ids in found],
                    }
                    if with_ids:
                        columns["ids"] = pa.array([ids.astype(np.int32) for _, ids in found], pa.list_(pa.int32()))
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # a number of partitions of its own, as adaptive execution would join these few small rows into one task
    return files.select("path", "size", "start").repartition(max(1, files.count())).mapInArrow(read, schema)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list what the files hold."""
    folder = scratch_dir(spark, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files = write_token_files(read_documents(spark, data_dir), folder, vocabulary())
    return read_token_files(files, with_ids=False)
