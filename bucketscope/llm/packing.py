"""Packing documents into training sequences without padding or mixing documents.

Each document's token ids are cut into pieces whose lengths are powers of two: as many full-length pieces
as fit, then one piece for each binary digit of the rest. A piece is a sequence of its own, and sequences
of one length form a bucket, from which batches of equal shape are drawn. No sequence crosses documents.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.tables import read_documents
from bucketscope.llm.tokens import tokenizer_at
from bucketscope.llm.words import slices, spread

END_ID = 1
MAX_TOKENS = 2048


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges of the given lengths into powers of two, longest first: owner, start and length of each piece."""
    sizes = 1 << np.arange(longest.bit_length())[::-1]
    counts = np.concatenate([lengths[:, None] // longest, (lengths[:, None] % longest // sizes[1:]) % 2], axis=1)
    owner, size = np.divmod(np.repeat(np.arange(counts.size), counts.ravel()), len(sizes))
    size = sizes[size]
    before = np.cumsum(size) - size
    starts = before - (np.cumsum(lengths) - lengths)[owner]
    return owner, starts, size


def pack(
    docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """One row per sequence: its place in its document, its length bucket and, unless left out, its token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or blank text is the end id
    alone. ``max_tokens`` is a power of two. Repeated documents are packed once per row. ``sequence_id`` is
    unique; ``offset`` is 0, since a sequence holds one piece. Nothing is shuffled.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def cut(batches):
        encoder = tokenizer_at(tokenizer)
        for batch in (part for whole in batches for part in slices(whole)):
            ids, first = encoder.encode(batch.column("text"), end_id)
            totals = np.diff(first)
            owner, starts, lengths = binary_pieces(totals, max_tokens)
            data = memoryview(ids.astype("<u4").tobytes())
            begins = (first[owner] + starts) * 4
            sums = [zlib.crc32(data[b:e]) for b, e in zip(begins.tolist(), (begins + lengths * 4).tolist())]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "start": starts,
                "length": lengths,
                "ids_crc32": np.array(sums, dtype=np.int64),
                "doc_tokens": totals[owner],
            }
            if with_ids:
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids[spread(begins // 4, lengths)].astype(np.int32))
            yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema + ", ids array<int>" * with_ids)
    return pieces.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
            "bucket": F.log2("length").cast("int"),
        }
    )


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens went, with a checksum of each sequence's ids."""
    return pack(read_documents(spark, data_dir), vocabulary(), with_ids=False)
