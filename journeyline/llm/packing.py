"""Concatenate and cut: documents become token sequences of one length.

All documents' tokens form one long stream that is cut every ``length`` tokens,
so only the last sequence can be short. A document's place in the stream is its
place in its partition plus the tokens of all partitions before: one pass
encodes and totals, the second adds the totals up and cuts.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeyline.llm.storage import stored

#: Split pattern of the byte-level vocabularies, with possessive quantifiers for speed.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LENGTH = 2048
END_ID = 1


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def encoder(path: str):
    """The encoder of a rank file; special tokens in a text are ordinary text."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encoded(vocabulary: str, end_id: int, kind: str):
    width = array(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, at, part = encoder(vocabulary).encode_ordinary, 0, TaskContext.get().partitionId()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            seen = {text: array(kind, [*encode(text or ""), end_id]).tobytes() for text in set(texts)}
            ids = [seen[text] for text in texts]
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // width
            ends = at + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part)), pa.array(ends - counts), pa.array(counts), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "place", "doc_tokens", "ids"],
            )
            at = int(ends[-1]) if len(ends) else at

    return run


def _cut(length: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column("first").to_numpy()
            count = batch.column("doc_tokens").to_numpy()
            ids = batch.column("ids")
            pieces = (first + count - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + nth
            begin = np.maximum(first[row], sequence * length)
            end = np.minimum(first[row] + count[row], (sequence + 1) * length)
            start = begin - first[row]
            numbers = [np.frombuffer(x.as_buffer(), kind).astype("<u4") for x in ids]
            cut = [numbers[r][s:e].tobytes() for r, s, e in zip(row, start, start + end - begin)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start, end - begin, count[row], sequence, begin % length)), pa.array(cut, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. Each
    document ends with ``end_id``, so an empty or null text still is one token.
    Columns: doc_id, ``start`` (the document's tokens before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` (little-endian 32-bit). Repeated rows are packed as often as they
    occur; an empty table gives no pieces.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary = vocabulary or default_vocabulary()
    kind = "H" if max(encoder(vocabulary).max_token_value, end_id) < 1 << 16 else "I"  # stored in 2 or 4 bytes
    encoded = found.mapInArrow(
        _encoded(vocabulary, end_id, kind), "doc_id long, part long, place long, doc_tokens long, ids binary"
    )
    encoded = stored(encoded, "encoded")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))  # one row for each partition
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part")
    placed = placed.select("doc_id", (F.col("base") + F.col("place")).alias("first"), "doc_tokens", "ids")
    return placed.mapInArrow(
        _cut(length, kind), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ``ids`` joined in order, and the doc_ids they hold."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = pieces.groupBy("sequence_id").agg(inside.alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return joined.select("sequence_id", ids.alias("ids"), F.col("pieces.doc_id").alias("doc_ids"))
