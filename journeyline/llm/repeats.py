"""Passages of a corpus that may occur more than once, brought together for an exact search.

Both kinds of substring removal look for windows of a fixed number of symbols
(bytes or words). Anchors narrow the search: only windows whose anchor occurs
again can repeat. The text around such anchors is sent to the block that all
equal anchors go to, and what the search in a block finds returns to the
documents as spans. Texts travel compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from journeyline.llm.anchors import anchor_positions, mixed
from journeyline.llm.storage import stored

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
#: Bytes of text for each block of the exact search.
BLOCK_BYTES = 2_000_000
#: Bytes of text worked on at once; numbers about each byte take some twenty times that.
CHUNK_BYTES = 1_500_000
#: Sorts after every document with an id.
LAST = (1 << 63) - 1

SPANS = "key long, start long, stop long"
#: Stands for the end of any text.
END = 1 << 60


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Symbols:
    """The symbols of several texts in a row: a hash of each, where it lies in ``data`` and where texts begin."""

    def __init__(self, texts: list[bytes], words: bool):
        if words:
            texts = [b" ".join(text.split()) for text in texts]
            self.data = b" ".join(text for text in texts if text)
            raw = np.frombuffer(self.data, np.uint8)
            gaps = np.flatnonzero(raw == 32)
            self.start = np.concatenate([[0], gaps + 1]) if self.data else np.empty(0, np.int64)
            self.stop = np.append(gaps, len(raw)) if self.data else self.start
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
            inverse = _powers(pow(_BASE, -1, 1 << 64), len(raw) + 1)
            self.codes = mixed((sums[self.stop] - sums[self.start]) * inverse[self.start])
            counts = [text.count(b" ") + 1 if text else 0 for text in texts]
        else:
            self.data = b"".join(texts)
            self.codes = _BYTES[np.frombuffer(self.data, np.uint8)]
            self.start = np.arange(len(self.data))
            self.stop = self.start + 1
            counts = [len(text) for text in texts]
        self.first = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])

    def anchors(self, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, hash and text of each anchor."""
        position, hashes = anchor_positions(self.codes, length, gram)
        text = np.searchsorted(self.first, position, side="right") - 1
        inside = position + gram <= self.first[text + 1]
        return position[inside], hashes[inside], text[inside]


def _keys() -> list[Column]:
    """``key`` of a document and its text, and ``doc``, the document's rank."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(doc_id, text).alias("key"), F.coalesce(doc_id, F.lit(LAST)).alias("doc"), text.alias("text")]


def _packed(docs: DataFrame) -> DataFrame:
    """``key``, ``doc`` and the compressed text of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [pack(text.encode("utf-8", "surrogatepass")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc"), pa.array(packed, pa.binary())], names=["key", "doc", "packed"])

    # Without nulls both joins with the texts read one and the same exchange.
    schema = T.StructType([T.StructField(c, t, False) for c, t in (("key", T.LongType()), ("doc", T.LongType()), ("packed", T.BinaryType()))])
    return docs.select(*_keys()).mapInArrow(run, schema)


def _copies(docs: DataFrame) -> DataFrame:
    """Keys of the documents whose whole text an earlier document has."""
    rows = docs.select(*_keys()).select("key", "doc", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    firsts = rows.groupBy("hash", "size").agg(F.min("doc").alias("first"))
    return rows.join(firsts, ["hash", "size"]).where("doc > first").select("key").distinct()


def unpacked(column: pa.Array) -> list[bytes]:
    read = zstandard.ZstdDecompressor().decompress
    return [read(x) for x in column.to_pylist()]


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in ``column``, or one row if that is longer."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        edges = np.flatnonzero(np.diff(total // size, prepend=0, append=-1))
        begin = 0
        for end in edges.tolist():
            if end > begin:
                yield batch.slice(begin, end - begin)
            begin = end


def _repeated_anchors(docs: DataFrame, words: bool, length: int, gram: int) -> DataFrame:
    """``key`` and the ``places`` of the anchors that occur in several texts, or for words again in their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            # Of equal texts the one with the smallest doc stays: the others are copies, which nothing else is compared with.
            texts, last_first = batch.column("text").to_pylist(), np.argsort(batch.column("doc").to_numpy(), kind="stable")[::-1]
            firsts = {texts[i]: i for i in last_first.tolist()}
            batch = batch.take(pa.array(sorted(firsts.values()), pa.int64()))
            symbols = Symbols([x.encode("utf-8", "surrogatepass") for x in batch.column("text").to_pylist()], words)
            position, hashes, text = symbols.anchors(length, gram)
            anchor = (hashes >> np.uint64(16)).view(np.int64)
            # Of an anchor that several of these texts share one row meets the rest of the corpus; the others go anywhere.
            order = np.lexsort((text, anchor))
            first = np.flatnonzero(np.diff(anchor[order], prepend=-1))
            sizes = np.diff(np.append(first, len(anchor)))
            shared = (text[order[first]] != text[order[first + sizes - 1]]) | (words & (sizes > 1))
            more, again = np.empty(len(anchor), bool), np.empty(len(anchor), bool)
            more[order] = again[order] = np.repeat(shared, sizes)
            again[order[first]] = False
            to = np.where(again, -1 - np.arange(len(anchor)), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(to), *(batch.column(c).take(pa.array(text)) for c in ("key", "hash")), pa.array((position - symbols.first[text]).astype(np.int32)), pa.array(more)],
                names=["anchor", "key", "hash", "place", "more"],
            )

    rows = docs.select(*_keys()).select("key", "doc", F.xxhash64("text").alias("hash"), "text")
    rows = rows.mapInArrow(run, "anchor long, key long, hash long, place int, more boolean")
    equal = Window.partitionBy("anchor")
    found = rows.withColumn("more", F.max("more").over(equal) | (F.min("hash").over(equal) != F.max("hash").over(equal))).where("more")
    return found.groupBy("key").agg(F.collect_set("place").alias("places"))


def _reach(position: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the windows that each anchor stands for: those where it is the leftmost smallest."""
    low, high = position - width + 1, position.copy()
    for side in (-1, 1):
        open_ = np.arange(len(position))
        step = 1
        while len(open_):
            other = open_ + side * step
            open_, other = open_[(other >= 0) & (other < len(position))], other[(other >= 0) & (other < len(position))]
            near = np.abs(position[other] - position[open_]) < width
            open_, other = open_[near], other[near]
            if side < 0:
                stops = hashes[other] <= hashes[open_]
                low[open_[stops]] = np.maximum(low[open_[stops]], position[other[stops]] + 1)
            else:
                stops = hashes[other] < hashes[open_]
                high[open_[stops]] = np.minimum(high[open_[stops]], position[other[stops]] - width)
            open_ = open_[~stops]
            step += 1
    return low, high


def _in_earlier(passages: list[bytes], docs: np.ndarray) -> np.ndarray:
    """True where a document before has the whole passage."""
    known, first = np.zeros(len(passages), bool), {}
    for i in np.argsort(docs, kind="stable").tolist():
        known[i] = first.setdefault(passages[i], docs[i]) != docs[i]
    return known


def with_repeats(docs: DataFrame, words: bool, length: int, gram: int, search: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """doc_id, ``packed`` text and ``spans`` (start, stop: in symbols) of what ``search`` finds repeated.

    ``search`` gets a block of passages (``passage``, ``doc``, ``key``, ``place`` of
    its first symbol) and returns rows of ``SPANS``. All occurrences of a window
    are in one block, but for copies of a passage that a batch of documents
    already holds in an earlier document: their spans are known and pass through.
    Whole copies of earlier texts are one span and are not searched.
    """
    width = length - gram + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "packed", CHUNK_BYTES // 2):
            symbols = Symbols(unpacked(batch.column("packed")), words)
            position, hashes, text = symbols.anchors(length, gram)
            places = batch.column("places")
            counts = np.diff(places.offsets.to_numpy())
            wanted = symbols.first[np.repeat(np.arange(len(counts)), counts)] + places.flatten().to_numpy()
            low, high = _reach(position, hashes, width)
            low, high = np.maximum(low, symbols.first[text]), np.minimum(high, symbols.first[text + 1] - length)
            take = np.isin(position, wanted) & (low <= high)
            low, high, hashes, text = low[take], high[take] + length, hashes[take], text[take]
            start, stop = symbols.start[low], symbols.stop[high - 1]
            doc = batch.column("doc").to_numpy()[text]
            passages = [symbols.data[s:e] for s, e in zip(start.tolist(), stop.tolist())]
            passages = pa.array(passages, pa.binary(), mask=_in_earlier(passages, doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), passages, pa.array(doc), batch.column("key").take(pa.array(text)), pa.array(low - symbols.first[text]), pa.array(high - symbols.first[text])],
                names=["anchor", "passage", "doc", "key", "start", "stop"],
            )

    def block(table: pa.Table) -> pa.Table:
        passages = table["passage"].to_pylist()
        known = pc.is_null(table["passage"]).to_numpy() | _in_earlier(passages, table["doc"].to_numpy())
        rest = search(table.filter(pa.array(~known)))
        return pa.concat_tables([table.filter(pa.array(known)).select(["key", "start", "stop"]), rest])

    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    texts, copies = _packed(docs), _copies(docs)
    # Stored, so that the shuffled anchors, the largest part, can go before passages are sent.
    anchors = stored(_repeated_anchors(docs, words, length, gram).join(copies, "key", "left_anti"), "anchors")
    rows = texts.join(anchors, "key").select("key", "doc", "packed", "places")
    rows = rows.mapInArrow(run, "anchor long, passage binary, doc long, key long, start long, stop long")
    rows = rows.withColumn("block", F.pmod("anchor", F.lit(total // BLOCK_BYTES + 1)))
    found = rows.groupBy("block").applyInArrow(block, SPANS)
    found = found.union(copies.select("key", F.lit(0).cast("long"), F.lit(END)))
    spans = found.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    doc_id = F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id")
    return texts.join(spans, "key", "left").select(doc_id, "packed", "spans")


def covered(spans: pa.Array | None, size: int, length: int) -> np.ndarray:
    """True for each of ``size`` symbols that a span covers; texts shorter than a window have no spans."""
    edges = np.zeros(size + 1, np.int64)
    if spans is not None and size >= length:
        np.add.at(edges, spans.field("start").to_numpy(), 1)
        np.add.at(edges, np.minimum(spans.field("stop").to_numpy(), size), -1)
    return np.cumsum(edges[:-1]) > 0
