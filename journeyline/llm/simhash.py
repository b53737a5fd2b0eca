"""SimHash fingerprints and the groups of documents whose fingerprints are close.

Fingerprints are compared by a self-join of binary tries. Pairs of nodes are
walked down together; the bits in which their paths differ add up, and a pair
whose sum exceeds the budget is dropped with everything below it.

To share the work, the 64 bits are cut into one more band than bits may differ.
Two close fingerprints agree in a whole band, so for each band there is a trie
that begins with it, and the subtrees below the band are joined only with
themselves, each in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from journeyline.llm.components import components, contracted
from journeyline.llm.storage import stored

BITS = 64
SEED = 42
#: Node pairs of at most this many fingerprint pairs are compared one by one.
LEAF = 64
#: Node pairs walked at once, and fingerprints of a subtree that go to one task.
FRONTIER, TILE = 1 << 18, 1 << 17


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits of the hashes of all runs of ``words`` words, ASCII letters in lower case.

    Words are what stands between ASCII white space. A text with fewer words
    counts as one run, and a text without words has the fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = (ends - np.fromiter(map(len, found), np.int64, len(found)) - 1).tolist()
    ends = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends)], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and ``print``, the fingerprint as a signed 64-bit number, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, words) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return found.mapInArrow(run, "doc_id long, print long")


def close_pairs(values: np.ndarray, first_bit: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of links between sorted, distinct values that agree in the bits above ``first_bit``.

    Values that differ in at most ``budget`` bits are linked, or joined by a
    chain of links where a whole node is that close together.
    """
    one = np.uint64(1)
    tops = np.flatnonzero(np.diff(values >> np.uint64(first_bit), prepend=~(values[:1] >> np.uint64(first_bit))))
    ends = np.append(tops[1:], len(values))
    stack = [(first_bit, np.stack([tops, ends, tops, ends, np.zeros_like(tops)], axis=1))]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes) > FRONTIER:
            stack += [(bit, half) for half in np.array_split(nodes, 2)]
            continue
        a0, a1, b0, b1, errors = nodes.T
        same = a0 == b0
        whole = same & (bit <= budget) & (a1 - a0 > 1)
        if whole.any():
            inner = np.concatenate([np.arange(s, e - 1) for s, e in zip(a0[whole], a1[whole])])
            yield values[inner], values[inner + 1]
        small = ~whole & ((a1 - a0) * (b1 - b0) <= LEAF)
        if small.any():
            sizes = ((a1 - a0) * (b1 - b0))[small]
            row = np.repeat(np.flatnonzero(small), sizes)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            width = (b1 - b0)[row]
            x, y = a0[row] + nth // width, b0[row] + nth % width
            near = (x < y) & (np.bitwise_count(values[x] ^ values[y]) <= budget)
            yield values[x[near]], values[y[near]]
        nodes = nodes[~whole & ~small]
        if not len(nodes):
            continue
        bit -= 1
        a0, a1, b0, b1, errors = nodes.T
        same = a0 == b0
        high = (values >> np.uint64(bit)) & one
        ones = np.concatenate([[0], np.cumsum(high.astype(np.int64))])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        below = [
            np.stack([a0, am, b0, bm, errors], axis=1),
            np.stack([am, a1, bm, b1, errors], axis=1),
            np.stack([a0, am, bm, b1, errors + 1], axis=1),
            np.stack([am, a1, b0, bm, errors + 1], axis=1)[~same],
        ]
        nodes = np.concatenate(below)
        stack.append((bit, nodes[(nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2]) & (nodes[:, 4] <= budget)]))


def _turned(values: np.ndarray, by: int) -> np.ndarray:
    by %= BITS
    return values if not by else (values << np.uint64(by)) | (values >> np.uint64(BITS - by))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (two fingerprints a row) that connect all distinct ``print`` values within ``distance`` bits.

    Not every close pair is listed, but any close pair is connected. A subtree
    with more than ``TILE`` fingerprints is cut into tiles, and each pair of
    tiles is joined in a task of its own.
    """
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", BITS - e).bitwiseAND(F.lit((1 << e - s) - 1).cast("long")).alias("top"))
        for i, (s, e) in enumerate(zip(edges, edges[1:]))
    ])
    rows = prints.select("print", F.inline(bands))
    tiles = F.ceil(F.count(F.lit(1)) / TILE).cast("int")
    large = rows.groupBy("band", "top").agg(tiles.alias("tiles")).where("tiles > 1")
    rows = rows.join(large, ["band", "top"], "left")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda i: F.struct(F.least(own, i).alias("i"), F.greatest(own, i).alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    rows = rows.select("print", "band", "top", F.explode(F.coalesce(others, alone)).alias("tile"))
    # Small subtrees share a task: their number follows the number of fingerprints.
    groups = max(1, prints.count() // TILE)
    task = F.when(F.col("tile.j") > 0, F.xxhash64("top", "tile")).otherwise(F.pmod(F.xxhash64("top"), F.lit(groups)))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        band = int(key[0])
        values = np.sort(_turned(group["print"].to_numpy().view(np.uint64), edges[band]))
        found = [(np.empty(0, np.uint64),) * 2]
        for pair in close_pairs(values, BITS - (edges[band + 1] - edges[band]), distance):
            found.append(pair)
            if sum(len(x[0]) for x in found) > 4 * FRONTIER:
                found = [contracted(*map(np.concatenate, zip(*found)))]
        a, b = contracted(*map(np.concatenate, zip(*found)))
        return pd.DataFrame({c: _turned(x, BITS - edges[band]).view(np.int64) for c, x in (("a", a), ("b", b))})

    return rows.withColumn("task", task).groupBy("band", "task").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links reach. Null and
    empty texts have the fingerprint 0 and are linked like any other. Rows with
    a null doc_id get their group's smallest doc_id, or null if it has none.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = components(links(firsts.select("print"), distance)).withColumnRenamed("node", "print")
    grouped = firsts.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    members = grouped.join(least, "component").select("print", "component_id")
    hex_digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(members, "print").select("doc_id", hex_digits.alias("fingerprint"), "component_id")
