"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products of integer vectors and must be exact, but fast matrix
products use 32-bit floats, which hold integers up to 2^24 only. So the vectors
are multiplied modulo several small primes, each product small enough to be
exact, and the scores are put together from the remainders. As many primes are
taken as the longest vector needs.

Anchors are taken in blocks of bounded size, and each block meets all rows in
two passes: the first finds the best rows of the anchor's label, the second the
best others below their scores. A task keeps only the few best rows for each
anchor, and a window picks the first of what all tasks found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeyline.llm.storage import stored

#: Anchors sent to all tasks at once, anchors and rows multiplied at once, and dimensions between two reductions.
BLOCK, TILE, DIMENSIONS = 8192, (256, 4096), 256
#: Scores must stay below this, so that putting them together fits 64 bits.
LARGEST = 2**52


def primes(bound: int) -> list[int]:
    """Large enough small primes: products of remainders stay exact, and their own product exceeds ``2 * bound``."""
    found, product = [], 1
    candidate = 2 * isqrt(2**24 // DIMENSIONS)
    while product <= 2 * bound:
        candidate -= 1
        if all(candidate % k for k in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
    return found


def remainders(vectors: np.ndarray, moduli: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, as 32-bit floats around zero."""
    halves = [(m, m // 2) for m in moduli]
    return [((vectors + half) % m - half).astype(np.float32) for m, half in halves]


def products(left: list[np.ndarray], right: list[np.ndarray], moduli: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all rows of ``right``, from their remainders."""
    score, scale = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, m in zip(left, right, moduli):
        parts = range(0, a.shape[1], DIMENSIONS)
        found = sum(((a[:, i : i + DIMENSIONS] @ b[:, i : i + DIMENSIONS].T).astype(np.int64) for i in parts), np.int64(0))
        # The score so far is right modulo the primes before; add what makes it right for this one too.
        score += scale * ((found - score) * pow(scale, -1, m) % m)
        scale *= m
    return np.where(score > scale // 2, score - scale, score)


class Best:
    """The best candidates of each query that a task has seen, and the score that new ones must reach."""

    def __init__(self, queries: tuple[int, int], count: int):
        self.count, self.rows = count, np.zeros((3, 0), np.int64)
        self.floor = np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, candidate: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, candidate, score])], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0], "left")
        self.rows = rows[:, place < self.count]
        query, _, score = rows[:, place == self.count - 1]
        self.floor.flat[query] = score


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """A matrix of the vectors; short ones end with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def _scan(sent, moduli: list[int], width: int, count: int, same_label: bool) -> Callable:
    """A task that finds, for each anchor and range of scores, the best ``count`` rows in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = sent.value
        left = remainders(vectors, moduli)
        tiles = [slice(a, a + TILE[0]) for a in range(0, len(ids), TILE[0])]
        kept = [Best(low[tile].shape, count) for tile in tiles]
        for batch in batches:
            for at in range(0, len(batch), TILE[1]):
                part = batch.slice(at, TILE[1])
                id_, label = (part.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                right = remainders(_vectors(part.column("vector"), width), moduli)
                for tile, found in zip(tiles, kept):
                    scores = products([x[tile] for x in left], right, moduli)
                    fits = (labels[tile, None] == label) == same_label
                    fits &= ids[tile, None] != id_
                    least, most = np.maximum(low[tile], found.floor), high[tile]
                    fits &= (scores >= least.min(1, keepdims=True)) & (scores <= most.max(1, keepdims=True))
                    row, column = np.nonzero(fits)
                    score, candidate = scores[row, column], id_[column]
                    ranges = [(score >= least[row, nth]) & (score <= most[row, nth]) for nth in range(low.shape[1])]
                    query = np.concatenate([row[inside] * low.shape[1] + nth for nth, inside in enumerate(ranges)])
                    found.add(query, *(np.concatenate([x[inside] for inside in ranges]) for x in (candidate, score)))
        for tile, found in zip(tiles, kept):
            query, candidate, score = found.rows
            row, nth = np.divmod(query, low.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[tile][row], nth, candidate, score)], names=["anchor_id", "nth", "candidate_id", "score"]
            )

    return run


FOUND = "anchor_id long, nth long, candidate_id long, score long"


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` candidates of each query, numbered from 1."""
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "candidate_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and each of its first ``positives`` positives.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (array of long); anchors
    are the rows for which the column ``is_anchor`` holds. An anchor's positives
    are the other rows of its label with the highest scores. Negatives have
    another label and between ``least`` and ``most`` per cent of the positive's
    score. Equal scores are ordered by ``vec_id``.

    Rows with a NULL in one of the three columns take no part. Vectors shorter
    than the longest count as ending with zeros. A repeated row is found as
    often as it occurs, but never as a positive of its own copy, and of anchors
    with one ``vec_id`` the one with the smallest label and vector counts. An
    empty table gives no rows; other columns aren't used. Vectors so long that a
    score could reach 2^52 are refused.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = stored(rows.dropna(subset=["vec_id", "label", "vector"]).where(~F.exists("vector", F.isnull)), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, width = rows.agg(F.max(square), F.max(F.size("vector"))).first()
    if (longest or 0) >= LARGEST:
        raise ValueError("the vectors are too long for exact scores")
    moduli = primes(int(longest or 0) + 1)
    chosen = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(chosen.select("vec_id", "row.*"), "anchors").toLocalIterator()
    candidates, parts = rows.select("vec_id", "label", "vector"), []
    while block := list(islice(anchors, BLOCK)):
        ids = np.array([r["vec_id"] for r in block], np.int64)
        vectors = np.array([[*r["vector"], *[0] * (width - len(r["vector"]))] for r in block], np.int64).reshape(len(block), width)
        labels = np.array([r["label"] for r in block])

        def scan(low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> DataFrame:
            sent = spark.sparkContext.broadcast((ids, labels, vectors, low, high))
            found = candidates.mapInArrow(_scan(sent, moduli, width, count, same_label), FOUND)
            found = stored(_first(found, count), "best")
            sent.destroy()
            return found

        any_score = np.full((len(block), 1), LARGEST)
        close = scan(-any_score, any_score, positives, True)
        low, high = np.ones((len(block), positives), np.int64), np.zeros((len(block), positives), np.int64)
        place = {id_: nth for nth, id_ in enumerate(ids.tolist())}
        for r in close.toLocalIterator():
            at = place[r["anchor_id"]], r["rank"] - 1
            low[at], high[at] = -(-least * r["score"] // 100), most * r["score"] // 100
        hard = scan(low, high, negatives, False)
        parts.append(
            close.select("anchor_id", (F.col("rank") - 1).cast("long").alias("nth"), F.col("candidate_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(hard, ["anchor_id", "nth"])
            .select("anchor_id", "positive_id", "rank", F.col("candidate_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def quantised(vector: Column, scale: int = 256) -> Column:
    """A vector in whole steps of ``1 / scale``, rounded down; NULL if a component is missing or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def for_embeddings(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of an embedding table (vec_id, embedding, label); each ``every``-th ``vec_id`` is an anchor."""
    rows = embeddings.select("vec_id", "label", quantised(F.col("embedding")).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % every == 0)
