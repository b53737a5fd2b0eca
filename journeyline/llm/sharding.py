"""Reproducible shuffle of a table into shards, computable from row numbers.

Rows are numbered 0..n-1 in sorted order. A keyed Feistel network permutes the
numbers; the permuted number gives the shard (remainder) and the slot in it
(quotient). Nothing but the seed and the row count is needed to tell where a
row went, or which row stands in a slot.

The network works on pairs (left, right) of a grid of ``a x b >= n`` cells with
``a`` close to the square root of n. A number that lands on one of the fewer
than ``a`` surplus cells is permuted again until it is below n (cycle walking).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeyline.llm.storage import stored

ROUNDS = 6
#: Steps of a cycle walk. With a grid side below this a walk always ends in time; for larger grids the chance of so many surplus cells in a row is under n ** -15.
WALK = 32
_PART_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def grid(n: int) -> tuple[int, int]:
    """Sides a <= b of the smallest near-square grid with at least n cells."""
    a = max(1, math.isqrt(n))
    return a, -(-n // a) or 1


def _div(x: Column, by: int) -> Column:
    return F.call_function("div", x, F.lit(by).cast("long"))


def _noise(half: Column, turn: Column, seed: int, modulus: Column) -> Column:
    return F.pmod(F.xxhash64(half, turn, F.lit(seed).cast("long")), modulus)


def _forward(x: Column, a: int, b: int, seed: int) -> Column:
    def turn(state: Column, i: Column) -> Column:
        side = F.when(i % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        mixed = (state["left"] + _noise(state["right"], i, seed, side)) % side
        return F.struct(state["right"].alias("left"), mixed.alias("right"))

    start = F.struct((x % a).alias("left"), _div(x, a).alias("right"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(turns, start, turn, lambda s: s["right"] * a + s["left"])


def _backward(x: Column, a: int, b: int, seed: int) -> Column:
    def turn(state: Column, i: Column) -> Column:
        side = F.when(i % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        return F.struct(
            F.pmod(state["right"] - _noise(state["left"], i, seed, side), side).alias("left"), state["left"].alias("right")
        )

    start = F.struct((x % a).alias("left"), _div(x, a).alias("right"))
    turns = F.array(*[F.lit(i) for i in reversed(range(ROUNDS))])
    return F.aggregate(turns, start, turn, lambda s: s["right"] * a + s["left"])


def _walked(x: Column, n: int, step) -> Column:
    def again(value: Column, _: Column) -> Column:
        return F.when(value < n, value).otherwise(step(value))

    end = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), step(x), again)
    return F.when(end < n, end).otherwise(F.raise_error(F.lit("a cycle walk did not end")).cast("long"))


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place in 0..n-1 that row ``number`` is shuffled to."""
    a, b = grid(n)
    return _walked(number.cast("long"), n, lambda x: _forward(x, a, b, seed))


def unpermuted(place: Column, n: int, seed: int) -> Column:
    """The number of the row that is shuffled to ``place``."""
    a, b = grid(n)
    return _walked(place.cast("long"), n, lambda x: _backward(x, a, b, seed))


def numbered(rows: DataFrame, by: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Rows with their number 0..n-1 in the order of ``by``, and n.

    Rows are sorted in ranges and stored; one count for each range then gives
    its first number. Rows that tie in ``by`` are ordered by a hash of all
    columns, and only equal rows can swap places. Nulls come first.
    """
    order = [F.col(c) for c in by] + [F.xxhash64(*[F.col(c) for c in rows.columns])]
    place = F.monotonically_increasing_id()
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    packed = packed.select(F.struct(*[F.col(c) for c in packed.columns]).alias("row"), place.alias("place"))
    packed = stored(packed, "numbered")
    part = F.shiftright("place", _PART_BITS)
    counts = packed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("count"))
    first, n = {}, 0
    for part_id, count in sorted(counts.collect()):  # one row for each partition
        first[part_id], n = n, n + count
    starts = rows.sparkSession.createDataFrame(list(first.items()), "part long, first long")
    inside = F.col("place").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    out = packed.withColumn("part", part).join(F.broadcast(starts), "part")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c != name]
    return out.select(*kept, (F.col("first") + inside).alias(name)), n


def shards(rows: DataFrame, by: list[str], count: int, seed: int = 0) -> DataFrame:
    """Rows with ``shard`` (0..count-1) and ``slot`` (0.. without gaps in each shard).

    The counts of two shards differ by one at most, however the rows are
    distributed. ``by`` names the columns whose order numbers the rows. Input
    columns named ``shard`` or ``slot`` are replaced. An empty table gives an
    empty table.
    """
    out, n = numbered(rows.drop("shard", "slot"), by, "_place")
    out = out.withColumn("_place", permuted(F.col("_place"), max(n, 1), seed))
    shard = (F.col("_place") % count).cast("int")
    return out.withColumns({"shard": shard, "slot": _div(F.col("_place"), count)}).drop("_place")
