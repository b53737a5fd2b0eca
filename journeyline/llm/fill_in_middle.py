"""Fill-in-the-middle: a text's middle moves to its end, so that a model learns to fill gaps.

Where a text is cut is given in code points, but texts are stored as UTF-8.
All texts of a batch are read as one run of 64-bit words. A few arithmetic
steps mark the bytes that end a code point, counting the marks of each word and
adding them up gives the code points before every word, and a search in these
sums finds the word that holds a cut. The byte within the word follows from the
running counts of its eight marks. No text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeyline.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Share of texts that are left as they are, and share of the others whose suffix comes first, in per cent.
PLAIN, SUFFIX_FIRST = 10, 20
#: Bytes of text cut together.
SLICE = 8 << 20

EACH, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class Units:
    """Places of code points in a run of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        # Word i has the bytes from 8i+1 on, since a byte ends a code point if the next one begins another.
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[: len(data)] = data
        after = padded[1:-7].view("<u8")
        inside = (after >> np.uint64(7)) & ~(after >> np.uint64(6)) & EACH  # bytes 10xxxxxx go on with a code point
        self.ends = inside ^ EACH
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count(self, place: np.ndarray) -> np.ndarray:
        """Code points that end before byte ``place``."""
        word, byte = np.divmod(place, 8)
        marks = self.ends[word] & ((np.uint64(1) << (np.uint64(8) * byte.astype(np.uint64))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(marks)

    def place(self, count: np.ndarray) -> np.ndarray:
        """The byte after the first ``count`` code points."""
        word = np.maximum(np.searchsorted(self.before, count, "left") - 1, 0)
        rank = (count - self.before[word]).astype(np.uint64)  # 1 to 8, or 0 at the very beginning
        running = self.ends[word] * EACH  # byte j: marks in bytes 0 to j
        reached = ((running | TOPS) - rank * EACH) & TOPS
        return np.where(count > 0, 8 * word + 8 - np.bitwise_count(reached) + 1, 0)


def _moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for whole in batches:
        for start, end in slices(whole.column("text"), SLICE):
            batch = whole.slice(start, end - start)
            texts = batch.column("text").to_pylist()
            ends = np.cumsum([0, *map(len, texts)])
            units = Units(np.frombuffer(b"".join(texts), np.uint8))
            first = units.count(ends)
            n = np.diff(first)
            one, two, form, order = (batch.column(c).to_numpy() for c in ("one", "two", "form", "order"))
            one, two = one % (n + 1), two % (n + 1)
            low, high = np.minimum(one, two), np.maximum(one, two)
            a, b = units.place(first[:-1] + low) - ends[:-1], units.place(first[:-1] + high) - ends[:-1]
            plain = [form_ >= 100 - PLAIN or not text or p in text or s in text or m in text for text, form_ in zip(texts, form)]
            kinds = ["plain" if left else "spm" if first_ < SUFFIX_FIRST else "psm" for left, first_ in zip(plain, order)]
            out = [
                text
                if kind == "plain"
                else b"".join((s, text[j:], p, text[:i], m, text[i:j]) if kind == "spm" else (p, text[:i], s, text[j:], m, text[i:j]))
                for text, kind, i, j in zip(texts, kinds, a.tolist(), b.tolist())
            ]
            chars = [pa.array(x, pa.int64(), mask=np.array(plain, bool)) for x in (low, high - low)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(kinds), *chars, pa.array(out, pa.binary())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four reproducible numbers below 2^32 for a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def with_gaps(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every text with its middle moved to the end.

    A text of ``n`` code points is cut at two places drawn from ``doc_id`` and
    ``seed``. ``form`` tells what ``output`` is: ``psm`` has prefix, suffix and
    middle in this order, each after its mark, ``spm`` begins with the suffix,
    and ``plain`` is the text itself. Texts that are empty, null or contain a
    mark are plain, and so is a share of the others. Columns: doc_id, n, form,
    ``prefix_chars`` and ``middle_chars`` (NULL if plain) and output. Rows with
    equal ``doc_id``, or none, are cut by the same draws; other columns aren't
    used.
    """
    one, two, form, order = draws(F.col("doc_id"), seed)
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
        one.alias("one"),
        two.alias("two"),
        (form % 100).alias("form"),
        (order % 100).alias("order"),
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    moved = rows.mapInArrow(_moved, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return moved.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``with_gaps`` made an output from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
