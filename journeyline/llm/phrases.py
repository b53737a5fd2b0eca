"""Lempel-Ziv phrase fingerprints: how much two texts would help to compress each other.

A text's words are parsed into the phrases an LZ78 compressor would put in its
dictionary: each is the longest phrase seen so far plus one word. Texts that
share passages share phrases. The fingerprint is a minimum-hash signature of
the phrase set, and the share of equal places estimates the sets' Jaccard
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

#: Places of a signature, a byte each; 0 stands for no phrase.
PLACES = 256
#: Longer words are read in pieces of this many characters, so text without spaces has phrases too.
PIECE = 16
#: Rows whose texts are held as Python strings at a time.
ROWS_AT_ONCE = 64


def _words(text: str) -> list[str]:
    words = text.split()
    if len(text) > PIECE and max(map(len, words), default=0) > PIECE:
        words = [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)]
    return words


class Parse:
    """A dictionary of phrases that grows with the text read: (phrase so far, next word) -> hash of the phrase."""

    def __init__(self):
        self.known: dict[tuple[int, str], int] = {}
        self.phrase = 0

    def read(self, text: str) -> Parse:
        """Go on with ``text``, which starts and ends between words."""
        known, phrase = self.known, self.phrase
        for word in _words(text):
            longer = known.get((phrase, word))
            if longer is None:
                known[phrase, word] = xxh64_intdigest(word.encode("utf-8", "surrogatepass"), phrase)
                phrase = 0
            else:
                phrase = longer
        self.phrase = phrase
        return self


def signature(parse: Parse) -> np.ndarray:
    """The smallest phrase hash in each of ``PLACES`` equal ranges, shortened to 1..255."""
    hashes = np.sort(np.fromiter(parse.known.values(), np.uint64, len(parse.known)))
    place = (hashes >> np.uint64(56)).astype(np.int64)
    least = np.flatnonzero(np.diff(place, prepend=-1))
    out = np.zeros(PLACES, np.uint8)
    out[place[least]] = 1 + hashes[least] % np.uint64(255)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without words are alike."""
    used = int(np.count_nonzero(a | b))
    return float(np.count_nonzero((a == b) & (a > 0)) / used) if used else 1.0


def compared(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with fingerprints in place of the texts, and how alike each of ``others`` is to ``text``.

    ``text`` and ``others`` name string columns; the likeness of column x is
    added as ``near_x``. Null texts count as empty. Further columns stay as they are.
    """
    read = [text, *others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, np.ndarray] = {}  # rows next to each other often share texts
        for batch in batches:
            signed = []
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                for texts in zip(*(some.column(c).to_pylist() for c in read)):
                    texts = [t or "" for t in texts]
                    recent = {t: recent[t] if t in recent else signature(Parse().read(t)) for t in texts}
                    signed.append([recent[t] for t in texts])
            columns = {c: batch.column(c) for c in batch.schema.names}
            for i, c in enumerate(read):
                columns[c] = pa.array([signs[i].tobytes().hex() for signs in signed], pa.string())
            for i, c in enumerate(others, 1):
                columns[f"near_{c}"] = pa.array([likeness(signs[0], signs[i]) for signs in signed], pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    near = [T.StructField(f"near_{c}", T.DoubleType()) for c in others]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *near]))
