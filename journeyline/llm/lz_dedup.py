"""Remove runs of words that occur earlier in the corpus, by relative Lempel-Ziv parsing.

A reference block indexes where each window of ``LENGTH`` words first occurred.
Passages are read in corpus order and factored greedily: at a window that the
index knows, the factor is extended as far as the earlier text goes on alike.
Parsing resumes at the first window that leaves the factor, so windows across
the border of two factors are looked up as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from journeyline.llm.repeats import covered, unpacked, with_repeats

LENGTH = 20
#: Words whose hash is an anchor.
GRAM = 4


def factors(words: list[bytes], index: dict[tuple[bytes, ...], tuple[list[bytes], int]], length: int) -> Iterator[tuple[int, int]]:
    """Start and stop of each factor of ``words`` that is in ``index``; windows that aren't are added."""
    at = 0
    while at + length <= len(words):
        window = tuple(words[at : at + length])
        earlier, place = index.setdefault(window, (words, at))
        if earlier is words and place == at:
            at += 1
            continue
        size = length
        while at + size < len(words) and place + size < len(earlier) and words[at + size] == earlier[place + size]:
            size += 1
        yield at, at + size
        at += size - length + 1


def _search(length: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([(c, "ascending") for c in ("anchor", "doc", "start", "key")])
        index, last, rows, starts, stops = {}, None, [], [], []
        columns = (block[c].to_pylist() for c in ("anchor", "doc", "start", "key", "passage"))
        for row, (*place, passage) in enumerate(zip(*columns)):
            if place == last:
                continue  # a row that the table holds twice
            if last is None or place[0] != last[0]:  # equal windows have equal anchors
                index = {}
            last, start = place, place[2]
            for s, e in factors(passage.split(b" "), index, length):
                rows.append(row)
                starts.append(start + s)
                stops.append(start + e)
        return pa.table({"key": block["key"].take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()), "stop": pa.array(stops, pa.int64())})

    return run


def _cleaned(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for i, text in enumerate(unpacked(batch.column("packed"))):
                words = text.split()
                gone = covered(batch.column("spans")[i].values, len(words), length)
                left = [w for w, out in zip(words, gone.tolist()) if not out] if gone.any() else words
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_words, n_removed and the ``kept`` words (UTF-8, one space between them) of every document.

    A word goes if ``length`` consecutive words around it also start earlier: in
    a document with a smaller doc_id, or further up in the same one. Texts are
    judged as they came in. Words are what stands between ASCII white space;
    null texts have none. Documents with a null doc_id come after all others.
    Equal rows keep the same words; different texts under one doc_id are read
    like one document, by the place of their words.
    """
    rows = with_repeats(docs, True, length, GRAM, _search(length))
    return rows.mapInArrow(_cleaned(length), "doc_id long, n_words long, n_removed long, kept binary")
