"""Remove byte strings that an earlier document already has, found with a suffix array.

The array is sorted in two stages. Only suffixes that are smaller than the one
after them are sorted directly. The others follow from them: a scan over the
buckets of first bytes, in order, puts the suffix one byte before each sorted
one at the next free place of its own bucket. Suffixes that share their first
``LENGTH`` bytes are then neighbours, which adjacent common prefixes show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from journeyline.llm.repeats import covered, unpacked, with_repeats

LENGTH = 50
#: Bytes whose hash is an anchor.
GRAM = 16


def _rising(codes: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last one is not."""
    step = np.append(np.sign(np.diff(codes.astype(np.int32))), -1)
    change = np.where(step != 0, np.arange(len(codes)), len(codes))
    return step[np.minimum.accumulate(change[::-1])[::-1]] > 0


def sorted_suffixes(codes: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted suffixes in the order of their first ``length`` codes, and the 8-code words at all places.

    ``codes`` are below 256 and end with at least ``length`` + 8 zeros.
    """
    words = codes.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words << np.uint64(8 * width)) | np.append(words[width:], np.zeros(width, np.uint64))
    rising = _rising(codes)
    # A suffix that isn't rising needs those after it up to the next rising one.
    ahead = np.arange(len(codes))
    next_rising = np.minimum.accumulate(np.where(rising, ahead, len(codes) - 1)[::-1])[::-1]
    reach = np.zeros(len(codes) + 1, np.int64)
    np.add.at(reach, wanted, 1)
    np.add.at(reach, next_rising[wanted] + 1, -1)
    needed = np.cumsum(reach[:-1]) > 0

    direct = np.flatnonzero(needed & rising)
    keys = [words[np.minimum(direct + o, len(codes) - 1)] for o in range(0, length, 8)]
    direct = direct[np.lexsort(keys[::-1])]
    edges = np.searchsorted(codes[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[0].append(ahead[-1:])
    out = []

    def induce(places: np.ndarray) -> None:
        before = places[places > 0] - 1
        before = before[needed[before] & ~rising[before]]
        first = codes[before]
        order = np.argsort(first, kind="stable")
        before, counts = before[order], np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for code in np.flatnonzero(counts).tolist():
            waiting[code].append(before[ends[code] - counts[code] : ends[code]])

    for code in range(256):
        while waiting[code]:  # suffixes that begin with a run of this code come in several waves
            wave = waiting[code].pop(0)
            out.append(wave)
            induce(wave)
        own = direct[edges[code] : edges[code + 1]]
        out.append(own)
        induce(own)
    return np.concatenate(out), words


def _search(length: int):
    def run(block: pa.Table) -> pa.Table:
        if not len(block):
            return block.select(["key", "start", "stop"])
        passages = block["passage"].to_pylist()
        sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        # Bytes of UTF-8 are below 248, so each can be one higher and 0 ends a passage.
        codes = np.frombuffer(b"\xff".join([*passages, b"\xff" * (length + 8)]), np.uint8) + np.uint8(1)
        begins = np.cumsum(sizes + 1) - sizes - 1
        windows = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        owner = np.full(len(codes), -1)
        wanted = begins[row] + nth
        owner[wanted] = row
        places, words = sorted_suffixes(codes, wanted, length)
        places = places[owner[places] >= 0]
        offsets = [*range(0, length - 7, 8), length - 8]
        common = np.logical_and.reduce([words[places[1:] + o] == words[places[:-1] + o] for o in offsets])
        runs = np.flatnonzero(np.concatenate([[True], ~common])) if len(places) else np.empty(0, np.int64)
        doc = block["doc"].to_numpy()[owner[places]]
        earliest = np.repeat(np.minimum.reduceat(doc, runs), np.diff(np.append(runs, len(places)))) if len(places) else doc
        gone = np.sort(places[doc > earliest])
        # Windows in a row make one span.
        new = np.flatnonzero(np.concatenate([[True], (np.diff(gone) > 1) | (np.diff(owner[gone]) > 0)])) if len(gone) else gone
        last = np.append(new[1:], len(gone)) - 1 if len(gone) else gone
        row = owner[gone[new]]
        shift = block["start"].to_numpy()[row] - begins[row]
        return pa.table({"key": block["key"].take(pa.array(row)), "start": gone[new] + shift, "stop": gone[last] + shift + length})

    return run


def _cleaned(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(unpacked(batch.column("packed"))):
                gone = covered(batch.column("spans")[i].values, len(text), length)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(text), len(text) - len(kept), spans, kept))
            sizes, removed, spans, kept = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every document.

    A byte goes if a string of ``length`` bytes around it also starts in a
    document with a smaller doc_id. Texts are judged as they came in, so what
    one document loses still counts against later ones. Null texts are empty.
    Documents with a null doc_id come after all others; rows with the same
    doc_id never count against each other.
    """
    rows = with_repeats(docs, False, length, GRAM, _search(length))
    return rows.mapInArrow(_cleaned(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
