"""Encoding and decoding texts, with each shared chunk encoded once.

Texts are cut where a rolling hash of the bytes before is small, so equal
passages give equal chunks wherever they stand. A chunk that any earlier text
had is not encoded again, and a new one is put together from its words. A cut
can go through a word: such words are joined and encoded again between their
neighbours, and count only if the neighbours' ids agree with what the chunks
have. If they don't, the tokenizer encodes the text as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.llm.batches import slices

#: Mean length of a chunk in bytes, and the bytes before a cut that decide on it.
CHUNK, WINDOW = 1024, 16
#: Words and bytes of chunks that a task remembers; when there are more it starts afresh.
WORDS, CHUNK_BYTES = 800_000, 48 << 20
#: Bytes of text encoded together, and words in one call of the tokenizer.
SLICE, TOGETHER = 2 << 20, 64


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Chunk(NamedTuple):
    """A chunk's first and last word, which a cut may have shortened, and what lies between."""

    first: bytes
    last: bytes | None
    ids: bytes
    second: bytes
    last_but_one: bytes


def chunks(text: bytes, mean: int = CHUNK) -> list[bytes]:
    """``text`` cut after every place where the hash of the last ``WINDOW`` bytes is small."""
    hashes = (np.frombuffer(text, np.uint8) + np.uint32(1)) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> np.uint32(15)
    width, factor = 1, 0x85EBCA6B
    while width < WINDOW and width < len(text):
        hashes[width:] = hashes[width:] + hashes[:-width] * np.uint32(factor)
        width, factor = 2 * width, factor * factor % 2**32
    ends = np.flatnonzero(hashes < np.uint32(2**32 // mean)) + 1
    places = [0, *ends[ends < len(text)].tolist(), len(text)]
    return [text[a:b] for a, b in zip(places, places[1:])]


class Codec:
    """A tokenizer that remembers chunks and words.

    Made for tokenizers that drop white space, so that no token depends on what
    lies beyond a blank; others are refused.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._whole("a b\nc ") != b"".join(map(self._whole, "abc")):
            raise ValueError(f"{path}: the tokenizer keeps white space")
        self.words: dict[bytes, bytes] = {b"": b""}
        self.chunks: dict[bytes, Chunk] = {}
        self.held = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode words not seen before, many in one call, and tell their ids apart by their places."""
        fresh = list(set(words) - self.words.keys())
        groups = [fresh[i : i + TOGETHER] for i in range(0, len(fresh), TOGETHER)]
        texts = [[word.decode("utf-8", "replace") for word in group] for group in groups]
        for group, text, found in zip(groups, texts, self.tokenizer.encode_batch([" ".join(t) for t in texts], add_special_tokens=False)):
            ends = np.cumsum([len(word) + 1 for word in text])
            places = np.array([start for start, _ in found.offsets], np.int64)
            last = 4 * np.searchsorted(places, ends)
            ids = np.array(found.ids, "<u4").tobytes()
            self.words.update((word, ids[a:b]) for word, a, b in zip(group, [0, *last.tolist()], last.tolist()))

    def _remember(self, parts: Iterable[bytes]) -> None:
        split = {part: part.replace(b"\n", b" ").split(b" ") for part in set(parts) - self.chunks.keys()}
        self._learn(word for words in split.values() for word in words[1:-1])
        for part, words in split.items():
            ids = b"".join(map(self.words.__getitem__, words[1:-1]))
            inner = words[1:-1] or [b""]
            self.chunks[part] = Chunk(words[0], words[-1] if len(words) > 1 else None, ids, inner[0], inner[-1])
            self.held += len(part) + len(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.words) > WORDS:
            self.words = {b"": b""}
        if self.held > CHUNK_BYTES:
            self.chunks, self.held = {}, 0
        cut = [chunks(text) for text in texts]
        self._remember(part for parts in cut for part in parts)
        laid, joins = [], []
        for nth, parts in enumerate(cut):
            pieces, word, before = [], [], b""  # words at even places, ids at odd ones
            for chunk in map(self.chunks.__getitem__, parts):
                word.append(chunk.first)
                if chunk.last is not None:
                    pieces += (b"".join(word), chunk.ids)
                    if len(word) > 1:
                        joins.append((nth, before, pieces[-2], chunk.second))
                    word, before = [chunk.last], chunk.last_but_one
            pieces.append(b"".join(word))
            if len(word) > 1:
                joins.append((nth, before, pieces[-1], b""))
            laid.append(pieces)
        self._learn(word for pieces in laid for word in pieces[::2])
        self._learn(word for _, *near in joins for word in near)
        out = []
        for pieces in laid:
            pieces[::2] = map(self.words.__getitem__, pieces[::2])
            out.append(b"".join(pieces))
        for nth in self._disagreeing(joins):
            out[nth] = self._whole(texts[nth].decode("utf-8", "replace"))
        return out

    def _disagreeing(self, joins: list[tuple[int, bytes, bytes, bytes]]) -> set[int]:
        """Texts with a joined word that, encoded with its neighbours, gives other ids than by itself."""
        around = [b" ".join(near).decode("utf-8", "replace") for _, *near in joins]
        again = self.tokenizer.encode_batch_fast(around, add_special_tokens=False)
        return {
            nth
            for (nth, *near), found in zip(joins, again)
            if np.array(found.ids, "<u4").tobytes() != b"".join(map(self.words.__getitem__, near))
        }

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for, special tokens included."""
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """One codec for each Python worker, shared by its tasks."""
    return Codec(path)


def _ids(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))]))


def recoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (token ids of the text) and ``decoded`` (the text they stand for) of every document.

    The ids are those the tokenizer gives without special tokens of its own;
    special tokens written in a text get their ids. A null text counts as
    empty and has no ids. Repeated rows give repeated results, an empty table
    gives none, and other columns aren't used. A text is held whole, so the
    longest must fit a task's memory some ten times.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(path)
        for batch in batches:
            texts = batch.column("text")
            for start, end in slices(texts, SLICE):
                rows = [text or b"" for text in texts[start:end].to_pylist()]
                distinct = list(dict.fromkeys(rows))
                found = dict(zip(distinct, known.encode(distinct)))
                words = {text: known.decode(ids) for text, ids in found.items()}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], _ids([found[t] for t in rows]), pa.array([words[t] for t in rows], pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
