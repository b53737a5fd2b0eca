"""Columns that the jobs derive from what the operators return, on the small sample."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from journeyline.llm import chunked_bpe, jobs
from journeyline.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, data_dir, "documents").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_shards(spark, data_dir, texts):
    rows = jobs.shard_places(spark, data_dir).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    counts = Counter(r["shard"] for r in rows)
    assert {r["law"] for r in rows} == {"rows"} and max(counts.values()) - min(counts[s] for s in range(40)) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, n) for s in range(40) for n in range(counts[s])]


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    found = Counter()
    for r in pieces:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[r["doc_id"]])) == (r["length"], r["ids_crc32"], r["doc_tokens"])
        found[r["doc_id"]] += r["length"]
    assert found == {i: len(x) for i, x in ids.items()}


def test_toxicity_scores(spark, data_dir, texts):
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_token_and_gap_digests(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(chunked_bpe.default_tokenizer())
    for r in jobs.token_digests(spark, data_dir).collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
    gapped = jobs.gapped_documents(spark, data_dir).collect()
    assert {r["doc_id"]: (r["n"], r["restored_sha256"]) for r in gapped} == {i: (len(t), sha256(t)) for i, t in texts.items()}


@pytest.mark.parametrize(("job", "size"), [(jobs.without_repeated_bytes, "n_bytes"), (jobs.without_repeated_words, "n_words")])
def test_untouched_documents_keep_their_digest(spark, data_dir, texts, job, size):
    rows = job(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r[size] == (len(text.encode()) if size == "n_bytes" else len(text.encode().split()))
        if not r["n_removed"]:
            assert r["kept_sha256"] == sha256(text if size == "n_bytes" else b" ".join(text.encode().split()).decode())
