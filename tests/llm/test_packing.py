from __future__ import annotations

import os

import numpy as np

from journeyline.llm.packing import pack, sequences


def expected_ids(texts):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    return [[*reader.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_pieces_join_to_the_documents_and_fill_the_sequences(spark, odd_docs):
    docs = odd_docs.repartition(3)
    pieces = pack(docs, length=16).collect()
    found = {}
    for piece in sorted(pieces, key=lambda r: r["start"]):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"]
        found.setdefault((piece["doc_id"], piece["doc_tokens"]), []).append((piece["start"], ids))
    rows = docs.collect()
    for row, ids in zip(rows, expected_ids([r["text"] for r in rows])):
        copies = sum(r["doc_id"] == row["doc_id"] and r["text"] == row["text"] for r in rows)
        joined = [x for _, part in found[row["doc_id"], len(ids)] for x in part]
        assert len(joined) == copies * len(ids) and (copies > 1 or joined == ids)
    by_sequence = {}
    for piece in pieces:
        by_sequence.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 16 or sequence == len(by_sequence) - 1


def test_sequences_hold_whole_rows_of_tokens(odd_docs, no_docs):
    joined = sequences(pack(odd_docs, length=64)).orderBy("sequence_id").collect()
    assert {len(r["ids"]) for r in joined[:-1]} == {4 * 64}
    assert pack(no_docs).count() == 0
