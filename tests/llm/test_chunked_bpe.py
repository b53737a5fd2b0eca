"""Chunk-wise encoding against the tokenizer itself."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from journeyline.llm import chunked_bpe


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(chunked_bpe.default_tokenizer())


def made_up_texts() -> list[str]:
    """Random texts: shared passages, long runs without a blank, marks that combine, special tokens and all kinds of white space."""
    pick = random.Random(5)
    shared = ["".join(pick.choices("abcdef  ,.", k=4000)) for _ in range(3)]
    odd = "abAB \n\t'sd019̧́eéİẛ̣\x1c\x85　가\U0001f600ﬁΣ.,!"
    texts = ["".join(pick.choices(odd, k=pick.randint(0, 3000))) for _ in range(100)]
    texts += ["".join(pick.choices(["<|endoftext|>", "<|startoftext|>", " ", "a", "'re", "\n"], k=400)) for _ in range(20)]
    texts += [pick.choice(shared)[pick.randint(0, 2000) :] + str(n) for n in range(60)]
    return [*texts, "x" * 20_000, " " * 5000, "文" * 5000, ""]


def test_ids_and_text_equal_the_tokenizers(spark, tokenizer):
    texts = made_up_texts()
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in chunked_bpe.recoded(docs).collect()}
    assert len(found) == len(texts) + 1 and found[-1]["ids"] == []
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert found[n]["ids"] == ids
        assert found[n]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_shared_chunks_are_encoded_once():
    codec = chunked_bpe.Codec(chunked_bpe.default_tokenizer())
    passage = " ".join(map(str, range(5000)))
    codec.encode([passage.encode()])
    chunks = len(codec.chunks)
    codec.encode([b"another beginning " + passage.encode()])
    assert len(codec.chunks) <= chunks + 2


def test_a_disagreeing_join_is_encoded_whole(tokenizer, monkeypatch):
    codec = chunked_bpe.Codec(chunked_bpe.default_tokenizer())
    monkeypatch.setattr(codec, "_disagreeing", lambda joins: {nth for nth, *_ in joins})
    text = " ".join(map(str, range(3000)))
    assert codec.encode([text.encode()])[0] == codec._whole(text)


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        chunked_bpe.Codec(chunked_bpe.default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k"))


def test_odd_rows(odd_docs, no_docs):
    found = chunked_bpe.recoded(odd_docs)
    assert found.columns == ["doc_id", "ids", "decoded"] and found.count() == odd_docs.count()
    assert chunked_bpe.recoded(no_docs).count() == 0
