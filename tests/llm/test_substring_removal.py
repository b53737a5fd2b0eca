from __future__ import annotations

import random

import numpy as np
import pytest

from journeyline.llm import lz_dedup, repeats, suffix_dedup


def kept_bytes(rows, length):
    """Compare every window with every earlier document."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + length)}
        seen |= set(windows)
        spans = sum(j - 1 not in gone for j in gone)
        out[doc_id] = (len(data), len(gone), spans, bytes(b for j, b in enumerate(data) if j not in gone))
    return out


def kept_words(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            gone |= set(range(i, i + length)) if window in seen else set()
            seen.add(window)
        out[doc_id] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of many lengths, with runs, periods and copies among them."""
    pick = random.Random(5)
    words = ["a", "ab", "the", "of", "né", "stone", "x" * 60, "и", "日本"]
    some = lambda n: " ".join(pick.choices(words, k=n))
    passages = [some(pick.randint(5, 60)) for _ in range(12)] + ["a" * 120, "ab" * 70, "of " * 40]
    texts = [some(pick.randint(0, 30)) + " " + pick.choice(passages) + pick.choice(["", "\n", " "]) + some(pick.randint(0, 9)) + pick.choice(passages) for _ in range(120)]
    texts += texts[:15] + ["", None, "a" * 49, "a" * 50, "a" * 51, "one two", " \t"]
    pick.shuffle(texts)
    return [(7 * i + 3, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module", params=["one block", "many blocks"])
def docs(request, spark, rows):
    kept = repeats.BLOCK_BYTES
    repeats.BLOCK_BYTES = kept if request.param == "one block" else 2_000
    yield spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    repeats.BLOCK_BYTES = kept


def test_suffixes_are_in_order():
    text = b"banana bandana " * 20 + b"aaaaaaaaaaab" * 9 + b"zzzz"
    codes = np.frombuffer(text + b"\xff" * 58, np.uint8) + np.uint8(1)
    wanted = np.arange(len(text))
    places, _ = suffix_dedup.sorted_suffixes(codes, wanted, 50)
    places = places[places < len(text)]
    data = codes.tobytes()
    assert sorted(places.tolist()) == wanted.tolist()
    heads = [data[p : p + 50] for p in places]
    assert heads == sorted(heads)


def test_repeated_bytes_go(docs, rows):
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in suffix_dedup.without_repeats(docs).collect()}
    assert found == kept_bytes(rows, 50)


def test_repeated_words_go(docs, rows):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in lz_dedup.without_repeats(docs).collect()}
    assert found == kept_words(rows, 20)


def test_a_copy_beside_a_variant_does_not_hide_the_original(spark):
    pick = random.Random(6)
    some = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    shared = some(60)
    original, variant = f"{some(20)} {shared} {some(20)}", f"{some(20)} {shared} {some(20)}"
    rows = [(1, original), (2, original), (3, variant)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    assert [len(part) for part in docs.rdd.glom().collect()] == [1, 2]
    assert {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.without_repeats(docs).collect()} == {k: v[-1] for k, v in kept_bytes(rows, 50).items()}
    assert {r["doc_id"]: bytes(r["kept"]) for r in lz_dedup.without_repeats(docs).collect()} == {k: v[-1] for k, v in kept_words(rows, 20).items()}


def test_copies_may_stand_before_their_originals(spark, rows):
    docs = spark.createDataFrame(sorted(rows, reverse=True, key=lambda r: r[0]), "doc_id long, text string").coalesce(1)
    assert {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.without_repeats(docs).collect()} == {k: v[-1] for k, v in kept_bytes(rows, 50).items()}
    assert {r["doc_id"]: bytes(r["kept"]) for r in lz_dedup.without_repeats(docs).collect()} == {k: v[-1] for k, v in kept_words(rows, 20).items()}


def test_odd_rows_are_all_returned(odd_docs, no_docs):
    for module in (suffix_dedup, lz_dedup):
        found = module.without_repeats(odd_docs).collect()
        assert len(found) == odd_docs.count()
        copies = [bytes(r["kept"]) for r in found if r["doc_id"] == 5]
        assert copies == [b"word", b"word"]
        assert module.without_repeats(no_docs).count() == 0
