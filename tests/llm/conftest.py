from __future__ import annotations

import pytest

#: Rows with what corpora hold besides clean text: nulls, empty and blank texts, ties, repeats, other scripts.
ODD_ROWS = [
    (1, "one two three four five six seven eight nine ten"),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (None, "one two three four five six seven eight nine ten"),
    (5, "word"),
    (5, "word"),
    (6, "日本語の文章 и русский текст über alles \U0001f600"),
    (7, "long " * 30_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with further columns whose names operators may use themselves."""
    rows = [(doc_id, text, "en", "src", len(text or ""), 0, "x", "y") for doc_id, text in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard int, start string, text_hash string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
