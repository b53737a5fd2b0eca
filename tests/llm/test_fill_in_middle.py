"""Texts with their middle moved to the end against plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from journeyline.llm import fill_in_middle


def expected(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or form % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_plain_python_and_restore_the_text(spark):
    pick = random.Random(7)
    # Made-up texts with characters of one to four bytes; some hold a mark or parts of one.
    parts = ["a", " ", "é", "文", "\U0001f600", "́", "<", ">", "P", "<S", "P>"]
    rows = [(n, "".join(pick.choices(parts, k=pick.randint(0, 60)))) for n in range(2000)]
    rows += [(n, f"before<{mark}>after") for n, mark in enumerate("PSM", 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = fill_in_middle.with_gaps(docs).withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form")))
    texts, forms = dict(rows), set()
    for doc_id, *result, text in (tuple(r) for r in found.collect()):
        assert text == texts[doc_id]
        assert tuple(result) == expected(doc_id, text)
        forms.add(result[1])
    assert forms == {"plain", "psm", "spm"}


def test_odd_rows(odd_docs, no_docs):
    found = sorted(map(tuple, fill_in_middle.with_gaps(odd_docs).collect()), key=str)
    assert found == sorted(((r["doc_id"], *expected(r["doc_id"], r["text"] or "")) for r in odd_docs.collect()), key=str)
    assert fill_in_middle.with_gaps(no_docs).count() == 0
