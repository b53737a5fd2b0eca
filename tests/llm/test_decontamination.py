from __future__ import annotations

import random
from itertools import combinations

from journeyline.llm import decontamination


def test_leaks_are_found_also_with_replaced_words(spark, odd_docs, no_docs):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    some = lambda n: pick.choices(words, k=n)
    items = [(i, some(pick.randint(15, 50))) for i in range(30)]
    docs, leaked = [], {}
    for doc_id in range(200):
        text = some(pick.randint(0, 80))
        if doc_id % 4 == 0:
            item_id, item = pick.choice(items)
            copy = list(item)
            for at in range(pick.randint(3, 7), len(copy), 8):  # every eighth word is another one
                copy[at] = "other"
            text, leaked[doc_id] = text + copy + some(5), [item_id]
        docs.append((doc_id, " ".join(text).upper() if doc_id % 8 == 0 else " \n".join(text)))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(98, None), (99, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r["item_ids"] for r in decontamination.contaminated(rows, benchmark).collect()}
    assert found == leaked
    kept = decontamination.decontaminated(rows, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(range(200)) - set(leaked)
    assert decontamination.decontaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.contaminated(no_docs, benchmark).count() == 0
    assert decontamination.contaminated(rows, benchmark.limit(0)).count() == 0


def test_short_passages_are_found_at_every_word_and_for_every_item(spark):
    docs, due = [], {}
    items = [(size, [f"w{size}n{i}" for i in range(size)]) for size in (8, 10, 13, 15)] + [(None, [f"none{i}" for i in range(9)])]
    for item_id, item in items:
        size = min(len(item), decontamination.OVERLAP)
        spare = int(size * (1 - decontamination.SHARE) + 1e-9)
        for before in (0, 1):
            for places in combinations(range(size), spare):
                copy = [f"x{i}" if i in places else w for i, w in enumerate(item[:size])]
                due[len(docs)] = [item_id] if item_id else []
                docs.append((len(docs), " ".join(["before"] * before + copy + ["after"])))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    assert {r["doc_id"]: r["item_ids"] for r in decontamination.contaminated(rows, benchmark).collect()} == due
