"""Find documents that hold passages of a benchmark, also with some words replaced.

A seed mask picks some of the words in a short span and ignores the others, so
the hash of the picked words survives replacements elsewhere in the span. All
spans of the benchmark and of the documents are hashed under each mask. Where hashes meet, document and benchmark item are laid over each
other at that offset and their words compared one by one.

Only Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeyline.llm.storage import small_side, stored

SPAN = 8
#: Places of the picked words in a span.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 6), (0, 3, 4, 5, 7))
#: Items shorter than ``OVERLAP`` hold few spans; one mask more finds them wherever words are replaced.
SHORT_MASKS = (*MASKS, (1, 4, 5, 6, 7))
#: A leak is this many words in a row (or a whole shorter item) of which this share is equal.
OVERLAP, SHARE = 13, 0.8


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def _seeds(hashes: Column, masks: tuple) -> Column:
    """Hashes under each mask of all spans, mask after mask for each span."""
    starts = F.when(F.size(hashes) >= SPAN, F.sequence(F.lit(0), F.size(hashes) - SPAN))
    under = lambda i: F.array(*[F.xxhash64(F.lit(k), *[hashes[i + o] for o in mask]) for k, mask in enumerate(masks)])
    return F.flatten(F.transform(starts, under))


def _text_key() -> list[Column]:
    return [F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("text_bytes")]


def _spans(rows: DataFrame, masks: tuple) -> DataFrame:
    kept = [c for c in rows.columns if c != "hashes"]
    place = F.floor(F.col("n") / len(masks)).cast("int")
    return rows.select(*kept, F.posexplode(_seeds(F.col("hashes"), masks)).alias("n", "seed")).select(*kept, "seed", place.alias("place"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each distinct text of ``docs`` and benchmark item that overlap.

    Columns: text_hash and text_bytes (which name the text), item_id, ``place``
    (first word of the overlap in the document) and ``equal_words``. Words are
    compared in lower case. Null and empty texts leak nothing, and items under
    ``SPAN`` words are too short to tell a leak from chance. Items may share an
    item_id or have none; each is compared by itself.
    """
    items = benchmark.where("text is not null").select("item_id", _word_hashes(F.col("text")).alias("hashes"))
    items = stored(items.distinct().withColumn("item", F.xxhash64(F.col("item_id").isNull(), "item_id", "hashes")), "benchmark")
    masks = MASKS if items.where(F.size("hashes").between(SPAN, OVERLAP - 1)).isEmpty() else SHORT_MASKS
    item_spans = stored(_spans(items.select("item", "hashes"), masks).withColumnRenamed("place", "item_place").distinct(), "benchmark-spans")
    texts = docs.where("text is not null").select(*_text_key(), F.col("text").cast("string").alias("text"))
    spans = _spans(texts.select("text_hash", "text_bytes", _word_hashes(F.col("text")).alias("hashes")), masks)
    hits = spans.join(small_side(item_spans), "seed")
    hits = hits.select("text_hash", "text_bytes", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    hits = stored(hits, "hits")

    hit_texts = small_side(stored(hits.select("text_hash", "text_bytes").distinct(), "hit-texts"))
    words = texts.join(hit_texts, ["text_hash", "text_bytes"], "left_semi").dropDuplicates(["text_hash", "text_bytes"])
    words = words.select("text_hash", "text_bytes", _word_hashes(F.col("text")).alias("doc"))
    laid = words.join(hits, ["text_hash", "text_bytes"]).join(small_side(items.withColumnRenamed("hashes", "words")), "item")
    first = F.greatest(F.lit(0), F.col("shift"))
    last = F.least(F.size("doc"), F.col("shift") + F.size("words")) - 1
    equal = F.transform(F.sequence(first, last), lambda p: (F.col("doc")[p] == F.col("words")[p - F.col("shift")]).cast("int"))
    laid = laid.select("text_hash", "text_bytes", "item", "item_id", first.alias("place"), equal.alias("equal"), F.least(F.lit(OVERLAP), F.size("words")).alias("need"))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    starts = F.when(F.size("equal") >= F.col("need"), F.sequence(F.lit(1), F.size("equal") - F.col("need") + 1))
    enough = F.exists(starts, lambda s: total(F.slice("equal", s, F.col("need"))) >= F.col("need") * SHARE)
    found = laid.where(enough).withColumn("equal_words", total(F.col("equal")))
    best = F.max_by(F.struct("place", "equal_words"), "equal_words").alias("best")
    return found.groupBy("text_hash", "text_bytes", "item", "item_id").agg(best).select("text_hash", "text_bytes", "item_id", "best.*")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, the leaked ``item_ids`` and the most ``equal_words`` for each document with a leak.

    Items without an item_id count, but ``item_ids`` can't name them. Repeated rows give one row; all documents with a null doc_id and the same text share one.
    """
    found = leaks(docs, benchmark).groupBy("text_hash", "text_bytes")
    found = stored(found.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("equal_words").alias("equal_words")), "leaks")
    ids = docs.select("doc_id", *_text_key())
    return ids.join(found, ["text_hash", "text_bytes"]).select("doc_id", "item_ids", "equal_words").distinct()


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a leak, unchanged."""
    found = small_side(stored(leaks(docs, benchmark).select("text_hash", "text_bytes").distinct(), "leaks"))
    match = (F.xxhash64(docs["text"]) == found["text_hash"]) & (F.octet_length(docs["text"]) == found["text_bytes"])
    return docs.join(found, match, "left_anti")
