"""Corpus jobs over stored tables: each takes (spark, data_dir) and returns its full result.

``documents`` (doc_id, text, lang, source, n_chars) is the corpus, ``labels``
(doc_id, toxic) holds judgements of some documents and ``benchmark`` (item_id,
text) the test items that must not be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeyline.llm import (
    chunked_bpe,
    decontamination,
    fill_in_middle,
    lz_dedup,
    packing,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    surrogates,
    toxicity,
)
from journeyline.sources.tables import read_table

#: Words in a run and differing bits of near duplicates.
SHINGLE_WORDS, SHINGLE_BITS = 4, 4
SHARDS = 40
#: Bytes a row takes besides its text.
ROW_BYTES = 16
#: Session setting with the secret that surrogates are drawn with; without it a well-known one serves for trials.
SURROGATE_KEY = "journeyline.surrogates.key"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def secret_model(vocabulary: str, spark: SparkSession):
    """The forest fitted on the starter findings."""
    return secret_scan.train(secret_scan.starter_findings(spark, vocabulary), vocabulary)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """The classifier fitted on the labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and probability of every secret in the documents; the values themselves are cut to four characters."""
    vocabulary = packing.default_vocabulary()
    found = secret_scan.secrets(_documents(spark, data_dir), secret_model(vocabulary, spark), vocabulary, "source")
    return found.select("doc_id", "start", F.length("value").alias("length"), F.substring("value", 1, 4).alias("begins"), "probability")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with surrogates in place of personal data."""
    return surrogates.pseudonymised(_documents(spark, data_dir), spark.conf.get(SURROGATE_KEY, None) or "trial")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir), SHINGLE_WORDS, SHINGLE_BITS)


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that earlier documents have."""
    kept = suffix_dedup.without_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of words that occur earlier in the corpus."""
    kept = lz_dedup.without_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items."""
    return decontamination.contaminated(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = _documents(spark, data_dir)
    rows = toxicity.scored(docs.select("doc_id", "text"), toxicity_model(spark, docs, data_dir), "score")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    pieces = packing.pack(_documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with as many rows in each shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shards(rows, ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they stand for."""
    rows = chunked_bpe.recoded(_documents(spark, data_dir))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def gapped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for filling gaps, with digests of the result and of the text rebuilt from it."""
    rows = fill_in_middle.with_gaps(_documents(spark, data_dir))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
