"""From raw documents to training sequences.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark passages go, secrets are masked, and what remains is
packed into sequences. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeyline.llm import decontamination, jobs, packing, secret_scan, simhash, toxicity
from journeyline.llm.batches import keep_batches_small
from journeyline.llm.storage import stored
from journeyline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier accepts. A text without known words, null ones included, scores like the average."""
    keep_batches_small(spark)
    scored = toxicity.scored(docs, jobs.toxicity_model(spark, docs, data_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group: the one with the smallest doc_id, or any if none has an id.

    Repeated rows are near duplicates of each other, and so are all texts
    without words, null ones included.
    """
    keep_batches_small(spark)
    # Rows are numbered and written first, since ids can be missing or repeated.
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
    groups = simhash.near_duplicates(texts, jobs.SHINGLE_WORDS, jobs.SHINGLE_BITS).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; texts that are null or without words have none."""
    return decontamination.decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date; null texts stay null."""
    keep_batches_small(spark)
    vocabulary = packing.default_vocabulary()
    found = stored(secret_scan.secrets(docs, jobs.secret_model(vocabulary, spark), vocabulary, "source"), "secrets")
    masked = secret_scan.redacted(docs, found)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training sequences with their token ids; a null text counts as empty."""
    keep_batches_small(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
