from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, odd_docs, no_docs, name):
    stage, data_dir = dict(corpus_pipeline.STAGES)[name], os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = stage(spark, odd_docs, data_dir)
    assert kept.columns == odd_docs.columns and 0 < kept.count() <= odd_docs.count()
    assert stage(spark, no_docs, data_dir).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = "a text that is repeated word by word in several rows of the table"
    rows = [(None, text), (None, text), (1, text), (1, text), (1, "quite another text with the same id, which has to stay"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted([(1, text), rows[4], (2, "")])


def test_run_packs_what_the_stages_keep(spark):
    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    documents = pieces.select("doc_id").distinct().count()
    assert 700 < documents < 1000
