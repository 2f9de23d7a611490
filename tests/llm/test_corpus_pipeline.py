"""Stages of the corpus pipeline on documents whose ids repeat or are missing."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_whatever_its_id(spark, stage):
    rows = [
        (1, "a row that came twice"), (1, "a row that came twice"), (None, "copies without an id"), (None, "copies without an id"),
        (9, "a text under two ids"), (4, "a text under two ids"), (9, "another text with a shared id"), (None, "a text under two ids"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    assert {(row.doc_id, row.text) for row in left.collect()} == {rows[0], rows[2], rows[5], rows[6]} and left.count() == 4
