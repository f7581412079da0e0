"""Stages of the corpus pipeline on rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(5, a), (5, a), (None, b), (None, b), (7, a), (7, c), (9, d), (8, d), (None, d), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(5, a), (None, b), (7, c), (8, d), (3, ""), (4, None)], key=str)
