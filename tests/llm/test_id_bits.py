"""Joins by the bits of ids."""

from __future__ import annotations

from dropyard.llm import id_bits


def test_flags_are_those_of_a_join_and_texts_stay_in_place(spark, monkeypatch):
    texts = spark.createDataFrame([(i % 90, f"text {i}") for i in range(100)] + [(None, "no id")], "doc_id long, text string")
    flags = spark.createDataFrame([(i, i % 2) for i in range(0, 120, 3)] + [(6, 1), (9, 7), (None, 1)], "doc_id long, toxic int")
    expected = sorted(texts.join(flags, "doc_id").collect())
    assert sorted(id_bits.with_flags(texts, flags, "doc_id", "toxic").collect()) == expected
    monkeypatch.setattr(id_bits, "BITS", 64)  # ids share bits
    assert sorted(id_bits.with_flags(texts, flags, "doc_id", "toxic").collect()) == expected


def test_few_texts_are_shuffled_for_their_flags(spark, tmp_path):
    """Without small tables to broadcast, only rows whose bit is unclear are joined one by one."""
    spark.range(1000).selectExpr("id AS doc_id", "repeat('word ', 50) AS text").write.parquet(f"{tmp_path}/texts")
    texts = spark.read.parquet(f"{tmp_path}/texts")
    flags = spark.range(0, 1000, 2).selectExpr("id AS doc_id", "CAST(id % 4 = 0 AS int) AS toxic")
    joined = id_bits.with_flags(texts, flags, "doc_id", "toxic")
    told = joined._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert joined.count() == 500
    assert told.count("Join") == 1 and "strategy=broadcast" in told
