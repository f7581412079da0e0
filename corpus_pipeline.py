"""A training corpus from raw documents, in four stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropyard.llm import minhash, packing, queries
from dropyard.llm.id_bits import without_ids
from dropyard.llm.staging import staged


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier of the lowest grade than of a better one. A null text is graded as an empty one."""
    model = queries.quality_model(spark, sf_dir)
    return docs.where(model.at_least(model.position(F.col("text")), 1) >= 0.5)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    return docs.where(queries.toxicity_model(spark, sf_dir).score(F.col("text")) < 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: the one with the smallest id, or any if none has an id.

    Every row counts by itself, also if it shares its id or has none. Documents
    without words stay, as they are duplicates of nothing.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = minhash.near_duplicates(rows, words=5, similarity=0.8, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    dropped = staged(rows.select("_row").join(kept, "_row", "left_anti"), "dropped")
    return without_ids(rows, dropped, "_row").drop("_row")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every remaining document lies in sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
