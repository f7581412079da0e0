"""Documents shuffled into shards by a two-pass external shuffle.

The first pass scatters records over buckets that fit in memory, by seeded
hashes. The second draws a Fisher-Yates permutation of each bucket and writes it.
A document's shard depends on its id and the number of shards alone: it goes
where its hash is highest, so one more shard only takes documents into itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.llm.staging import staged_path

#: Text bytes aimed at in one bucket.
BUCKET_BYTES = 16 << 20


def shard_of(doc_id: Column, shards: int) -> Column:
    """The shard among ``shards`` with the highest hash for this id; ties go to the larger number."""
    return F.greatest(*[F.struct(F.xxhash64(F.lit(i), doc_id).alias("h"), F.lit(i).alias("i")) for i in range(shards)]).getField("i")


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _permute(seed: int):
    def permute(bucket: pd.DataFrame) -> pd.DataFrame:
        # A retried task may get the rows in another order; sorted first, it draws the same permutation.
        bucket = bucket.sort_values(["doc_id", "_crc"], kind="stable", na_position="first")
        order = np.arange(len(bucket))
        np.random.default_rng([seed, int(bucket["shard"].iat[0]), int(bucket["_bucket"].iat[0])]).shuffle(order)
        bucket = bucket.iloc[order]
        bucket["slot"] = bucket.pop("_before") + np.arange(len(bucket))
        return bucket[["doc_id", "text", "shard", "slot"]]

    return permute


def write_shards(
    documents: DataFrame, path: str, shards: int = 16, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all documents to ``path`` as ``shards`` shuffled shards and read them back.

    Each file under ``path/shard=N`` holds whole buckets in the order of ``slot``, a
    record's place in its shard, gapless from 0. Returns ``doc_id``, ``text``,
    ``slot``, ``shard``. Null texts and repeated rows are records like others; rows
    without an id share one bucket. Other columns are not written.
    """
    id_ = F.col("doc_id")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(record_size(F.col("text")))).collect()[0][0] or 0
    per_shard = max(1, math.ceil(total / shards / BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64(F.lit(-seed), id_), F.lit(per_shard)).cast("int")
    placed = rows.withColumns({"shard": shard_of(id_, shards), "_bucket": bucket})
    # One row for each bucket, that is for BUCKET_BYTES of text: small enough to broadcast.
    before = (
        placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("_n"))
        .drop("_n")
    )
    shuffled = (
        placed.withColumn("_crc", F.crc32(F.coalesce("text", F.lit(""))))
        .join(F.broadcast(before), ["shard", "_bucket"])
        .groupBy("shard", "_bucket")
        .applyInPandas(_permute(seed), "doc_id long, text string, shard int, slot long")
    )
    shuffled.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(path)


def shard_digest(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard all documents and return where each record went instead of its text.

    Returns ``doc_id``, ``size`` (see ``record_size``), ``text_crc32``, ``law`` (``key``: id and
    number of shards decide), ``shard``, ``slot`` and ``grown_shard`` (with one shard more).
    """
    written = write_shards(documents, staged_path(documents, "shards"), shards)
    return written.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
