"""The operators applied to the tables of a data folder, with production parameters.

Every query reads its whole table. Models learn from the folder's ``labels``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropyard.llm import embedding_dedup, lexical_search, licenses, minhash, quality, sentencepiece_codec, sharding, topk, toxicity, url_filter
from dropyard.llm.id_bits import with_flags


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Rows kept back from learning, a fifth by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Texts with a label, without the rows kept back for testing."""
    labels = read(spark, data_dir, "labels").where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    return with_flags(texts, labels, "doc_id", label)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    ratings = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("grade"))
    return quality.fit_quality(read(spark, data_dir, "documents"), ratings)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(labelled_documents(spark, data_dir, "toxic"))


def encode_sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again and compared with the text."""
    return sentencepiece_codec.encode_documents(read(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked within their label at a cosine of 0.93 or more."""
    return embedding_dedup.near_vectors(read(spark, data_dir, "embeddings"), cosine=0.93)


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether to keep it."""
    return quality.grade_documents(read(spark, data_dir, "documents"), quality_model(spark, data_dir), good=1)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of two-word shingles are alike by 0.8 or more."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"), words=2, similarity=0.8)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` rows gave no labels to the model."""
    scored = toxicity.score_documents(read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest integer inner products for every fiftieth vector, over all vectors."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return topk.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards."""
    return sharding.shard_digest(read(spark, data_dir, "documents"), shards=16)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=20)
