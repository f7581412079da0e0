"""Ranked word search: the highest-scoring documents for each of many queries.

Documents are indexed in shards, each small enough for one task's memory. A query
takes its words from the rarest to the most frequent and adds up scores document
by document. Once the words left cannot lift a new document to the k-th best
score so far, only documents that already have a score are followed, exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.llm.staging import staged

#: A word in lower-cased UTF-8: letters, digits and all bytes of characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes of text in a shard, bytes of a text split into words at once, and queries that search a shard together.
SHARD, PIECE, QUERIES = 8 << 20, 1 << 20, 1024
INDEX = "documents long, total long, ids binary, lengths binary, words array<string>, held array<int>, docs binary, counts binary"


def words(text: Column) -> Column:
    """The same words as the index's, as an array."""
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    return F.regexp_extract_all(F.translate(text, upper, lower), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), 0)


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        stop = gap.start() if gap else len(text)
        yield WORD.findall(text, start, stop)
        start = stop


class _Shard:
    """Word numbers of the documents taken so far."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.ids, self.lengths, self.found, self.bytes = [], [], [], 0

    def add(self, doc_id: int, text: bytes) -> None:
        found = [np.fromiter(map(self.numbers.__getitem__, piece), "<i4", len(piece)) for piece in _pieces(text.lower())]
        found = np.concatenate(found) if found else np.zeros(0, "<i4")
        self.bytes += len(text)
        if len(found):
            word, count = np.unique(found, return_counts=True)
            self.found.append((word.astype("<i4"), np.full(len(word), len(self.ids), "<i4"), count.astype("<i4")))
            self.ids.append(doc_id)
            self.lengths.append(len(found))

    def row(self) -> dict:
        word, doc, count = (np.concatenate(part) for part in zip(*self.found))
        order = np.argsort(word, kind="stable")
        return {
            "documents": len(self.ids),
            "total": sum(self.lengths),
            "ids": np.array(self.ids, "<i8").tobytes(),
            "lengths": np.array(self.lengths, "<i8").tobytes(),
            "words": [w.decode(errors="replace") for w in self.numbers],
            "held": np.bincount(word, minlength=len(self.numbers)),
            "docs": doc[order].tobytes(),
            "counts": count[order].tobytes(),
        }


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("documents", pa.int64()), ("total", pa.int64()), ("ids", pa.binary()), ("lengths", pa.binary()), ("words", pa.list_(pa.string())),
                       ("held", pa.list_(pa.int32())), ("docs", pa.binary()), ("counts", pa.binary())])
    shard = _Shard()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            shard.add(doc_id.as_py(), text.as_py())
            if shard.bytes >= SHARD:
                if shard.ids:
                    yield pa.RecordBatch.from_pylist([shard.row()], kinds)
                shard = _Shard()
    if shard.ids:
        yield pa.RecordBatch.from_pylist([shard.row()], kinds)


class Postings:
    """One shard, ready to be searched. ``total`` and ``n`` are all documents' words and how many documents have any."""

    def __init__(self, row, n: int, total: int):
        self.ids = np.frombuffer(row.ids, "<i8")
        norm = 75 + 25 * np.frombuffer(row.lengths, "<i8") * n // total
        self.docs, counts = np.frombuffer(row.docs, "<i4"), np.frombuffer(row.counts, "<i4").astype("i8")
        self.gains = 1_000_000_000 * counts // (1000 * counts + 12 * norm[self.docs])
        self.starts = np.concatenate([[0], np.cumsum(row.held)])
        self.most = np.maximum.reduceat(self.gains, self.starts[:-1])
        self.numbers = {word: i for i, word in enumerate(row.words)}

    def search(self, terms: list[tuple[str, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the best ``k``, given that ``k`` others reach ``least``.

        ``terms`` are words with their weights, rarest first.
        """
        held = [(self.numbers[word], weight) for word, weight in terms if word in self.numbers]
        left = sum(weight * int(self.most[t]) for t, weight in held)
        scores, open_to_new = np.zeros(len(self.ids), "i8"), True
        for t, weight in held:
            at = slice(self.starts[t], self.starts[t + 1])
            docs, gains = self.docs[at], self.gains[at]
            open_to_new = open_to_new and left >= least
            if not open_to_new:
                followed = scores[docs] > 0
                docs, gains = docs[followed], gains[followed]
            scores[docs] += weight * gains
            left -= weight * int(self.most[t])
            if open_to_new and len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[-k]))
        at = np.flatnonzero(scores >= max(least, 1))
        return self.ids[at], scores[at]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, over all documents.

    ``documents`` has ``doc_id`` (long) and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. A word's weight falls with the number of documents that hold it, and
    its gain in a document rises with its count there and falls with the document's length.
    Equal scores go to the smaller id. Documents without an id take no part; a null text has
    no words. Repeated documents and repeated queries are ranked each. Without documents or
    queries, or where no document has a query's words, there are no rows.

    Returns ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    index = staged(texts.mapInArrow(_index, INDEX), "word-index")
    n, total = index.agg(F.sum("documents"), F.sum("total")).na.fill(0).first()
    asked = staged(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", words(F.col("text")).alias("words")), "queries")
    terms = asked.select("query", F.explode("words").alias("word")).groupBy("query", "word").agg(F.count(F.lit(1)).alias("times"))
    held = (
        index.select(F.explode(F.arrays_zip("words", "held")).alias("w"))
        .select("w.words", "w.held").toDF("word", "held")
        .join(terms.select("word").distinct(), "word", "left_semi")
        .groupBy("word")
        .agg(F.sum("held").alias("held"))
    )
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("held") + 1)))
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    packed = staged(
        terms.join(held, "word")
        .select("query", F.struct("held", "word", (weight * F.col("times")).alias("weight")).alias("t"))
        .where("t.weight > 0")
        .groupBy("query")
        .agg(F.array_sort(F.collect_list("t")).alias("terms"))
        .groupBy(F.pmod("query", F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query", F.col("terms.word").alias("word"), F.col("terms.weight").alias("weight"))).alias("queries")),
        "query-blocks",
    )

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                shard = Postings(row, n, total)
                for q in row.queries:
                    ids, scores = best.get(q["query"], (np.zeros(0, "i8"), np.zeros(0, "i8")))
                    new = shard.search(list(zip(q["word"], map(int, q["weight"]))), k, int(scores[-1]) if len(scores) == k else 0)
                    best[q["query"]] = _best(np.concatenate([ids, new[0]]), np.concatenate([scores, new[1]]), k)
        for query, (ids, scores) in best.items():
            yield pd.DataFrame({"query": query, "doc_id": ids, "score": scores})

    # Every block of queries meets every shard: a stated set of queries against all rows.
    found = index.crossJoin(packed.select("queries")).mapInPandas(rank, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
