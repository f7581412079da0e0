"""Ranked word search against scores of every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dropyard.llm import lexical_search

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores(documents, query):
    counts = {i: Counter(split(t)) for i, t in documents if split(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = []
    for i, c in counts.items():
        m = 75 + 25 * sum(c.values()) * n // total
        s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in split(query) if c[w])
        if s > 0:
            out.append((-s, i))
    return [(i, -s) for s, i in sorted(out)]


@pytest.mark.parametrize("shard, piece", [(200, 7), (8 << 20, 1 << 20)])
def test_best_documents_match_all_scores(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "PIECE", piece)
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    rng = random.Random(1)
    words = ["The", "the", "of", "é1", "Ünd", "x", "İ", "7", "rare", "rarer", "ſ"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [60 // (i + 1) + 1 for i in range(len(words))], k=rng.randrange(1, 60))) for _ in range(300)]
    documents = list(enumerate(texts)) + [(300 + i, "the same rare_w3") for i in range(40)]
    documents += [(400, None), (401, ""), (402, "--- !"), (403, "rare " * 30_000), (404, "The\x00rare w1")]
    queries = [(1, "the rare w1 w1"), (2, "The of x"), (3, "nowhere"), (4, None), (5, "W39,w38;É1 ÜND"), (5, "rarer"), (6, " ".join(texts[:3])), (None, "w5"), (7, "the rare w1 w1")]
    df = spark.createDataFrame([(i, t, 0) for i, t in documents + [(None, "rare")]], "doc_id long, text string, rank int").repartition(3)
    got = lexical_search.search(df, spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, doc_id int"), k=5)
    want = [(item, r + 1, d, s) for item, text in queries for r, (d, s) in enumerate(scores(documents, text)[:5])]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert lexical_search.search(df.limit(0), df.selectExpr("doc_id item_id", "text")).count() == 0
    assert lexical_search.search(df, df.selectExpr("doc_id item_id", "text").limit(0)).count() == 0
