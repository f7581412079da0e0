"""Near-duplicates and nearest vectors against brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dropyard.llm import minhash
from dropyard.llm.components import connected_components
from dropyard.llm.embedding_dedup import near_vectors
from dropyard.llm.minhash import near_duplicates
from dropyard.llm.topk import top_k


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_a_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 22), (22, 20), (30, 30), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 13)}, 20: 20, 21: 20, 22: 20}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    rng = random.Random(size)
    base = [[f"w{rng.randrange(400)}" for _ in range(80)] for _ in range(6)]
    texts = [" ".join(rng.choice(base)) for _ in range(4)]
    for _ in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = "new"
        texts.append("\t".join(words).upper())
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)] + [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "One", "x"), (5, "one", "x"), (None, "one", "x")]
    sets = {}
    for i, t, _ in rows[:-1]:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words=size).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"], r["kept"]) for r in got if r["doc_id"]} == {
        i: (want[i], len(sets[i]), want[i] == i) for i in sets
    }
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]


def test_a_chain_of_near_duplicates_beside_a_large_group(spark, monkeypatch):
    """Each text shares a bucket with many others, but links only with its neighbours in the chain."""
    monkeypatch.setattr(minhash, "TILE", 8)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 6 : i * 6 + 100]) for i in range(40)]
    texts += [" ".join([*words[:99], f"x{i}"]) for i in range(40)]
    sets = [{*zip(t.split(), t.split()[1:])} for t in texts]
    links = [(a, b) for b in range(80) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(80), links)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_tiles_join_all_components_with_few_links(spark, monkeypatch):
    """Of the links between a bucket's components, those that the tiles return join as much as all of them."""
    monkeypatch.setattr(minhash, "TILE", 4)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(w if rng.random() > k % 12 / 60 else f"x{rng.random()}" for w in base) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = docs.mapInArrow(minhash._sketcher(2, 1), "class_id long, n_shingles long, set_key binary, signature binary").cache()
    part = [0 if i < 10 else i for i in range(60)]
    buckets = {}
    for r in sketches.collect():
        for band in range(minhash.BANDS):
            buckets.setdefault((band, r["signature"][band * minhash.ROWS : (band + 1) * minhash.ROWS]), []).append(r["class_id"])
    rows = [(k * minhash.BAND_CODES + band, i, part[i], i >= 10, 5) for k, ((band, _), ids) in enumerate(buckets.items()) for i in ids]
    undecided = spark.createDataFrame(rows, "bucket long, class_id long, component long, outside boolean, tiles int")
    got = [tuple(r) for r in minhash._remaining_links(undecided, sketches, docs, 2, 0.8).collect()]
    sets = [{*zip(t.split(), t.split()[1:])} for t in texts]
    together = {(a, b) for ids in buckets.values() for a in ids for b in ids if a < b}
    want = [(a, b) for a, b in together if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    given = [(0, i) for i in range(10)]
    assert {(min(link), max(link)) for link in got} <= set(want)
    assert smallest_reachable(range(60), given + got) == smallest_reachable(range(60), given + want)
    assert any(part[a] != part[b] for a, b in want)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 32))
    x = [centres[i % 5] + rng.normal(size=32) * rng.choice([0.05, 0.2]) for i in range(80)]
    rows = [(i, v.tolist(), i % 2, 1) for i, v in enumerate(x)] + [(100, x[0].tolist(), 0, 1), (101, [0.0] * 32, 0, 1), (102, None, 0, 1),
            (103, [float("nan")] * 32, 0, 1), (104, [None] * 32, 0, 1), (105, x[0].tolist(), None, 1), (106, [1.0, 2.0], 0, 1)]
    sound = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in rows if r[0] <= 100}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a in sound for b in sound if a < b and label[a] == label[b] and sound[a] @ sound[b] >= 0.93]
    want = smallest_reachable(label, links)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies int")).collect()
    assert {r["vec_id"]: (r["component_id"], r["n_links"]) for r in got} == {
        i: (want[i], sum(i in link for link in links)) for i in label
    }


def test_top_k_matches_sorting(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, (700, 6)).astype(float)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (None, x[0].tolist()), (901, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    want = set()
    for q in range(0, 700, 50):
        best = sorted((-(x[i] @ x[q]), i) for i in range(700) if i != q)[:5]
        want |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in top_k(vectors, vectors.where("id % 50 = 0"), 5).collect()} == want
    few = vectors.where("id < 3")
    assert top_k(few, few, 5).count() == 6 and top_k(few.limit(0), few.limit(0), 5).count() == 0
