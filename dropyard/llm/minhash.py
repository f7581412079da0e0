"""Near-duplicate documents by MinHash.

Each document becomes its set of word shingles. Documents with equal sets are
one class, and only one document per class goes further. Universal hash minima
of the set form a signature; documents that agree on all minima of a band share
a bucket. Inside a bucket, members are compared with a few representatives
first; those that this leaves in different components are then compared with all
others, in tiles that hold some members' sets while the others pass by. Signatures
discard pairs that are clearly too different, and the full sets decide the rest, so
that no link rests on an estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dropyard.llm.components import connected_components
from dropyard.llm.id_bits import with_ids
from dropyard.llm.staging import staged

#: 36 bands of 7 minima find a pair of similarity 0.8 with probability 0.9998,
#: and a pair of similarity 0.1 with probability 0.000004.
BANDS, ROWS = 36, 7
#: A bucket's number leaves this remainder for its band.
BAND_CODES = 64
#: Six standard deviations of the signature's estimate at a similarity of 0.8.
MARGIN = 0.15
#: Members outside a bucket's largest component that one task compares with the bucket.
TILE = 256
#: Shingles of such members that one task holds at a time (more only if single documents are longer).
TILE_SHINGLES = 1 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 50_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run; no words, none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    run = min(size, len(ids))
    mixed = np.full(len(ids) - run + 1, run, np.uint64)
    for i in range(run):
        mixed = (mixed ^ ids[i : len(ids) - run + 1 + i]) * _ODD[i % 4]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketcher(size: int, seed: int):
    rng = np.random.default_rng(seed)
    n = BANDS * ROWS
    factor = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, n, dtype=np.uint64)

    def minima(values: np.ndarray) -> bytes:
        low = np.full(n, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(values), 1024):
            block = np.multiply.outer(factor, values[at : at + 1024])
            block += shift[:, None]
            np.minimum(low, block.min(axis=1), out=low)
        return (low >> np.uint64(16)).astype(np.uint8).tobytes()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column(1):  # one at a time, as texts can be long
                s = shingle_hashes(text.as_py(), size, hashes)
                counts.append(len(s))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                signatures.append(minima(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return sketch


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from the last axis of two arrays of signatures; a byte agrees by chance once in 256."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def _signatures(rows) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, BANDS * ROWS)


def _agreement():
    @pandas_udf("double")
    def of_pairs(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(agreement(_signatures(a), _signatures(b)))

    return of_pairs


def _linked(size: int, similarity: float):
    percent = round(similarity * 100)

    @pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes, last, last_set = WordHashes(), None, None
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                if last is None or b != last:  # rows come sorted by the right document
                    last, last_set = b, shingle_hashes(b, size, hashes)
                mine = shingle_hashes(a, size, hashes)
                both = len(np.intersect1d(mine, last_set, assume_unique=True))
                out.append(100 * both >= percent * (len(mine) + len(last_set) - both))
            yield pd.Series(out, dtype=bool)

    return linked


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose signatures are similar enough."""
    sign = classes.select("class_id", "signature")
    return staged(
        pairs.join(sign.toDF("a", "_sa"), "a")
        .join(sign.toDF("b", "_sb"), "b")
        .where(_agreement()("_sa", "_sb") >= similarity - MARGIN)
        .select("a", "b"),
        "pairs",
    )


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One text of each of the ids (``doc_id``)."""
    return staged(with_ids(docs, ids.distinct(), "doc_id").dropDuplicates(["doc_id"]), "texts")


def _confirmed(likely: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    texts = _texts(docs, likely.select(F.col("a").alias("doc_id")).union(likely.select("b")))
    return staged(
        likely.join(texts.toDF("a", "_ta"), "a")
        .join(texts.toDF("b", "_tb"), "b")
        .where(_linked(size, similarity)("_ta", "_tb"))
        .select("a", "b"),
        "links",
    )


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several components.

    ``outside`` is true for those outside the bucket's largest component, ``picked`` is
    a member of that one, and ``tiles`` says over how many tasks the others are dealt.
    """
    placed = staged(
        members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("bucket", "class_id", "n_shingles", F.coalesce("component", "class_id").alias("component")),
        "placed",
    )
    picked = F.min(F.struct(F.xxhash64("bucket", "class_id"), "class_id")).getField("class_id")
    tiles = F.greatest((F.col("_all") - F.col("_most.n")) / TILE, (F.col("_long") - F.col("_most.long")) / TILE_SHINGLES)
    buckets = (
        placed.groupBy("bucket", "component")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("long"), picked.alias("picked"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("_all"), F.sum("long").alias("_long"), F.max(F.struct("n", "component", "long", "picked")).alias("_most"))
        .where("_all > _most.n")
        .select("bucket", "_most.picked", F.col("_most.component").alias("_largest"), F.ceil(tiles).cast("int").alias("tiles"))
    )
    return staged(
        placed.drop("n_shingles").join(buckets, "bucket").withColumn("outside", F.col("component") != F.col("_largest")).drop("_largest"),
        "undecided",
    )


def _likely_members(at_least: float):
    """Members of each tile with a similar signature on its other side, in another component.

    A pair counts only in the first bucket that it shares, so its texts are read once.
    """

    def rows(key, asks: bool, node: np.ndarray, part: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
        n = int(chosen.sum())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, key[0])), pa.array(np.full(n, key[1])), pa.array(np.full(n, asks)), pa.array(node[chosen]), pa.array(part[chosen])],
            ["bucket", "tile", "asks", "class_id", "component"],
        )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ids = parts = signs = near = None
        for batch in batches:
            bucket, tile, asks, node, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            signatures = _signatures(batch.column(5).to_pylist())
            new = (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]) | (asks[1:] != asks[:-1])
            cuts = [0, *(np.flatnonzero(new) + 1), len(node)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                same = key == (bucket[i], tile[i])
                if asks[i] and same:  # the tile's asking members go on in this batch
                    ids, parts, signs = np.append(ids, node[i:j]), np.append(parts, part[i:j]), np.vstack([signs, signatures[i:j]])
                    near = np.zeros(len(ids), bool)
                elif asks[i]:
                    if key is not None:
                        yield rows(key, True, ids, parts, near)
                    key, ids, parts, signs = (bucket[i], tile[i]), node[i:j], part[i:j], signatures[i:j]
                    near = np.zeros(len(ids), bool)
                elif same:  # no member asks in some tiles
                    for at in range(i, j, TILE):
                        to = min(at + TILE, j)
                        alike = agreement(signs[:, None], signatures[None, at:to]) >= at_least
                        a, b = np.nonzero(alike & (parts[:, None] != part[None, at:to]))
                        shared = (signs[a] == signatures[at:to][b]).reshape(-1, BANDS, ROWS).all(axis=2)
                        first = shared.argmax(axis=1) == key[0] % BAND_CODES
                        near[a[first]] = True
                        chosen = np.zeros(to - at, bool)
                        chosen[b[first]] = True
                        yield rows(key, False, node[at:to], part[at:to], chosen)
        if key is not None:
            yield rows(key, True, ids, parts, near)

    return choose


class _Tile:
    """Shingle sets of a tile's asking members, as one sorted list of shingles with their owners."""

    def __init__(self, percent: int):
        self.percent, self.nodes, self.parts, self.sets = percent, [], [], []
        self.values = None
        self.joined: dict[int, int] = {}

    def add(self, node: int, part: int, shingles: np.ndarray) -> None:
        self.nodes.append(node)
        self.parts.append(part)
        self.sets.append(shingles)

    def _close(self) -> None:
        self.sizes = np.array([len(s) for s in self.sets])
        self.parts = np.array(self.parts)
        values = np.concatenate(self.sets)
        order = np.argsort(values)
        self.values, self.owners = values[order], np.repeat(np.arange(len(self.sets), dtype=np.int32), self.sizes)[order]
        self.sets = []

    def links(self, node: int, part: int, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Links of one more document with the asking members: one for each component that it joins."""
        if self.values is None:
            self._close()
        start = np.searchsorted(self.values, shingles, "left")
        n = np.searchsorted(self.values, shingles, "right") - start
        places = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(self.owners[places], minlength=len(self.sizes))
        while part in self.joined:
            part = self.joined[part]
        linked = np.flatnonzero((100 * both >= self.percent * (self.sizes + len(shingles) - both)) & (self.parts != part))
        out = []
        for old, i in zip(*np.unique(self.parts[linked], return_index=True)):
            out.append((self.nodes[linked[i]], node))
            self.joined[int(old)] = part
            self.parts[self.parts == old] = part
        return out


def _joining(size: int, similarity: float):
    """Links between components, by the full sets: a tile's asking members come first, then its others one by one."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, key, held = WordHashes(), None, None
        for batch in batches:
            bucket, tile, asks, node, part = (batch.column(i).to_pylist() for i in range(5))
            found = []
            for i, text in enumerate(batch.column(5)):
                if key != (bucket[i], tile[i]):
                    key, held = (bucket[i], tile[i]), _Tile(round(similarity * 100))
                shingles = shingle_hashes(text.as_py(), size, hashes)
                if asks[i]:
                    held.add(node[i], part[i], shingles)
                else:
                    found += held.links(node[i], part[i], shingles)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return join


def _tiled(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", F.desc("asks"))


def _remaining_links(undecided: DataFrame, classes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links that join components, from comparing each bucket's outside members with all its others."""
    tiles = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(t.alias("tile"), F.lit(False).alias("asks")))
    own = F.struct(F.pmod(F.xxhash64("class_id"), F.col("tiles")).cast("int").alias("tile"), F.lit(True).alias("asks"))
    dealt = (
        undecided.withColumn("_t", F.explode(F.when(F.col("outside"), F.concat(tiles, F.array(own))).otherwise(tiles)))
        .join(classes.select("class_id", "signature"), "class_id")
        .select("bucket", "_t.tile", "_t.asks", "class_id", "component", "signature")
    )
    likely = staged(
        _tiled(dealt).mapInArrow(_likely_members(similarity - MARGIN), "bucket long, tile int, asks boolean, class_id long, component long"),
        "likely",
    )
    texts = _texts(docs, likely.select(F.col("class_id").alias("doc_id"))).toDF("class_id", "text")
    return staged(_tiled(likely.join(texts, "class_id").select(*likely.columns, "text")).mapInArrow(_joining(size, similarity), "a long, b long"), "links")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (true for that smallest one).

    A text with fewer words than a shingle is one shingle; a null, empty or blank
    text has none and links with nothing. Rows that share an id and a text get the
    same result. A row without an id links with nothing: ``component_id`` is null
    and ``kept`` true. Other columns of the input play no part.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = staged(
        docs.mapInArrow(_sketcher(words, seed), "doc_id long, n_shingles long, set_key binary, signature binary"),
        "sketches",
    )
    classes = staged(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "classes",
    )
    hashed = [F.xxhash64(F.lit(i), F.substring("signature", i * ROWS + 1, ROWS)) for i in range(BANDS)]
    keys = [h.bitwiseAND(F.lit(-BAND_CODES)).bitwiseOR(F.lit(i)) for i, h in enumerate(hashed)]
    members = classes.select("class_id", "n_shingles", F.explode(F.array(*keys)).alias("bucket"))
    buckets = staged(
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("class_id").alias("first_id"),
            F.min(F.struct(F.xxhash64("class_id"), "class_id")).getField("class_id").alias("other_id"),
        )
        .where("n > 1")
        .select("bucket", "n", "first_id", "other_id"),
        "buckets",
    )
    members = staged(members.join(buckets, "bucket"), "members")
    tested = staged(
        _ordered(members.select(F.col("class_id").alias("a"), F.explode(F.array("first_id", "other_id")).alias("b")).where("a <> b")),
        "tested",
    )
    links = _confirmed(_likely(tested, classes, similarity), docs, words, similarity)
    found = connected_components(links)

    def joined(links: DataFrame) -> DataFrame:
        return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    members = members.where("n > 2").select("bucket", "class_id", "n_shingles")  # two members have met
    pairs = _undecided(members, found).where("outside").select(F.col("class_id").alias("a"), F.col("picked").alias("b"))
    pairs = staged(_ordered(pairs).join(tested, ["a", "b"], "left_anti"), "tested")
    found = joined(_confirmed(_likely(pairs, classes, similarity), docs, words, similarity))
    found = joined(_remaining_links(_undecided(members, found), classes, docs, words, similarity))

    by_set = (
        classes.select("set_key", "class_id")
        .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("set_key", F.coalesce("component", "class_id").alias("_group"))
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(by_set, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
