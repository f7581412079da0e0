"""Near-duplicate embeddings by randomised-rotation binary codes.

A random rotation spreads a vector's length evenly over its components, so their
signs are a compact code for its direction. Vectors that agree on all signs of a
band share a bucket. Inside a bucket, a code and its stored correction factor
give an unbiased estimate of the inner product with a bound on its error; only
pairs that the bound cannot rule out are computed exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropyard.llm.components import connected_components
from dropyard.llm.staging import staged

#: Signs in a band and bands. 48 bands of 16 signs find a pair of cosine 0.93 with
#: probability 0.9987, one of 0.95 with 0.9999.
SIGNS, BANDS = 16, 48
#: Standard errors of an estimate allowed before a pair is ruled out.
BOUND = 4.0
#: Members of a bucket compared with each other in one task; larger buckets are cut into such tiles.
TILE = 1024


@lru_cache(maxsize=8)
def rotations(size: int, seed: int) -> np.ndarray:
    """Random orthogonal matrices side by side, with at least ``SIGNS * BANDS`` columns."""
    rng = np.random.default_rng([seed, size])
    n = -(-SIGNS * BANDS // size)
    return np.hstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(n)])


def _coder(seed: int):
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vector in batch["embedding"]:
                x = np.asarray(vector, np.float64)
                x = x / np.abs(x).max()  # so that squares neither overflow nor vanish
                x /= np.linalg.norm(x)
                turned = x @ rotations(len(x), seed)
                factor = np.abs(turned[: len(x)]).sum() / np.sqrt(len(x))
                rows.append((x.tobytes(), np.packbits(turned[: SIGNS * BANDS] > 0).tobytes(), factor))
            out = pd.DataFrame(rows, columns=["unit", "code", "factor"])
            out.insert(0, "id", batch["id"].to_numpy())
            out.insert(1, "label", batch["label"].to_numpy())
            out.insert(2, "copies", batch["copies"].to_numpy())
            yield out

    return code


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        if (low == before).all():
            return low


def links_of(block: pd.DataFrame, cosine: float, seed: int) -> pd.DataFrame | None:
    """Links within one tile of a bucket: for each member its number of linked vectors and one smaller member to join."""
    units = np.frombuffer(b"".join(block["unit"]), np.float64).reshape(len(block), -1)
    size = units.shape[1]
    codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
    factor = block["factor"].to_numpy()
    turned = units @ rotations(size, seed)[:, :size]
    estimate = np.sign(turned) @ turned.T / (np.sqrt(size) * factor[:, None])
    error = np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(size - 1, 1))
    possible = estimate + BOUND * error[:, None] >= cosine
    a, b = np.nonzero(np.triu(possible | possible.T, 1))
    part = block["part"].to_numpy()
    if block["tile_a"].iat[0] != block["tile_b"].iat[0]:
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
    a, b = a[near], b[near]
    # A pair counts in the first band that its members share.
    bands = codes.reshape(len(block), BANDS, -1)
    first = np.argmax((bands[a] == bands[b]).all(axis=2), axis=1) == block["band"].iat[0]
    a, b = a[first], b[first]
    if not len(a):
        return None
    copies, ids = block["copies"].to_numpy(float), block["id"].to_numpy()
    links = np.bincount(a, copies[b], len(block)) + np.bincount(b, copies[a], len(block))
    linked = links > 0
    joined = _smallest_reachable(len(block), a, b, ids)
    return pd.DataFrame({"id": ids[linked], "joined": joined[linked], "links": links[linked].astype(np.int64)})


def _comparer(cosine: float, seed: int):
    keys = ["bucket", "tile_a", "tile_b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of a tile may go on in the next batch
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            tile = rows[keys].to_numpy()
            same = (tile[1:] == tile[:-1]).all(axis=1)
            starts = [0, *(np.flatnonzero(~same) + 1)]
            found = [links_of(rows.iloc[i:j], cosine, seed) for i, j in zip(starts, starts[1:])]
            held = rows.iloc[starts[-1] :]
            yield from (f for f in found if f is not None)
        if held is not None and (last := links_of(held, cosine, seed)) is not None:
            yield last

    return compare


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    embeddings: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    seed: int = 1,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked with it),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (true for that smallest one).

    Equal vectors are compared once and all linked. A vector without a label, with
    a null or non-finite component, of length zero or null links with nothing, as
    do vectors of different sizes. A row without an id has a null component and is
    kept. Other columns play no part.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.when(usable(F.col(vector_col)), F.col(vector_col)).alias("embedding"),
    )
    classes = (
        rows.where("vec_id is not null and label is not null and embedding is not null")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    label = rows.schema["label"].dataType.simpleString()
    coded = staged(
        classes.mapInPandas(_coder(seed), f"id long, label {label}, copies long, unit binary, code binary, factor double"),
        "codes",
    )
    width = SIGNS // 8
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.xxhash64(F.lit(i), "label", F.length("unit"), F.substring("code", i * width + 1, width)).alias("bucket"))
        for i in range(BANDS)
    ])
    members = coded.select("id", F.explode(bands).alias("_b")).select("id", "_b.band", "_b.bucket")
    shared = staged(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "buckets")
    tiles = F.ceil(F.col("_n") / TILE).cast("int")
    links = staged(
        members.join(shared, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id"), tiles).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("id", "band", "bucket", "part", F.least("part", "_other").alias("tile_a"), F.greatest("part", "_other").alias("tile_b"))
        .join(coded.drop("label"), "id")
        .repartition("bucket", "tile_a", "tile_b")
        .sortWithinPartitions("bucket", "tile_a", "tile_b")
        .mapInPandas(_comparer(cosine, seed), "id long, joined long, links long"),
        "links",
    )
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    by_class = (
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
            F.coalesce("component", "id").alias("_group"),
        )
    )
    return (
        rows.join(by_class, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNotNull(), F.coalesce("_links", F.lit(0))).otherwise(0).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("_group", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
