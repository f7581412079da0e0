"""The tree of shared beginnings of conversations.

Conversations are taken in shards by ascending id. In a shard, every (position, turn)
has the set of conversations that hold it, as the bits of one number. A node's children
come from intersecting its own set with those of the turns that follow, depth first.
Nodes of all shards that stand for the same turns are then counted together, and each
shard adds up the subtrees of the nodes that it saw first.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropyard.llm.staging import staged

#: Conversations in a shard.
SHARD = 4096
ROOT = b""
LOCAL = "shard long, node binary, parent binary, depth long, conv_id long, n_convs long, chars long, ends array<long>"


def _nodes(ids: list[int], paths: list[list[tuple[bytes, int]]]) -> pd.DataFrame:
    """The tree of one shard; ``paths`` holds each conversation's turns as (hash, length of the text)."""
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ended: defaultdict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        ended[len(path)] |= 1 << i
        for position, (turn, _) in enumerate(path):
            postings[position, turn] |= 1 << i

    def listed(members: int) -> Iterator[int]:
        while members:
            low = members & -members
            yield ids[low.bit_length() - 1]
            members ^= low

    rows, waiting = [], [(ROOT, None, 0, 0, (1 << len(ids)) - 1)]
    while waiting:
        node, parent, depth, chars, members = waiting.pop()
        ends = members & ended[depth]
        first = (members & -members).bit_length() - 1
        rows.append((ids[0], node, parent, depth, ids[first], members.bit_count(), chars, list(listed(ends))))
        rest = members ^ ends
        while rest:
            turn, length = paths[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((hashlib.sha256(node + turn).digest()[:16], node, depth + 1, length, child))
    return pd.DataFrame(rows, columns=["shard", "node", "parent", "depth", "conv_id", "n_convs", "chars", "ends"])


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trees of the shards of one partition, whose rows come by conversation and turn."""
    ids: list[int] = []
    paths: list[list[tuple[bytes, int]]] = []
    for batch in batches:
        for conv_id, turn, chars in zip(batch["conv_id"], batch["hash"], batch["chars"]):
            if not ids or ids[-1] != conv_id:
                if len(ids) == SHARD:
                    yield _nodes(ids, paths)
                    ids, paths = [], []
                ids.append(conv_id)
                paths.append([])
            if turn is not None:
                paths[-1].append((turn, int(chars)))
    if ids:
        yield _nodes(ids, paths)


def _subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    """What one shard's nodes add to each of their ancestors. A node counts in the shard of its smallest conversation."""
    rows = rows.sort_values("depth", ascending=False, kind="stable")
    at = {node: i for i, node in enumerate(rows["node"])}
    own = rows["conv_id"] == rows["first"]
    leaves = (own & rows["leaf"]).astype("int64").tolist()
    saved = (own * (rows["members"] - 1) * rows["chars"]).tolist()
    children, parents, firsts = [0] * len(rows), [None] * len(rows), rows["first"].tolist()
    for i, (parent, counted) in enumerate(zip(rows["parent"], own)):
        if parent is not None:
            above = at[parent]
            leaves[above] += leaves[i]
            saved[above] += saved[i]
            children[above] += counted
            parents[i] = firsts[above] if counted else None
    out = pd.DataFrame({"node": rows["node"], "depth": rows["depth"], "conv_id": rows["first"], "n_convs": rows["members"]})
    out["parent_conv_id"] = pd.array(parents, dtype="Int64")
    out["n_children"], out["n_leaves"], out["saved_tokens"] = children, leaves, saved
    return out


def _hashed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, joined by commas; rows come by node and shard, so ids ascend."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"], batch["ends"]):
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id`` (whole number), ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn`` (null first), ties in a fixed order; repeated rows
    are turns each. A null role or text counts as empty. Rows without ``conv_id`` take no
    part. ``conversations`` may name more ``conv_id``: those without turns end at the root.
    Without any conversation there are no rows. A conversation's hashed turns must fit in
    one task's memory; its texts need not.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's
    smallest member), ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` (over
    the node and all below: nodes without children, and code points of texts stored once
    instead of for every member), ``ends_sha256`` (ids of the conversations that end here).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", digest.alias("hash"), F.length(text).cast("long").alias("chars")
    )
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(rows, "conv_id", "left_anti")
        rows = rows.unionByName(silent, allowMissingColumns=True)
    local = staged(
        rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "hash").drop("turn").mapInPandas(_shards, LOCAL), "trie-shards"
    )
    node = Window.partitionBy("node")
    merged = local.select(
        "shard", "node", "parent", "depth", "conv_id", "chars",
        F.min("conv_id").over(node).alias("first"),
        F.sum("n_convs").over(node).alias("members"),
        (F.sum("n_convs").over(node) == F.sum(F.size("ends")).over(node)).alias("leaf"),
    )
    added = merged.groupBy("shard").applyInPandas(
        _subtrees,
        "node binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long",
    )
    ends = (
        local.where(F.size("ends") > 0)
        .select("node", "shard", "ends")
        .repartition("node")
        .sortWithinPartitions("node", "shard")
        .select("node", "ends")
        .mapInPandas(_hashed_ends, "node binary, ends_sha256 string")
    )
    return (
        added.groupBy("node", "depth", "conv_id", "n_convs")
        .agg(F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
        .join(ends, "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
