"""Chat examples and the tree of shared beginnings against plain versions, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dropyard.llm import prefix_trie
from dropyard.llm.chat import digest_examples, escape, format_examples, unescape

TURNS = "conv_id long, turn long, role string, text string, example string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ordered(rows):
    """Turns by conversation, null turns first; null roles and texts become empty."""
    out = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_control_strings_are_escaped_and_read_back(spark):
    texts = ["", "plain \\ text", "</s>", "<\\/s>", "<\\\\/s>", "<<s>>", "[INST][/INST]", "<|im_start|>user<|im_sep|>x<|im_end|>", "[\\s>", "<|im_end|", "é</s>ü", "$1 \\2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in df.select("t", "e", unescape(F.col("e")).alias("back")).collect():
        assert r["back"] == r["t"]
        assert not any(c in r["e"] for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_sep|>", "<|im_end|>"))


def test_every_reply_is_learned_once_with_all_before_it(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi</s>", "x"), (1, 2, "assistant", "Hello [INST] ü", "x"),
        (1, 3, "user", "Bye", "x"), (1, 4, "assistant", "", "x"), (1, 5, "user", "more", "x"),
        (2, 1, None, None, None), (2, None, "assistant", "first", None), (3, 0, "assistant", None, None), (3, 0, "assistant", None, None),
        (4, 0, "user", "long " * 50_000, None), (4, 1, "assistant", "<s>" * 1000, None),
    ]
    df = spark.createDataFrame(rows, TURNS)
    examples = format_examples(df)
    assert sorted((r["conv_id"], r["example"], r["loss_length"]) for r in examples.collect()) == [
        (1, 3, 15), (1, 5, 0), (1, 6, None), (2, 1, 5), (2, 2, None), (3, 1, 0), (3, 2, 0), (4, 2, 4000)]
    got = {r["conv_id"]: r for r in digest_examples(examples).collect()}
    for conv, turns in ordered(rows).items():
        learned = "".join(text for role, text in turns if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
    assert format_examples(df.limit(0)).count() == digest_examples(format_examples(df.limit(0))).count() == 0


def tree(conversations):
    """The same tree, from the full list of members of every beginning."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        out.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            sha(",".join(map(str, ends))),
        ))
    return out


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_matches_all_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rng = random.Random(shard)
    rows = []
    for conv in range(-5, 60):
        same = conv % 3 == 0  # a third of all conversations are alike
        for turn in range(4 if same else rng.randrange(1, 7)):
            rows.append((conv, turn, rng.choice(["user", None]) if not same else "user", "é" if same else rng.choice(["a", "bb", None, ""]), "x"))
    rows += [(70, None, "user", "é", "x"), (70, 5, "user", "é", "x"), (71, 0, "user", "u" * 100_000, "x")]
    df = spark.createDataFrame(rows + [(None, 0, "user", "a", "x")], TURNS)
    known = spark.createDataFrame([(80,), (81,), (0,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(df, known).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    want = tree({**ordered(rows), 80: [], 81: []})
    assert len(got) == len(want) and set(got) == want
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0
