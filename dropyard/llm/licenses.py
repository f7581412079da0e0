"""License names and notices in texts, also when slightly changed.

Names are looked for word by word. A notice of a few lines may differ from its
usual wording by some edits: cut into one more part than edits are allowed, at
least one part must be unchanged, so exact finds of the parts name the places
where the regex library's bounded-error matching then looks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names by their words, and the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wording of short notices, as words, and the label that each gives.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved no part of this publication may be reproduced": "proprietary",
}

#: One edited character is allowed for so many characters of a notice.
PER_EDIT = 12

_words = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_lower = {c: c + 32 for c in range(65, 91)}


def joined_words(text: str | None) -> tuple[str, int]:
    """The words of a text, A-Z in lower case, each with a space before and after; and their number."""
    words = _words.findall((text or "").translate(_lower))
    return " " + " ".join(words) + " ", len(words)


class NoticeSearch:
    """Finds wordings with at most one edit for every ``PER_EDIT`` characters."""

    def __init__(self, notices: dict[str, str] = NOTICES):
        self.rules = []
        for notice, label in notices.items():
            edits = len(notice) // PER_EDIT
            ends = [round(i * len(notice) / (edits + 1)) for i in range(edits + 2)]
            parts = [(notice[a:b], a) for a, b in zip(ends, ends[1:])]
            matcher = regex.compile(f"(?b)(?:{regex.escape(notice, special_only=True, literal_spaces=True)}){{e<={edits}}}")
            self.rules.append((notice, label, edits, parts, matcher))
        # A part occurs only where its own words do; most texts have none of the longer ones.

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, label and likeness (1: unchanged) of every notice in ``text``."""
        found = []
        for notice, label, edits, parts, matcher in self.rules:
            windows = []
            for part, offset in parts:
                at = text.find(part)
                while at >= 0:
                    start = max(0, at - offset - edits)
                    windows.append((start, min(len(text), start + len(notice) + 2 * edits)))
                    at = text.find(part, at + 1)
            done = 0
            for start, end in sorted(set(windows)):
                if end <= done:
                    continue
                if m := matcher.search(text, max(start, done), end):
                    found.append((m.start(), m.end(), label, 1 - sum(m.fuzzy_counts) / len(notice)))
                    done = m.end()
        return sorted(found)


@lru_cache(maxsize=1)
def _search() -> NoticeSearch:
    return NoticeSearch()


def scan_text(text: str | None, search: NoticeSearch | None = None) -> dict:
    """Places of names and notices in one text; word numbers count from 0."""
    joined, n = joined_words(text)
    places = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} "
        at = joined.find(wanted)
        while at >= 0:
            places.append((joined.count(" ", 0, at), label))
            at = joined.find(wanted, at + 1)
    notices = (search or _search()).find(joined)
    base = {label for _, label in places}
    return {
        "n_words": n,
        "n_base": len(places),
        "first_word": min((w for w, _ in places), default=None),
        "last_word": max((w for w, _ in places), default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {label for _, _, label, _ in notices})),
        "score": 1.0 if base else max((s for *_, s in notices), default=0.0),
        "notices": [
            {"label": label, "first_word": joined.count(" ", 0, a + 1) - 1, "text": joined[a:b].strip(), "likeness": s}
            for a, b, label, s in notices
        ],
    }


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License names and notices of every whole text.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number,
    first and last place of the names in ``PHRASES``); ``base_labels`` (theirs);
    ``labels`` (the notices' too); ``score`` (likeness of the best find, 0 to 1); and
    ``notices`` with label, place, wording and likeness. A null text counts as
    empty and has no finds. Other columns play no part.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([scan_text(t) for t in batch["text"]])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"first_word": "Int64", "last_word": "Int64"}) if len(out) else out

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, notices array<struct<label string, first_word long, text string, likeness double>>",
    )
