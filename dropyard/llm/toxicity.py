"""Toxic documents by class-conditional Kneser-Ney models of words and phrases.

Two models read a text word by word: one has the counts of toxic texts, one those
of ordinary texts. Both back off to the same shared counts, in how many classes an
expression was seen, so that a rare one counts for neither class. Their vocabulary
is what several toxic texts share; all other words are one unknown word to both, so a
long text doesn't gather strength from its rare words. Two neighbouring words count as
a phrase of their own, so that ordinary words can be toxic together.

A text scores by two differences of the models' log-likelihoods: the one per word of the
whole text, to which words that speak for ordinary texts count as much as those that
speak against them, and the one of the few places that speak for the toxic model the
most, so that a few insults don't vanish in a long text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dropyard.llm.staging import staged

#: Strongest places that count by themselves, and toxic texts that must share a word or phrase for the models to know it.
DECIDING, SHARED_TEXTS = 3, 3
DISCOUNT = 0.75
#: Scripts without spaces between words (Thai to Lao, Burmese, Khmer, kana, Han): each letter is a word.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF)]

_FACTORS = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Of each UTF-16 unit: its small letter, 48 for a digit or 0 for all else; and whether it is a word by itself."""
    letters, alone = np.zeros(65536, np.uint64), np.zeros(65536, bool)
    for code in range(65536):
        c = chr(code)
        if c.isdigit():
            letters[code] = 48
        elif c.isalpha() or unicodedata.category(c)[0] == "M":
            letters[code] = ord(c.lower()[0])
    for first, last in UNSPACED:
        alone[first : last + 1] = True
    return letters, alone


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, whatever its case."""
    units = np.frombuffer(unicodedata.normalize("NFC", text or "").encode("utf-16-le", "replace"), np.uint16)
    letters, alone = (table[units] for table in _alphabet())
    start = letters > 0
    start[1:] &= (letters[:-1] == 0) | alone[1:] | alone[:-1]
    at = np.flatnonzero(start)
    if not len(at):
        return np.empty(0, np.int64)
    place = np.arange(len(units))
    place -= np.maximum.accumulate(np.where(start, place, 0))
    return np.add.reduceat(letters * _FACTORS[place % len(_FACTORS)], at).view(np.int64)


def phrase_codes(words: np.ndarray) -> np.ndarray:
    """A hash of every word but the first together with the word before it."""
    before = words[:-1].view(np.uint64)
    return ((before ^ (before >> np.uint64(29))) * _FACTORS[0] + words[1:].view(np.uint64)).view(np.int64)


def _expressions(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and distinct phrases of a text."""
    words = word_codes(text)
    return np.unique(words), np.unique(phrase_codes(words))


def _in_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each word and each phrase."""
    for batch in batches:
        for phrase, seen in enumerate(zip(*map(_expressions, batch["text"]))):
            codes, n = np.unique(np.concatenate(seen), return_counts=True)
            yield pd.DataFrame({"phrase": phrase == 1, "code": codes, "n": n})


def _counter(known: tuple[np.ndarray, np.ndarray]):
    """Counts, per class, the texts that hold each of the ``known`` words and phrases (sorted), and all others together."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                for phrase, seen in enumerate(zip(*map(_expressions, texts))):
                    n = np.bincount(_places(np.concatenate(seen), known[phrase]) + 1, minlength=len(known[phrase]) + 1)
                    rows = pd.DataFrame({"phrase": phrase == 1, "known": True, "code": np.append(0, known[phrase])})
                    rows.loc[0, "known"] = False
                    yield rows.assign(ordinary=n * (1 - toxic), toxic=n * toxic)[n > 0]

    return count


def _places(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each code stands in ``known`` (sorted), or -1."""
    if not len(known):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, at, -1)


def log_ratios(counts: DataFrame) -> DataFrame:
    """``ratio`` of every word's and phrase's likelihood in toxic texts to that in ordinary ones, as a log.

    ``counts`` has ``phrase`` (or a word), ``known`` (false: all others together), ``code`` and the
    number of ``ordinary`` and ``toxic`` texts that hold it. Above 0 it speaks for toxic texts, below 0 for
    ordinary ones. Without texts of both classes there are no ratios.
    """
    kinds = [F.count_if(F.col(c) > 0).alias(f"_{c}_kinds") for c in ("ordinary", "toxic")]
    totals = counts.groupBy("phrase").agg(F.sum("ordinary").alias("_ordinary"), F.sum("toxic").alias("_toxic"), *kinds)
    seen = (F.col("ordinary") > 0).cast("int") + (F.col("toxic") > 0).cast("int")
    shared = seen / (F.col("_ordinary_kinds") + F.col("_toxic_kinds"))

    def likelihood(c: str) -> Column:
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0)) + DISCOUNT * F.col(f"_{c}_kinds") * shared) / F.col(f"_{c}")

    return (
        counts.join(F.broadcast(totals), "phrase")  # two rows
        .where((F.col("_ordinary") > 0) & (F.col("_toxic") > 0))
        .select("phrase", "known", "code", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))
    )


class ToxicityModel:
    """Log ratios of words and phrases, what the two differences weigh, and the sum at which either label is as likely."""

    def __init__(self, ratios: pd.DataFrame):
        """``ratios`` has ``phrase``, ``known``, ``code`` and ``ratio``, as ``log_ratios`` gives them."""
        ratios = ratios.astype({"phrase": bool, "known": bool}).sort_values("code")
        self.codes, self.ratios = [], []
        for phrase in (False, True):
            rows = ratios[ratios["known"] & (ratios["phrase"] == phrase)]
            self.codes.append(rows["code"].to_numpy(np.int64))
            self.ratios.append(rows["ratio"].to_numpy(np.float32))
        unknown = ratios.loc[~ratios["known"] & ~ratios["phrase"], "ratio"]
        self.ratios[0] = np.append(self.ratios[0], np.float32(unknown.sum()))  # found at place -1
        self.ratios[1] = np.append(self.ratios[1], np.float32(-np.inf))  # an unknown phrase leaves its words to speak
        self.weights, self.middle = np.zeros(2), float("inf")

    def differences(self, text: str | None) -> tuple[float, float]:
        """How much likelier a text is to the toxic model than to the other, in logs.

        First per word of the whole text, then the mean of the ``DECIDING`` strongest places; missing
        ones count as 0. A place is a word, alone or with the word before it, whichever is stronger.
        """
        codes = word_codes(text)
        if not len(codes):
            return 0.0, 0.0
        found = self.ratios[0][_places(codes, self.codes[0])]
        whole = float(found.mean(dtype=np.float64))
        found[1:] = np.maximum(found[1:], self.ratios[1][_places(phrase_codes(codes), self.codes[1])])
        if len(found) > DECIDING:
            found = np.partition(found, -DECIDING)[-DECIDING:]
        return whole, float(np.maximum(found, 0).sum(dtype=np.float64)) / DECIDING

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic (0 to 1)."""

        @pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            strength = np.array([self.differences(t) for t in texts]).reshape(-1, 2) @ self.weights
            return pd.Series(1 / (1 + np.exp(np.minimum(self.middle - strength, 700))) if self.middle < np.inf else 0.0 * strength)

        return probability(text)

    def calibrate(self, rows: DataFrame) -> bool:
        """Set the weights and the middle by rows of ``text`` and ``toxic``; false if they lack a class."""

        def differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = np.array([self.differences(t) for t in batch["text"]]).reshape(-1, 2)
                # steps so wide that the driver gets few rows, however many texts there are
                yield pd.DataFrame({"whole": np.round(found[:, 0] * 200) / 200, "strongest": np.round(found[:, 1] * 20) / 20, "toxic": batch["toxic"]})

        spread = (
            rows.select("text", "toxic")
            .mapInPandas(differences, "whole double, strongest double, toxic int")
            .groupBy("whole", "strongest", "toxic")
            .agg(F.count(F.lit(1)).alias("n"))
            .toPandas()
        )
        if spread["toxic"].nunique() < 2:
            return False
        self.weights, self.middle = _calibrated(spread)
        return True


def _calibrated(values: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Weights of the two differences and the middle of a logistic curve, over (whole, strongest, toxic, n) rows.

    The weights are those of a logistic regression; a difference that would count against
    toxicity is left out. The middle is where the fewest rows fall on the wrong side, in the
    widest gap between strengths if there are several.
    """
    x, y = values[["whole", "strongest"]].to_numpy(float), values["toxic"].to_numpy(float)
    n = values["n"].to_numpy(float)
    weight = n / n.sum()
    mean = weight @ x
    spread = np.sqrt(weight @ (x - mean) ** 2)
    used = spread > 0
    weights = np.zeros(2)
    while used.any():
        design = np.column_stack([(x - mean)[:, used] / spread[used], np.ones(len(x))])
        ridge = np.append(np.full(used.sum(), 1e-3), 1e-6)
        beta = np.zeros(len(ridge))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
            slope = design.T @ (weight * (y - p)) - ridge * beta
            bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(ridge)
            beta = beta + np.linalg.solve(bend, slope)
        if (beta[:-1] > 0).all():
            weights[used] = beta[:-1] / spread[used]
            break
        used[np.flatnonzero(used)[np.argmin(beta[:-1])]] = False
    if not used.any():  # the classes do not differ: nothing is toxic
        return weights, float("inf")
    edges, at = np.unique(x @ weights, return_inverse=True)
    toxic, ordinary = np.bincount(at, n * y), np.bincount(at, n * (1 - y))
    wrong = (np.cumsum(toxic) + ordinary.sum() - np.cumsum(ordinary))[:-1]
    best = np.lexsort((-np.diff(edges), wrong))[0]
    return weights, float(edges[best] + edges[best + 1]) / 2


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``doc_id``, ``text``, ``toxic`` (0 or 1).

    Four fifths of the rows give the counts and the rest set the threshold. Rows
    without a label are left out; a null text counts as empty. Only the words and
    phrases that several toxic texts share reach the driver, one number each. Without
    examples of both classes every text scores 0.
    """
    rows = labelled.where("toxic in (0, 1)").select(
        "text", F.col("toxic").cast("int").alias("toxic"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("_held")
    )
    learnt = rows.where("not _held").select("text", "toxic")
    shared = (
        learnt.where("toxic = 1")
        .select("text")
        .mapInPandas(_in_texts, "phrase boolean, code long, n long")
        .groupBy("phrase", "code")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= SHARED_TEXTS)
        .select("phrase", "code")
        .toPandas()
    )
    known = tuple(np.sort(shared.loc[shared["phrase"] == phrase, "code"].to_numpy(np.int64)) for phrase in (False, True))
    counts = staged(
        learnt.mapInPandas(_counter(known), "phrase boolean, known boolean, code long, ordinary long, toxic long")
        .groupBy("phrase", "known", "code")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")),
        "words",
    )
    model = ToxicityModel(log_ratios(counts).toPandas())
    if len(model.codes[0]) and not model.calibrate(rows.where("_held")):
        model.calibrate(rows)  # too few rows to hold any back
    return model


def score_documents(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every whole text; a null text scores as an empty one."""
    return (
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
        .select("doc_id", model.score(F.col("_text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
