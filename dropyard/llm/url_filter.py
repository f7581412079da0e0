"""Allow or block pages by their URL.

Rules for a host and the start of a path decide where they apply. Elsewhere a
logistic regression on hashed character n-grams of host and path decides. All of
it runs as DataFrame and Spark ML operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, start of the path, verdict). A rule holds for the host and its subdomains; the longest fitting one wins.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

BUCKETS = 1 << 14
#: Labelled URLs used for fitting, the first by hash.
SAMPLE = 20_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null without one."""
    found = None
    for rule_host, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        value = F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def _ngrams(text: Column, size: int, mark: str) -> Column:
    """Distinct character n-grams, marked by the part of the URL they come from."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(size)))))


def _featured(urls: DataFrame) -> DataFrame:
    grams = F.concat(*[_ngrams(F.col(c), n, c[0]) for c in ("host", "path") for n in (3, 4)])
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features").transform(
        urls.withColumn("_grams", grams)
    )


def fit_urls(labelled: DataFrame, sample: int = SAMPLE) -> LogisticRegressionModel | None:
    """Fit on up to ``sample`` different rows of ``host``, ``path`` and ``verdict`` (allow or block).

    Returns None when fewer than two verdicts occur.
    """
    rows = (
        labelled.where("verdict in ('allow', 'block')")
        .select("host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "label")
        .limit(sample)
    )
    if rows.agg(F.count_distinct("label")).collect()[0][0] < 2:
        return None
    return LogisticRegression(
        featuresCol="_features", labelCol="label", regParam=0.01, maxIter=30, probabilityCol="_chances",
        rawPredictionCol="_raw", predictionCol="_predicted",
    ).fit(_featured(rows))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    rules: list[tuple[str, str, str]] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every URL.

    ``labelled`` is a small table of ``url`` and ``verdict`` to learn from; without
    one, the pages that a rule decides are the examples. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null when none fits), ``verdict`` and
    ``block_probability`` (null when the model has nothing to learn from; such
    pages are allowed). A null URL, or one without ``://``, has an empty host and
    path. Other columns play no part.
    """
    judged = (
        pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
        .withColumn("_rule", rule_of(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "_rule.rule", F.col("_rule.verdict").alias("_verdict"))
    )
    if labelled is None:
        examples = judged.select("host", "path", F.col("_verdict").alias("verdict"))
    else:
        examples = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    model = fit_urls(examples)
    if model is None:
        scored = judged.withColumn("block_probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(_featured(judged)).withColumn("block_probability", vector_to_array("_chances")[1])
    own = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("_verdict", own).alias("verdict"), "block_probability")
