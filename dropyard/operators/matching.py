"""Catalog products that an unmapped SKU may stand for, by its spelling and its titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.functions.columns import normalize_sku
from dropyard.operators.catalog import active_map


def jaccard(a: Column | str, b: Column | str) -> Column:
    """Shared share of two arrays of distinct items; 0 if both are empty."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(0.0))


def similar_sets(left: DataFrame, right: DataFrame, at_least: float) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` text whose token sets have that Jaccard similarity.

    Both tables have ``text`` and ``tokens``, each text once. Two sets this similar must
    share one of their rarest tokens, so only those are joined, and common words
    bring few texts together.
    """
    tokens = left.select("text", "tokens").withColumn("_left", F.lit(True)).union(right.select("text", "tokens", F.lit(False)))
    each = tokens.select("_left", "text", F.explode("tokens").alias("token"))
    often = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.transform(F.array_sort(F.collect_list(F.struct("n", "token"))), lambda t: t["token"])
    sets = each.join(often, "token").groupBy("_left", "text").agg(by_rarity.alias("tokens"))
    size = F.size("tokens")
    rare = F.slice("tokens", F.lit(1), size - F.ceil(size * F.lit(at_least) - F.lit(1e-9)).cast("int") + 1)
    keyed = sets.select("_left", "text", "tokens", F.explode(rare).alias("token"))
    a = keyed.where("_left").select("token", F.col("text").alias("left_text"), F.col("tokens").alias("_a"))
    b = keyed.where("not _left").select("token", F.col("text").alias("right_text"), F.col("tokens").alias("_b"))
    return (
        a.join(b, "token")
        .withColumn("similarity", jaccard("_a", "_b"))
        .where(F.col("similarity") >= at_least)
        .select("left_text", "right_text", "similarity")
        .distinct()
    )


def trigrams(sku: Column | str) -> Column:
    """Distinct runs of three characters; a shorter text is one run."""
    s = F.col(sku) if isinstance(sku, str) else sku
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - 2, F.lit(1))), lambda i: F.substring(s, i, 3)))


def title_words(title: Column | str) -> Column:
    """Distinct lower-cased words of two or more letters or digits."""
    words = F.split(F.lower(F.coalesce(title, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))


def _texts(rows: DataFrame, column: str, tokens: Column) -> DataFrame:
    return rows.select(F.col(column).alias("text"), tokens.alias("tokens")).where("text is not null").dropDuplicates(["text"])


def _best(rows: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("similarity").desc(), "product_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def sku_match_suggestions(lines: DataFrame, products: DataFrame, k: int = 3, at_least: float = 0.5) -> DataFrame:
    """Up to ``k`` active products for each SKU that the active catalog lacks.

    A product is considered if its SKU is spelled alike (runs of three characters),
    or if it is among the ``k`` whose names are most like one of the SKU's titles.
    ``similarity`` is the mean of both likenesses, for the title that fits best.
    """
    unmapped = (
        lines.select(normalize_sku("sku").alias("sku_norm"), "title")
        .where("sku_norm <> ''")
        .join(active_map(products).select("sku_norm"), "sku_norm", "left_anti")
        .groupBy("sku_norm", "title")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    catalog = products.where("is_active").select(
        "product_id", F.col("sku").alias("product_sku"), normalize_sku("sku").alias("_sku"), "product_name"
    ).where("_sku <> ''")

    alike = similar_sets(_texts(unmapped, "sku_norm", trigrams("sku_norm")), _texts(catalog, "_sku", trigrams("_sku")), at_least)
    by_sku = alike.select(F.col("left_text").alias("sku_norm"), F.col("right_text").alias("_sku")).join(catalog, "_sku").select("sku_norm", "product_id")

    named = similar_sets(
        _texts(unmapped, "title", title_words("title")), _texts(catalog, "product_name", title_words("product_name")), at_least
    )
    first_of_name = _best(catalog.select("product_name", "product_id", F.lit(1.0).alias("similarity")), "product_name", k)
    per_title = _best(
        named.select(F.col("left_text").alias("title"), F.col("right_text").alias("product_name"), "similarity").join(
            first_of_name.select("product_name", "product_id"), "product_name"
        ),
        "title", k,
    )
    by_title = unmapped.select("sku_norm", "title").join(per_title.select("title", "product_id"), "title").select("sku_norm", "product_id")

    similarity = (jaccard(trigrams("sku_norm"), trigrams("_sku")) + jaccard(title_words("title"), title_words("product_name"))) / 2
    scored = (
        by_sku.union(by_title)
        .distinct()
        .join(catalog, "product_id")
        .join(unmapped, "sku_norm")
        .groupBy("sku_norm", "product_id", "product_sku", "product_name")
        .agg(F.max(F.struct(similarity.alias("similarity"), "title")).alias("_fit"), F.sum("_lines").alias("lines"))
        .select("sku_norm", "product_id", "product_sku", "product_name", "_fit.*", "lines")
    )
    return _best(scored, "sku_norm", k).select(
        "sku_norm", "rank", "product_id", "product_sku", "product_name", "similarity", "title", "lines"
    )
