"""Which open purchase tasks are likely to fail, learned from the finished ones.

The features are the order's, the line's and the catalog's, and how often tasks of
the same SKU failed. Spark ML fits the model; no rows are collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropyard.functions.columns import normalize_sku, profit_base
from dropyard.operators.catalog import active_map, price_map

FINISHED = ("purchased", "failed")
PRIOR_WEIGHT = 5.0  # pseudo-count pulling a rare SKU's failure rate toward the overall rate
FOLDS = 5  # parts of the past tasks; a task's SKU rate comes from the other parts
FEATURES = ["log_quantity", "log_line_value", "has_buy_price", "margin_ratio", "log_order_total", "paid", "fulfilled",
            "sku_fail_rate", "sku_seen", "mapped"]


def task_features(tasks: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per task with numeric features (no error text or timing, which would leak the outcome)."""
    prices = price_map(products).select("sku_norm", "buy_price")
    mapped = active_map(products).select("sku_norm", F.lit(1.0).alias("mapped"))
    t = tasks.select("task_id", "line_id", "order_id", "state", "quantity")
    j = (
        t.join(lines.select("line_id", "sku", "price"), "line_id", "left")
        .join(orders.select("order_id", "current_total_price", "total_price", "financial_status", "fulfillment_status"),
              "order_id", "left")
        .withColumn("sku_norm", normalize_sku("sku"))
        .join(prices, "sku_norm", "left")
        .join(mapped, "sku_norm", "left")
    )
    qty = F.coalesce(F.col("quantity"), F.lit(1)).cast("double")
    value = (qty * F.coalesce(F.col("price"), F.lit(0)).cast("double"))
    out = j.select(
        "task_id", "state", "sku_norm",
        F.log1p(qty).alias("log_quantity"),
        F.log1p(F.greatest(value, F.lit(0.0))).alias("log_line_value"),
        F.col("buy_price").isNotNull().cast("double").alias("has_buy_price"),
        F.coalesce((F.col("price") - F.col("buy_price")) / F.greatest(F.col("price"), F.lit(0.01)), F.lit(0)).cast("double")
        .alias("margin_ratio"),
        F.log1p(F.greatest(profit_base().cast("double"), F.lit(0.0))).alias("log_order_total"),
        (F.upper("financial_status") == "PAID").cast("double").alias("paid"),
        F.upper("fulfillment_status").isin("FULFILLED", "PARTIALLY_FULFILLED").cast("double").alias("fulfilled"),
        F.coalesce(F.col("mapped"), F.lit(0.0)).alias("mapped"),
        (F.col("state") == "failed").cast("double").alias("label"),
    )
    return out.fillna(0.0, subset=[c for c in FEATURES if c not in ("sku_fail_rate", "sku_seen")])


def _part(seed: int, parts: int) -> Column:
    return F.pmod(F.xxhash64("task_id", F.lit(seed)), F.lit(parts)).cast("int")


def with_sku_rate(tasks: DataFrame, past: DataFrame) -> DataFrame:
    """Add the smoothed share of ``past`` tasks of the same SKU that failed, and how many there were.

    Both tables have ``fold``: 0 to ``FOLDS`` - 1 for past tasks, ``FOLDS`` for others. Tasks
    of a task's own fold don't count, so that no past task sees its own outcome.
    """
    others = F.array_except(F.sequence(F.lit(0), F.lit(FOLDS)), F.array("fold"))
    rates = (
        past.select("sku_norm", "label", F.explode(others).alias("fold"))
        .groupBy("sku_norm", "fold")
        .agg(F.sum("label").alias("_failed"), F.count(F.lit(1)).alias("_n"))
    )
    overall = rates.groupBy("fold").agg((F.sum("_failed") / F.sum("_n")).alias("_p"))
    seen = F.coalesce("_n", F.lit(0))
    rate = (F.coalesce("_failed", F.lit(0.0)) + PRIOR_WEIGHT * F.coalesce("_p", F.lit(0.0))) / (seen + PRIOR_WEIGHT)
    return (
        tasks.join(rates, ["sku_norm", "fold"], "left")
        .join(overall, "fold", "left")
        .withColumn("sku_fail_rate", rate)
        .withColumn("sku_seen", F.log1p(seen.cast("double")))
        .drop("_failed", "_n", "_p")
    )


def task_outcome_model(
    tasks: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame, seed: int = 17, watch_at: float = 0.5
) -> DataFrame:
    """Failure probability for every open task, with the held-out AUC of the model that scored it."""
    feats = task_features(tasks, lines, orders, products)
    finished = feats.where(F.col("state").isin(*FINISHED))
    held_out = _part(seed, 5) == 0
    train = finished.where(~held_out).withColumn("fold", _part(seed + 1, FOLDS))
    held = finished.where(held_out).withColumn("fold", F.lit(FOLDS))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(with_sku_rate(train, train))
    scored_held = model.transform(with_sku_rate(held, train))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored_held)
    open_tasks = feats.where(~F.col("state").isin(*FINISHED) & ~F.lower("state").startswith("cancel")).withColumn(
        "fold", F.lit(FOLDS)
    )
    scored = model.transform(with_sku_rate(open_tasks, train))
    p = vector_to_array("probability")[1]
    return scored.select(
        "task_id", "state", "sku_norm",
        p.alias("fail_probability"),
        (p >= F.lit(watch_at)).alias("watch"),
        F.lit(float(auc)).alias("held_out_auc"),
    )
