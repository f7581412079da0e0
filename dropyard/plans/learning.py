"""Learned jobs: failure risk of open tasks and catalog suggestions for unmapped SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropyard.operators import learning as L
from dropyard.operators import matching as M
from dropyard.sources.tables import Tables


def task_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.task_outcome_model(t.purchase_tasks, t.order_lines, t.shop_orders, t.products)


def sku_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.sku_match_suggestions(t.order_lines, t.products)
