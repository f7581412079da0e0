"""Nested JSON export of orders with their lines and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropyard.operators.reports import order_detail
from dropyard.schemas import SHOP_ORDERS

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def order_documents(orders: DataFrame, lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per order: ``document``, a JSON object of every order column plus ``items``.

    Lines are aggregated per order before the join, so each order's document is
    built from one pre-grouped row.
    """
    detail = order_detail(orders, lines, tasks)
    item_cols = [c for c in detail.columns]
    items = detail.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("line_id", *[c for c in item_cols if c != "line_id"]))).alias("items")
    )
    j = orders.join(items, "order_id", "left").withColumn(
        "items", F.coalesce(F.col("items"), F.array().cast(items.schema["items"].dataType))
    )
    doc = F.to_json(F.struct(*SHOP_ORDERS.fieldNames(), "items"), JSON_OPTIONS)
    return j.select("order_id", doc.alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the documents as JSON Lines text files (one document per line)."""
    docs.select("document").write.mode("errorifexists").text(path)
