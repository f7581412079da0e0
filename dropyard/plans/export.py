"""Export jobs and schema conformance of older stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropyard.sources.export import order_documents, write_documents
from dropyard.sources.store import materialize, new_run_root
from dropyard.sources.tables import Tables
from dropyard.schemas import SHOP_ORDERS


def export_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    docs = materialize(order_documents(t.shop_orders, t.order_lines, t.purchase_tasks))
    write_documents(docs, new_run_root(spark, "export_order_documents") + "/documents")
    return docs


#: Defaults of columns an older orders table may lack.
ZERO_DEFAULTS = ("total_price", "subtotal_price", "current_total_price", "refunds_total", "item_count")


def conform_schema(orders: DataFrame) -> DataFrame:
    """Add every missing current orders column with its default, in stored order and types."""
    present = set(orders.columns)
    cols = []
    for f in SHOP_ORDERS.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            if f.name in ZERO_DEFAULTS:
                default = F.lit(0)
            elif f.name == "tags":
                default = F.array()
            else:
                default = F.lit(None)
            cols.append(default.cast(f.dataType).alias(f.name))
    return orders.select(*cols)
