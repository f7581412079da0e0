"""The purchase queue and the product-mapping backlog: what workers claim next,
what the queue page shows, and which lines still need a catalog mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropyard.functions.columns import normalize_sku
from dropyard.functions.ids import with_sequential_ids
from dropyard.operators.catalog import active_map
from dropyard.operators.reports import _ranked_small, hidden_orders


def next_tasks(tasks: DataFrame, orders: DataFrame, n: int = 1) -> DataFrame:
    """The next ``n`` queued tasks, oldest first; hidden lists do not protect a task."""
    q = tasks.where(F.col("state") == "queued").select(
        "task_id", "order_id", "supplier_url", "quantity", "created_at"
    )
    j = q.join(orders.select("order_id", "order_key", "order_number", "customer_name"), "order_id")
    r = _ranked_small(j, [F.col("created_at").asc_nulls_first(), F.col("task_id").asc()], int(n), "position")
    return r.select(
        "position", "task_id", "order_id", "order_key", "order_number", "customer_name", "supplier_url", "quantity", "created_at"
    )


def waiting_task_rows(tasks: DataFrame, orders: DataFrame, lines: DataFrame, hidden: DataFrame) -> DataFrame:
    """Queued tasks of stored orders not hidden from the queue, with order and line context."""
    q = tasks.where(F.col("state") == "queued").select("task_id", "order_id", "line_id", "quantity", "created_at")
    q = q.join(hidden_orders(hidden, "queue"), "order_id", "left_anti")
    j = q.join(orders.select("order_id", "order_number", "customer_name"), "order_id").join(
        lines.select("line_id", "title", "sku"), "line_id", "left"
    )
    return j.select("task_id", "order_id", "order_number", "customer_name", "title", "sku", "quantity", "created_at")


def waiting_tasks(tasks: DataFrame, orders: DataFrame, lines: DataFrame, hidden: DataFrame) -> DataFrame:
    rows = waiting_task_rows(tasks, orders, lines, hidden)
    numbered = with_sequential_ids(rows, [F.col("created_at").asc_nulls_first(), F.col("task_id").asc()], "position")
    return numbered.select("position", *rows.columns)


def queue_by_order(tasks: DataFrame, orders: DataFrame, lines: DataFrame, hidden: DataFrame) -> DataFrame:
    """The waiting queue grouped by order; tasks keep queue order inside each group."""
    rows = waiting_task_rows(tasks, orders, lines, hidden)
    g = rows.groupBy("order_id").agg(
        F.first("order_number").alias("order_number"),
        F.first("customer_name").alias("customer_name"),
        F.count(F.lit(1)).cast("int").alias("task_count"),
        F.min(F.struct("created_at", "task_id")).alias("_first"),
        F.array_sort(F.collect_list(F.struct("created_at", "task_id"))).alias("_tasks"),
    )
    return g.select(
        "order_id", "order_number", "customer_name", "task_count",
        F.col("_first.created_at").alias("first_created_at"),
        F.col("_first.task_id").alias("first_task_id"),
        F.transform("_tasks", lambda x: x["task_id"]).alias("task_ids"),
    )


def queue_positions(tasks: DataFrame, orders: DataFrame, hidden: DataFrame) -> DataFrame:
    """Waiting orders numbered by their earliest waiting task; position 1 is bought next."""
    q = tasks.where(F.col("state") == "queued").select("task_id", "order_id", "created_at")
    q = q.join(hidden_orders(hidden, "queue"), "order_id", "left_anti").join(
        orders.select("order_id"), "order_id", "left_semi"
    )
    firsts = q.groupBy("order_id").agg(F.min(F.struct("created_at", "task_id")).alias("_first")).select(
        "order_id", F.col("_first.created_at").alias("_c"), F.col("_first.task_id").alias("_t")
    )
    numbered = with_sequential_ids(firsts, [F.col("_c").asc_nulls_first(), F.col("_t").asc()], "position")
    return numbered.select("order_id", "position", (F.col("position") == 1).alias("is_next"))


def unmapped_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, hidden: DataFrame) -> DataFrame:
    """Lines of visible orders whose SKU is blank or not among active catalog SKUs."""
    ls = lines.join(orders.select("order_id"), "order_id", "left_semi").join(
        hidden_orders(hidden, "mapping"), "order_id", "left_anti"
    )
    known = active_map(products).select("sku_norm", F.lit(True).alias("_known"))
    j = ls.withColumn("sku_norm", normalize_sku("sku")).join(known, "sku_norm", "left")
    reason = F.when(F.col("sku_norm") == "", "missing_sku").when(F.col("_known").isNull(), "not_found")
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "line_id", "order_id", "sku", "sku_norm", "title", "reason"
    )


def mapping_backlog(lines: DataFrame, orders: DataFrame, products: DataFrame, hidden: DataFrame) -> DataFrame:
    """Unmapped lines grouped by order, newest order first."""
    u = unmapped_lines(lines, orders, products, hidden)
    g = u.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("missing_lines"),
        F.array_sort(F.collect_list("line_id")).alias("line_ids"),
        F.array_sort(F.collect_set(F.nullif(F.col("sku_norm"), F.lit("")))).alias("missing_skus"),
    )
    j = g.join(orders.select("order_id", "order_number", "customer_name", "created_at"), "order_id")
    numbered = with_sequential_ids(j, [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()], "position")
    return numbered.select(
        "position", "order_id", "order_number", "customer_name", "created_at", "missing_lines", "line_ids", "missing_skus"
    )
