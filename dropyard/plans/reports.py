"""Report jobs: headline numbers, task counts, order lists, profit, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropyard.functions.columns import DEFAULT_AS_OF
from dropyard.operators import reports as R
from dropyard.sources.tables import Tables


def order_kpis(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.order_kpis(t.shop_orders, t.hidden_entries, as_of)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_sales(Tables(spark, data_dir).shop_orders)


def task_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.task_state_counts(Tables(spark, data_dir).purchase_tasks)


def visible_task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.visible_task_counts(t.purchase_tasks, t.hidden_entries)


def order_task_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.order_task_rollup(t.shop_orders, t.purchase_tasks)


def cleared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cleared_counts(Tables(spark, data_dir).hidden_entries)


def order_profit(spark: SparkSession, data_dir: str, max_lines: int | None = 4) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.order_profit_public(t.shop_orders, t.order_lines, t.products, max_lines)


def profit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.profit_by_day(t.shop_orders, t.order_lines, t.products)


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.latest_order(t.shop_orders, t.order_lines, t.products)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(Tables(spark, data_dir).order_lines)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.recent_orders(t.shop_orders, t.purchase_tasks)


def search_orders(spark: SparkSession, data_dir: str, search: str = "10") -> DataFrame:
    o = Tables(spark, data_dir).shop_orders
    return R.search_orders(o, search).select("order_id", "order_number", "customer_name", "tracking_number")


def filter_by_status(spark: SparkSession, data_dir: str, status: str = "unfulfilled") -> DataFrame:
    t = Tables(spark, data_dir)
    return R.filter_by_status(t.shop_orders, t.purchase_tasks, t.hidden_entries, status).select(
        "order_id", "fulfillment_status", "financial_status"
    )


def page_orders(
    spark: SparkSession, data_dir: str, page: int = 1, per_page: int = 25, search: str = "", status: str = ""
) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.page_orders(t.shop_orders, t.purchase_tasks, t.hidden_entries, page, per_page, search, status)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.order_detail(t.shop_orders, t.order_lines, t.purchase_tasks)


def orders_since(spark: SparkSession, data_dir: str, after_id: int = 0) -> DataFrame:
    return R.orders_since(Tables(spark, data_dir).shop_orders, after_id)


def tasks_by_state(spark: SparkSession, data_dir: str, state: str = "queued") -> DataFrame:
    t = Tables(spark, data_dir)
    return R.tasks_by_state(t.purchase_tasks, t.shop_orders, t.order_lines, state)


def latest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.latest_tasks(t.purchase_tasks, t.order_lines, t.shop_orders)


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.supplier_spend(t.purchase_tasks, t.order_lines, t.products)


def distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_customers_by_day(Tables(spark, data_dir).shop_orders)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_value_quantiles(Tables(spark, data_dir).shop_orders)


def task_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.task_wait_quantiles(Tables(spark, data_dir).purchase_tasks)
