"""Queue and mapping-backlog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropyard.operators import queue as Q
from dropyard.sources.tables import Tables


def next_tasks(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.next_tasks(t.purchase_tasks, t.shop_orders, n)


def waiting_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.waiting_tasks(t.purchase_tasks, t.shop_orders, t.order_lines, t.hidden_entries)


def queue_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.queue_by_order(t.purchase_tasks, t.shop_orders, t.order_lines, t.hidden_entries)


def queue_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.queue_positions(t.purchase_tasks, t.shop_orders, t.hidden_entries)


def unmapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.unmapped_lines(t.order_lines, t.shop_orders, t.products, t.hidden_entries)


def mapping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.mapping_backlog(t.order_lines, t.shop_orders, t.products, t.hidden_entries)
