"""Notification read-side jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropyard.operators import alerts as A
from dropyard.sources.tables import Tables


def notification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.notification_summary(Tables(spark, data_dir).notifications)


def notification_feed(spark: SparkSession, data_dir: str, since: str | None = None, limit: int = 50) -> DataFrame:
    return A.notification_feed(Tables(spark, data_dir).notifications, since, limit)


def sale_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.sale_alert_summary(t.notifications, t.shop_orders, t.order_lines, t.products)
