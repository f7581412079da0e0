"""Read-side views of the notifications table: the summary counters, the feed
after a cursor, and the sale-alert panel with its profit estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropyard.functions.columns import clamped, as_timestamp, normalize_sku, profit_base
from dropyard.functions.variant import parse_json, v_is_object
from dropyard.operators.catalog import price_map
from dropyard.operators.reports import _ranked_small
from dropyard.schemas import SUM_MONEY


def notification_summary(notes: DataFrame) -> DataFrame:
    unread = F.col("read_at").isNull() & F.col("resolved_at").isNull()
    return notes.agg(
        F.count_if(unread).alias("unread_total"),
        F.count_if(unread & (F.col("event_type") == "order_placed")).alias("unread_new_orders"),
        F.count_if((F.col("severity") == "critical") & F.col("resolved_at").isNull()).alias("open_critical"),
        F.max("created_at").alias("latest_event_at"),
    )


def safe_metadata(c="metadata"):
    """The stored metadata text when it is a JSON object, else ``{}``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(v_is_object(parse_json(col)), col).otherwise(F.lit("{}"))


def notification_feed(notes: DataFrame, since=None, limit: int = 50) -> DataFrame:
    """The newest ``limit`` (1..200) alerts created strictly after ``since``."""
    limit = clamped(limit, 50, 1, 200)
    rows = notes if since is None else notes.where(F.col("created_at") > as_timestamp(since))
    ranked = _ranked_small(rows, [F.col("created_at").desc(), F.col("notification_id").desc()], limit)
    return ranked.select(
        "rank", "notification_id", "event_key", "event_type", "severity", "message",
        safe_metadata().alias("metadata"), "created_at", "read_at", "resolved_at",
    )


def sale_alert_summary(notes: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, n: int = 100) -> DataFrame:
    """Count, unread count and first-line profit over the newest ``n`` new-order alerts."""
    alerts = (
        notes.where(F.col("event_type") == "order_placed")
        .orderBy(F.col("created_at").desc(), F.col("notification_id").desc())
        .limit(n)
        .select("notification_id", "order_id", "read_at")
    )
    wanted = alerts.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    first = (
        lines.join(wanted, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.min_by(F.struct("sku", "quantity"), "line_id").alias("l"))
        .select("order_id", normalize_sku("l.sku").alias("sku_norm"), F.col("l.quantity").alias("quantity"))
        .join(price_map(products).select("sku_norm", "buy_price"), "sku_norm", "left")
        .select("order_id", (F.col("buy_price") * F.coalesce("quantity", F.lit(1))).alias("cost"))
    )
    o = orders.join(wanted, "order_id", "left_semi").select("order_id", profit_base().alias("base"))
    j = alerts.join(o, "order_id", "left").join(first, "order_id", "left")
    gain = F.when(F.col("base").isNotNull() & F.col("cost").isNotNull(), F.col("base") - F.col("cost"))
    return j.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("read_at").isNull()).alias("unread"),
        F.coalesce(F.sum(gain), F.lit(0)).cast(SUM_MONEY).alias("profit"),
    )
