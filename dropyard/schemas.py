"""Explicit schemas of every stored table and landed log.

Nothing is ever inferred: readers apply these schemas so that a missing or
renamed column fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(38, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = _s(
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("address1", StringType()),
    ("address2", StringType()),
    ("city", StringType()),
    ("province", StringType()),
    ("province_code", StringType()),
    ("zip", StringType()),
    ("country", StringType()),
    ("country_code", StringType()),
    ("phone", StringType()),
)

SHOP_ORDERS = _s(
    ("order_id", LongType()),
    ("order_key", StringType()),
    ("order_number", StringType()),
    ("customer_name", StringType()),
    ("customer_email", StringType()),
    ("shipping_address", ADDRESS),
    ("total_price", MONEY),
    ("subtotal_price", MONEY),
    ("current_total_price", MONEY),
    ("refunds_total", MONEY),
    ("currency", StringType()),
    ("financial_status", StringType()),
    ("fulfillment_status", StringType()),
    ("delivery_status", StringType()),
    ("source_name", StringType()),
    ("shipping_method", StringType()),
    ("tracking_company", StringType()),
    ("tracking_number", StringType()),
    ("tracking_url", StringType()),
    ("tags", ArrayType(StringType())),
    ("item_count", IntegerType()),
    ("created_at", TimestampType()),
    ("created_day", DateType()),
    ("updated_at", TimestampType()),
    ("source_updated_at", TimestampType()),
    ("processed_at", TimestampType()),
    ("cancelled_at", TimestampType()),
    ("closed_at", TimestampType()),
    ("synced_at", TimestampType()),
)

ORDER_LINES = _s(
    ("line_id", LongType()),
    ("order_id", LongType()),
    ("line_key", StringType()),
    ("title", StringType()),
    ("variant_title", StringType()),
    ("sku", StringType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
    ("source_product_id", StringType()),
    ("source_variant_id", StringType()),
    ("image_url", StringType()),
    ("vendor", StringType()),
)

PURCHASE_TASKS = _s(
    ("task_id", LongType()),
    ("task_key", StringType()),
    ("order_id", LongType()),
    ("line_id", LongType()),
    ("supplier_item_id", StringType()),
    ("supplier_url", StringType()),
    ("quantity", IntegerType()),
    ("state", StringType()),
    ("supplier_order_id", StringType()),
    ("error_message", StringType()),
    ("last_action", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

PRODUCTS = _s(
    ("product_id", LongType()),
    ("sku", StringType()),
    ("supplier_item_id", StringType()),
    ("supplier_url", StringType()),
    ("product_name", StringType()),
    ("buy_price", MONEY),
    ("sell_price", MONEY),
    ("category", StringType()),
    ("is_active", BooleanType()),
    ("stock_status", StringType()),
    ("notes", StringType()),
)

CATALOG_LOADS = _s(
    ("load_id", LongType()),
    ("received_at", TimestampType()),
    ("mode", StringType()),
    ("file_name", StringType()),
    ("body", StringType()),
)

ORDER_WEBHOOKS = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("topic", StringType()),
    ("shop_domain", StringType()),
    ("body", BinaryType()),
    ("signature", StringType()),
)

ORDER_PAGES = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("run_id", LongType()),
    ("page_no", IntegerType()),
    ("search_query", StringType()),
    ("body", StringType()),
)

TASK_UPDATES = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("task_id", LongType()),
    ("state", StringType()),
    ("error_message", StringType()),
    ("supplier_order_id", StringType()),
    ("last_action", StringType()),
)

WORKER_HEARTBEATS = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("worker_id", LongType()),
    ("body", StringType()),
)

NOTIFICATIONS = _s(
    ("notification_id", LongType()),
    ("event_key", StringType()),
    ("event_type", StringType()),
    ("severity", StringType()),
    ("title", StringType()),
    ("message", StringType()),
    ("order_id", LongType()),
    ("task_id", LongType()),
    ("href", StringType()),
    ("metadata", StringType()),
    ("requires_attention", BooleanType()),
    ("read_at", TimestampType()),
    ("resolved_at", TimestampType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

HIDDEN_ENTRIES = _s(
    ("category", StringType()),
    ("order_id", LongType()),
    ("task_id", LongType()),
    ("cleared_at", TimestampType()),
)

OPERATOR_ACTIONS = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("action", StringType()),
    ("category", StringType()),
    ("notification_id", LongType()),
    ("order_id", LongType()),
)

TASK_UPDATE_SENDERS = _s(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("worker_id", LongType()),
)

WORKERS = _s(
    ("worker_id", LongType()),
    ("last_heartbeat_at", TimestampType()),
    ("last_action", StringType()),
    ("last_error", StringType()),
    ("current_task_id", LongType()),
    ("current_order_number", StringType()),
    ("current_customer_name", StringType()),
    ("current_product_name", StringType()),
    ("current_task_state", StringType()),
    ("current_task_started_at", TimestampType()),
)

SYNC_RUNS = _s(
    ("run_id", LongType()),
    ("source", StringType()),
    ("started_at", TimestampType()),
    ("completed_at", TimestampType()),
    ("status", StringType()),
    ("imported", LongType()),
    ("updated", LongType()),
    ("pages", IntegerType()),
    ("error_message", StringType()),
)

TABLES: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "purchase_tasks": PURCHASE_TASKS,
    "products": PRODUCTS,
    "catalog_loads": CATALOG_LOADS,
    "order_webhooks": ORDER_WEBHOOKS,
    "order_pages": ORDER_PAGES,
    "task_updates": TASK_UPDATES,
    "task_update_senders": TASK_UPDATE_SENDERS,
    "worker_heartbeats": WORKER_HEARTBEATS,
    "notifications": NOTIFICATIONS,
    "hidden_entries": HIDDEN_ENTRIES,
    "operator_actions": OPERATOR_ACTIONS,
    "workers": WORKERS,
    "sync_runs": SYNC_RUNS,
}
