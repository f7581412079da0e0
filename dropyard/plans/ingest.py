"""Order ingest jobs: one shared batch pipeline and the jobs exposing its stages.

The pipeline over a batch of landed messages is::

    webhooks ─ verify, quarantine ─┐
                                   ├─ versions ─ orders ─ lines ─ tasks
    pull pages ─ stop rules ───────┘        └─ alerts ─ notifications ─ resolutions

The parsed version log feeds several merges, so it is materialized once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropyard.functions.ids import Ids, arrival_ranks
from dropyard.operators import history as H
from dropyard.operators import ingest as I
from dropyard.operators import notifications as N
from dropyard.schemas import ORDER_LINES, SHOP_ORDERS
from dropyard.sources.store import TableStore, materialize, new_run_root
from dropyard.sources.tables import Tables


@dataclass
class State:
    """The stored tables an order batch merges into."""

    orders: DataFrame
    lines: DataFrame
    tasks: DataFrame
    products: DataFrame
    notifications: DataFrame

    @classmethod
    def of(cls, t: Tables) -> "State":
        return cls(t.shop_orders, t.order_lines, t.purchase_tasks, t.products, t.notifications)


@dataclass
class OrderBatch:
    versions: DataFrame
    orders: DataFrame  # merged, with ``versions`` and ``created``
    batch_lines: DataFrame
    lines: DataFrame  # merged, with ``order_key``
    new_tasks: DataFrame
    events: DataFrame
    notifications: DataFrame  # merged and resolved
    resolutions: DataFrame


@dataclass
class ParsedBatch:
    """Order versions, their line items, and the rank of every arrival."""

    versions: DataFrame
    lines: DataFrame
    ranks: DataFrame


def parse_batch(versions: DataFrame) -> ParsedBatch:
    return ParsedBatch(versions, materialize(I.explode_line_items(versions)), arrival_ranks(versions))


def staged(name: str, rows: DataFrame) -> DataFrame:
    return materialize(rows)


def run_order_batch(
    state: State,
    webhooks: DataFrame | None,
    pages: DataFrame | None,
    secret: bytes | None = I.DEFAULT_SECRET,
    max_pages: int = I.DEFAULT_MAX_PAGES,
    create: bool = True,
    versions: DataFrame | None = None,
    keep: Callable[[str, DataFrame], DataFrame] = staged,
    parsed: ParsedBatch | None = None,
) -> OrderBatch:
    """Merge one batch of order messages (or of ready-made versions) into ``state``.

    ``keep`` stores a merged table and reads it back; each is computed and written once.
    """
    if parsed is None:
        if versions is None:
            versions = I.order_versions(webhooks, pages, secret, max_pages)
        parsed = parse_batch(materialize(versions))
    versions, batch_lines, ids = parsed.versions, parsed.lines, Ids(ranks=parsed.ranks)
    orders = keep("shop_orders", I.upsert_orders(state.orders, versions, ids))
    lines = keep("order_lines", I.upsert_line_items(state.lines, orders, batch_lines, ids))
    new_tasks = materialize(I.create_tasks(state.tasks, lines, state.products, batch_lines, create, ids))
    events = materialize(N.order_notifications(versions.drop("lines"), orders, state.orders).select(*N.EVENT_COLUMNS))
    merged = N.upsert_notifications(state.notifications, events, ids)
    stamps = materialize(N.resolve_notifications(merged, events))
    notes = keep("notifications", N.apply_resolutions(merged, stamps))
    return OrderBatch(versions, orders, batch_lines, lines, new_tasks, events, notes, stamps)


def batch_summary(b: OrderBatch) -> DataFrame:
    """Per order key with an accepted version: versions, created, lines, new tasks, alerts."""
    out = b.orders.where(F.col("versions") > 0).select("order_key", "order_id", "versions", "created")
    count = F.count(F.lit(1)).cast("int")
    for part in (
        b.lines.groupBy("order_id").agg(count.alias("lines")),
        b.new_tasks.groupBy("order_id").agg(count.alias("new_tasks")),
        b.events.groupBy("order_id").agg(F.array_sort(F.collect_set("event_key")).alias("alerts")),
    ):
        out = out.join(part, "order_id", "left")
    return out.select(
        "order_key",
        "versions",
        "created",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("new_tasks", F.lit(0)).alias("new_tasks"),
        F.coalesce("alerts", F.array().cast("array<string>")).alias("alerts"),
    )


# --------------------------------------------------------------------------- stage jobs


def verify_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.verify_signatures(Tables(spark, data_dir).order_webhooks)


def webhook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into accepted and rejected; write both sides."""
    w = Tables(spark, data_dir).order_webhooks
    checked = materialize(I._webhook_checks(w, I.DEFAULT_SECRET).drop("_v"))
    store = TableStore(spark, new_run_root(spark, "webhook_rejects"))
    store.write("webhooks_accepted", checked.where("accepted").select(*w.columns), 1)
    store.write("webhooks_quarantine", checked.where(~F.col("accepted")).select(*w.columns, "reason"), 1)
    return checked.select("seq", "received_at", "accepted", "reason")


VERSION_VIEW = [
    "seq", "order_key", "order_number", "customer_name", "total_price", "current_total_price", "subtotal_price",
    "refunds_total", "currency", "financial_status", "fulfillment_status", "delivery_status", "tracking_number",
    "tags", "item_count", "created_at", "source_updated_at",
]


def normalize_webhook_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Tables(spark, data_dir).order_webhooks
    return I.normalize_webhook_versions(w).select(*VERSION_VIEW)


def read_order_pages(spark: SparkSession, data_dir: str, max_pages: int = I.DEFAULT_MAX_PAGES) -> DataFrame:
    return I.read_order_pages(Tables(spark, data_dir).order_pages, max_pages)


def normalize_paged_orders(spark: SparkSession, data_dir: str, max_pages: int = I.DEFAULT_MAX_PAGES) -> DataFrame:
    p = Tables(spark, data_dir).order_pages
    cols = [c for c in VERSION_VIEW if c != "current_total_price" and c != "tags"]
    return I.normalize_paged_versions(p, max_pages).select(cols[0], "position", *cols[1:])


def _both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return materialize(I.order_versions(t.order_webhooks, t.order_pages))


def explode_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.explode_line_items(_both_feeds(spark, data_dir)).drop("received_at")


def union_order_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.union_order_feeds(_both_feeds(spark, data_dir))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    versions = _both_feeds(spark, data_dir)
    merged = materialize(I.upsert_orders(t.shop_orders, versions))
    store = TableStore(spark, new_run_root(spark, "upsert_orders"))
    store.write("shop_orders", merged.select(*SHOP_ORDERS.fieldNames()), 1)
    return merged.select(
        "order_key", "order_id", "order_number", "customer_name", "total_price", "current_total_price", "refunds_total",
        "financial_status", "fulfillment_status", "delivery_status", "item_count", "updated_at", "versions", "created",
    )


def upsert_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    versions = _both_feeds(spark, data_dir)
    orders = materialize(I.upsert_orders(t.shop_orders, versions))
    lines = materialize(I.upsert_line_items(t.order_lines, orders, I.explode_line_items(versions)))
    store = TableStore(spark, new_run_root(spark, "upsert_line_items"))
    store.write("order_lines", lines.select(*ORDER_LINES.fieldNames()), 1)
    return lines.select("order_key", "line_key", "line_id", "order_id", "title", "sku", "quantity", "price")


def create_tasks(spark: SparkSession, data_dir: str, create: bool = True) -> DataFrame:
    t = Tables(spark, data_dir)
    versions = _both_feeds(spark, data_dir)
    orders = materialize(I.upsert_orders(t.shop_orders, versions))
    batch_lines = materialize(I.explode_line_items(versions))
    lines = materialize(I.upsert_line_items(t.order_lines, orders, batch_lines))
    new = materialize(I.create_tasks(t.purchase_tasks, lines, t.products, batch_lines, create))
    store = TableStore(spark, new_run_root(spark, "create_tasks"))
    store.write("purchase_tasks", t.purchase_tasks.unionByName(new), 1)
    return new.select(
        "task_key", "order_id", "line_id", "supplier_item_id", "supplier_url", "quantity", "state", "error_message", "created_at"
    )


def stale_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.stale_order_versions(_both_feeds(spark, data_dir), t.shop_orders)


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.duplicate_feed_lines(Tables(spark, data_dir).order_lines)


def sync_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ledger = H.sync_run_ledger(t.order_pages, _both_feeds(spark, data_dir), t.shop_orders)
    store = TableStore(spark, new_run_root(spark, "sync_run_ledger"))
    return store.write("sync_runs", ledger, 1)


def last_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ledger = H.sync_run_ledger(t.order_pages, _both_feeds(spark, data_dir), t.shop_orders)
    return H.last_sync(ledger).select("run_id", "started_at", "completed_at", "status", "pages", "imported", "updated")


def order_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    versions = _both_feeds(spark, data_dir)
    orders = materialize(I.upsert_orders(t.shop_orders, versions))
    ev = N.order_notifications(versions.drop("lines"), orders, t.shop_orders)
    return ev.select("seq", "position", "event_key", "event_type", "order_key", "message", "resolves", "received_at")
