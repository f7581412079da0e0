"""Composite one-row views: headline numbers, the dashboard and the purchasing status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropyard.functions.columns import DEFAULT_AS_OF
from dropyard.operators import reports as R
from dropyard.sources.tables import Tables


def headline(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The store's headline numbers and the visible task counts, in one row."""
    t = Tables(spark, data_dir)
    return R.order_kpis(t.shop_orders, t.hidden_entries, as_of).crossJoin(
        R.visible_task_counts(t.purchase_tasks, t.hidden_entries)
    )


def dashboard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The operator dashboard in one row, all parts read from one version of the tables."""
    from pyspark.sql import functions as F

    from dropyard.operators import history as H
    from dropyard.operators import workers as W

    t = Tables(spark, data_dir)
    kpis = R.order_kpis(t.shop_orders, t.hidden_entries, as_of).select(
        "total_orders", "revenue", "unfulfilled_visible", "orders_today"
    )
    counts = R.visible_task_counts(t.purchase_tasks, t.hidden_entries).select("queue", "needs_mapping", "processing")
    cleared = R.cleared_counts(t.hidden_entries).select(F.col("unfulfilled").alias("cleared_unfulfilled"))
    top = R.top_products(t.order_lines).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "title"))), lambda x: x["title"]).alias("top_titles")
    )
    recent = R.recent_orders(t.shop_orders, t.purchase_tasks).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "order_id"))), lambda x: x["order_id"]).alias("recent_order_ids")
    )
    last = H.last_run_status(t.order_pages).agg(F.max("status").alias("last_sync_status"))
    folded = W.fold_heartbeats(t.worker_heartbeats)
    online = W.worker_liveness(folded, as_of, 120).agg(F.count_if("online").alias("online_workers"))
    current = W.current_task(folded, t.purchase_tasks, t.hidden_entries).agg(
        F.array_sort(F.collect_set("task_id")).alias("current_task_ids")
    )
    return (
        kpis.crossJoin(counts).crossJoin(cleared).crossJoin(top).crossJoin(recent).crossJoin(last)
        .crossJoin(online).crossJoin(current)
        .select(
            F.col("total_orders").cast("bigint"), "revenue", F.col("unfulfilled_visible").cast("bigint"),
            F.col("orders_today").cast("bigint"), F.col("queue").cast("bigint"), F.col("needs_mapping").cast("bigint"),
            F.col("processing").cast("bigint"), F.col("cleared_unfulfilled").cast("bigint"),
            F.coalesce("top_titles", F.array().cast("array<string>")).alias("top_titles"),
            F.coalesce("recent_order_ids", F.array().cast("array<bigint>")).alias("recent_order_ids"),
            "last_sync_status",
            F.col("online_workers").cast("bigint"),
            F.coalesce("current_task_ids", F.array().cast("array<bigint>")).alias("current_task_ids"),
        )
    )


def purchasing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the purchasing flow in one row, over the stored tables as given."""
    from pyspark.sql import functions as F

    from dropyard.operators import catalog as C
    from dropyard.operators import history as H
    from dropyard.operators import queue as Q

    t = Tables(spark, data_dir)
    st = F.col("state")
    states = t.purchase_tasks.agg(
        F.count_if(st == "queued").alias("queued"),
        F.count_if(st == "needs_mapping").alias("needs_mapping"),
        F.count_if(st.startswith("processing")).alias("processing"),
        F.count_if(st == "purchased").alias("purchased"),
        F.count_if(st == "failed").alias("failed"),
    )
    cat = C.catalog_counts(t.products, t.catalog_loads).select("active_products", "file_skus")
    unmapped = Q.unmapped_lines(t.order_lines, t.shop_orders, t.products, t.hidden_entries).agg(
        F.count(F.lit(1)).alias("unmapped_lines")
    )
    last = H.last_run_status(t.order_pages).agg(
        F.max("run_id").alias("last_sync_run_id"), F.max("status").alias("last_sync_status")
    )
    latest = R.latest_tasks(t.purchase_tasks, t.order_lines, t.shop_orders).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "task_id"))), lambda x: x["task_id"]).alias("latest_task_ids")
    )
    return states.crossJoin(cat).crossJoin(unmapped).crossJoin(last).crossJoin(latest).select(
        *[F.col(c).cast("bigint") for c in ("queued", "needs_mapping", "processing", "purchased", "failed",
                                            "active_products", "file_skus", "unmapped_lines", "last_sync_run_id")],
        "last_sync_status",
        F.coalesce("latest_task_ids", F.array().cast("array<bigint>")).alias("latest_task_ids"),
    )
