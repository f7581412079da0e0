"""Task jobs: worker reports (quarantine, merge, alerts) and claiming queued tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropyard.functions.columns import DEFAULT_AS_OF, as_timestamp
from dropyard.operators import catalog as C
from dropyard.operators import notifications as N
from dropyard.operators import queue as Q
from dropyard.operators import reports as R
from dropyard.operators import updates as U
from dropyard.sources.live import LiveStore
from dropyard.sources.store import TableStore, materialize, new_run_root
from dropyard.sources.tables import Tables

CLAIM_STATE = "processing_opened_url"
CLAIM_ACTION = "Worker pulled task"


def apply_task_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    changes = materialize(U.apply_task_updates(t.purchase_tasks, t.task_updates))
    store = TableStore(spark, new_run_root(spark, "apply_task_updates"))
    store.write("purchase_tasks", C.apply_task_changes(t.purchase_tasks, changes), 1)
    return changes


def task_update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rejects = U.task_update_rejects(t.task_updates, t.purchase_tasks)
    store = TableStore(spark, new_run_root(spark, "task_update_rejects"))
    return store.write("task_updates_quarantine", rejects, 1)


def classify_task_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.classify_task_updates(Tables(spark, data_dir).task_updates)


def task_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ev = N.task_notifications(t.task_updates, t.purchase_tasks, t.shop_orders, t.order_lines)
    return ev.select("seq", "event_key", "event_type", "task_id", "order_id", "message", "metadata", "resolves", "received_at")


def run_worker_reports(t: Tables, tasks: DataFrame, notes: DataFrame, updates: DataFrame) -> dict[str, DataFrame]:
    """Apply one batch of worker reports to tasks and notifications."""
    rejects = materialize(U.task_update_rejects(updates, tasks))
    changes = materialize(U.apply_task_updates(tasks, updates))
    events = materialize(N.task_notifications(updates, tasks, t.shop_orders, t.order_lines))
    merged = materialize(N.upsert_notifications(notes, events.select(*N.EVENT_COLUMNS)))
    stamps = N.resolve_notifications(merged, events.select(*N.EVENT_COLUMNS))
    return {
        "rejects": rejects,
        "changes": changes,
        "events": events,
        "tasks": C.apply_task_changes(tasks, changes),
        "notifications": N.apply_resolutions(merged, stamps),
        "resolutions": stamps,
    }


def apply_worker_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine, update tasks, raise and merge alerts, resolve orders; one row per report."""
    t = Tables(spark, data_dir)
    out = run_worker_reports(t, t.purchase_tasks, t.notifications, t.task_updates)
    store = TableStore(spark, new_run_root(spark, "apply_worker_reports"))
    store.write("task_updates_quarantine", out["rejects"], 1)
    store.write("purchase_tasks", out["tasks"], 1)
    store.write("notifications", out["notifications"], 1)
    per_seq = U.distinct_updates(t.task_updates).select("seq", "task_id")
    return (
        per_seq.join(out["rejects"].select("seq", "reason"), "seq", "left")
        .join(out["events"].select("seq", "event_key"), "seq", "left")
        .select(
            "seq",
            "task_id",
            F.when(F.col("reason") == "state_required", "rejected")
            .when(F.col("reason") == "unknown_task", "unknown_task")
            .otherwise("applied")
            .alias("outcome"),
            "event_key",
        )
    )


def upsert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the alerts of both order feeds and the worker reports into notifications."""
    from dropyard.plans.ingest import _both_feeds
    from dropyard.operators import ingest as I

    t = Tables(spark, data_dir)
    events = _all_events(spark, data_dir, t, _both_feeds, I)
    merged = materialize(N.upsert_notifications(t.notifications, events))
    store = TableStore(spark, new_run_root(spark, "upsert_notifications"))
    store.write("notifications", merged, 1)
    return merged.select(
        "event_key", "event_type", "severity", "title", "message", "href", "requires_attention", "created_at", "updated_at"
    )


def _all_events(spark, data_dir, t, both_feeds, I) -> DataFrame:
    versions = both_feeds(spark, data_dir)
    orders = materialize(I.upsert_orders(t.shop_orders, versions))
    order_ev = N.order_notifications(versions.drop("lines"), orders, t.shop_orders).select(*N.EVENT_COLUMNS)
    task_ev = N.task_notifications(t.task_updates, t.purchase_tasks, t.shop_orders, t.order_lines).select(*N.EVENT_COLUMNS)
    return materialize(order_ev.unionByName(task_ev))


def resolve_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    from dropyard.plans.ingest import _both_feeds
    from dropyard.operators import ingest as I

    t = Tables(spark, data_dir)
    events = _all_events(spark, data_dir, t, _both_feeds, I)
    merged = materialize(N.upsert_notifications(t.notifications, events))
    stamps = materialize(N.resolve_notifications(merged, events))
    store = TableStore(spark, new_run_root(spark, "resolve_notifications"))
    store.write("notifications", N.apply_resolutions(merged, stamps), 1)
    return stamps.select("event_key", "order_id", "resolved_at")


def next_tasks_after_refresh(t: Tables, as_of) -> tuple[DataFrame, DataFrame]:
    products = materialize(C.upsert_catalog(t.products, t.catalog_loads))
    changes = C.repair_mappings(t.purchase_tasks, t.order_lines, products, as_of)
    tasks = materialize(C.apply_task_changes(t.purchase_tasks, changes))
    return products, tasks


def claim_tasks(
    spark: SparkSession, data_dir: str, n: int = 1, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Refresh catalog and mappings, then claim the next ``n`` queued tasks.

    Calls with the same ``root`` go on from each other's tables, so a task is never
    handed out twice; the claimed rows are returned as they were before. When
    nothing is queued, the tasks by state are written instead.
    """
    store = LiveStore(spark, data_dir, root)
    products, tasks = next_tasks_after_refresh(store, as_of)
    claimed = materialize(Q.next_tasks(tasks, store.shop_orders, n))
    changes = claimed.select(
        "task_id",
        F.lit(CLAIM_STATE).alias("state"),
        F.lit(CLAIM_ACTION).alias("last_action"),
        as_timestamp(as_of).alias("updated_at"),
    )
    result = materialize(
        claimed.join(tasks.select("task_id", "state"), "task_id").select(
            "position", "task_id", "order_key", "state", "supplier_url", "quantity", "created_at"
        )
    )
    report = {"queue_state_counts": R.task_state_counts(tasks)} if claimed.isEmpty() else {}
    store.commit(
        changed={"products": products, "purchase_tasks": C.apply_task_changes(tasks, changes), **report},
        appended={"claims": claimed.withColumn("claimed_at", as_timestamp(as_of))},
    )
    return result
