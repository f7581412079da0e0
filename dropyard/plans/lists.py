"""Dashboard list jobs: clear a list as a snapshot, restore a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropyard.functions.columns import DEFAULT_AS_OF
from dropyard.operators import lists as L
from dropyard.operators import workers as W
from dropyard.sources.store import TableStore, new_run_root
from dropyard.sources.tables import Tables


def clear_list(spark: SparkSession, data_dir: str, category: str = "unfulfilled", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    current = None
    if category == "processing":
        current = W.current_task(W.fold_heartbeats(t.worker_heartbeats), t.purchase_tasks, t.hidden_entries)
    new = L.clear_list(category, t.shop_orders, t.purchase_tasks, t.hidden_entries, current, as_of)
    store = TableStore(spark, new_run_root(spark, "clear_list"))
    written = store.write("cleared_rows", new, 1)
    store.write("hidden_entries", t.hidden_entries.unionByName(written.drop("hidden_total")), 1)
    return written


def restore_list(spark: SparkSession, data_dir: str, category: str = "queue") -> DataFrame:
    t = Tables(spark, data_dir)
    report, remaining = L.restore_list(category, t.hidden_entries)
    store = TableStore(spark, new_run_root(spark, "restore_list"))
    store.write("hidden_entries", remaining, 1)
    return report
