"""Worker status jobs: fold heartbeats, liveness, current task, status view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropyard.functions.columns import DEFAULT_AS_OF
from dropyard.operators import workers as W
from dropyard.sources.store import TableStore, new_run_root
from dropyard.sources.tables import Tables


def fold_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    store = TableStore(spark, new_run_root(spark, "fold_heartbeats"))
    return store.write("workers", W.fold_heartbeats(t.worker_heartbeats), 1)


def worker_liveness(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, threshold_seconds: int = 120
) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.worker_liveness(W.fold_heartbeats(t.worker_heartbeats), as_of, threshold_seconds)


def current_task(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.current_task(W.fold_heartbeats(t.worker_heartbeats), t.purchase_tasks, t.hidden_entries)


def worker_status_summary(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, threshold_seconds: int = 120
) -> DataFrame:
    t = Tables(spark, data_dir)
    folded = W.fold_heartbeats(t.worker_heartbeats)
    live = W.worker_liveness(folded, as_of, threshold_seconds)
    cur = W.current_task(folded, t.purchase_tasks, t.hidden_entries)
    queued = t.purchase_tasks.agg(F.count_if(F.col("state") == "queued").alias("queued_tasks"))
    return (
        live.select("worker_id", "online", "age_seconds")
        .join(folded.select("worker_id", "last_action", "last_error"), "worker_id")
        .join(cur.select("worker_id", "task_id", F.col("state").alias("task_state")), "worker_id", "left")
        .crossJoin(queued)
        .select("worker_id", "online", "age_seconds", "last_action", "last_error", "task_id", "task_state",
                F.col("queued_tasks").cast("bigint"))
    )
