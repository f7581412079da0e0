"""Worker task reports: quarantine, classification into alert events, and the
last-update-wins merge into the task table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropyard.functions.columns import WHITE_SPACE


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Rows sharing a seq are copies of one landed update; keep one."""
    return updates.dropDuplicates(["seq"])


def accepted(c: Column | str = "state") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(trimmed(col)) > 0, F.lit(False))


def task_update_rejects(updates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Updates without a state (rejected) and updates naming unknown tasks (still applied)."""
    u = distinct_updates(updates).select("seq", "task_id", "state")
    known = tasks.select("task_id").distinct().withColumn("_known", F.lit(True))
    j = u.join(known, "task_id", "left")
    reason = F.when(~accepted(), "state_required").when(F.col("_known").isNull(), "unknown_task")
    return j.select("seq", "task_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def classify(state: Column, error: Column, action: Column) -> tuple[Column, Column]:
    """(event type, resolves) raised by an update, from its raw state lower-cased."""
    s = F.lower(state)
    text = F.lower(F.concat(F.coalesce(error, F.lit("")), F.lit(" "), F.coalesce(action, F.lit(""))))
    event = (
        F.when(s == "verification_required", "verification_required")
        .when(s == "needs_mapping", "mapping_required")
        .when(s == "purchased", "fulfillment_succeeded")
        .when((s == "failed") & text.contains("payment"), "payment_failed")
        .when((s == "failed") & text.contains("tracking"), "tracking_failed")
        .when(s == "failed", "fulfillment_failed")
        .when(s.startswith("processing"), "fulfillment_started")
        .when(s.isin("retry", "retry_scheduled"), "retry_scheduled")
    )
    return event, F.coalesce(s == "purchased", F.lit(False))


def classify_task_updates(updates: DataFrame) -> DataFrame:
    u = distinct_updates(updates).where(accepted())
    event, resolves = classify(F.col("state"), F.col("error_message"), F.col("last_action"))
    return u.select("seq", "task_id", event.alias("event_type"), resolves.alias("resolves"))


def apply_task_updates(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per stored task with accepted updates: the last update's fields (by seq).

    ``max_by`` is partially aggregated before the shuffle, so a task with a huge
    number of reports sends one candidate per partition; applying any split of
    the log in consecutive batches gives the same rows.
    """
    u = updates.where(accepted())
    last = u.groupBy("task_id").agg(
        F.max_by(F.struct("state", "error_message", "supplier_order_id", "last_action", "received_at"), "seq").alias("_u")
    )
    known = tasks.select("task_id")
    return last.join(known, "task_id", "left_semi").select(
        "task_id",
        trimmed(F.col("_u.state")).alias("state"),
        F.col("_u.error_message").alias("error_message"),
        F.col("_u.supplier_order_id").alias("supplier_order_id"),
        F.col("_u.last_action").alias("last_action"),
        F.col("_u.received_at").alias("updated_at"),
    )
