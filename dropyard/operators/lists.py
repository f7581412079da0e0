"""Dashboard lists the operator can clear (hide a snapshot of the current
members) and restore (unhide a whole category)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropyard.functions.columns import DEFAULT_AS_OF, as_timestamp, fulfilled

ORDER_CATEGORIES = ("unfulfilled", "mapping", "queue")
CATEGORIES = ORDER_CATEGORIES + ("processing",)


def list_members(category: str, orders: DataFrame, tasks: DataFrame, current: DataFrame | None) -> DataFrame:
    """Current members of a list as (order_id, task_id)."""
    if category == "unfulfilled":
        ids = orders.where(~fulfilled()).select("order_id").distinct()
    elif category == "mapping":
        ids = tasks.where(F.col("state") == "needs_mapping").select("order_id").distinct()
    elif category == "queue":
        ids = tasks.where(F.col("state") == "queued").select("order_id").distinct()
    elif category == "processing":
        if current is None:
            raise ValueError("the processing list needs the current tasks of the workers")
        return current.where(F.col("task_id").isNotNull()).select(
            F.lit(None).cast("bigint").alias("order_id"), "task_id"
        ).distinct()
    else:
        raise ValueError(f"unknown list category: {category!r}")
    return ids.where(F.col("order_id").isNotNull()).select("order_id", F.lit(None).cast("bigint").alias("task_id"))


def _key(category: str) -> str:
    return "task_id" if category == "processing" else "order_id"


def clear_list(
    category: str,
    orders: DataFrame,
    tasks: DataFrame,
    hidden: DataFrame,
    current: DataFrame | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """New hidden rows for the members not yet hidden, with the category's size afterwards."""
    if category not in CATEGORIES:
        raise ValueError(f"unknown list category: {category!r}")
    key = _key(category)
    members = list_members(category, orders, tasks, current)
    existing = hidden.where(F.col("category") == category).where(F.col(key).isNotNull()).select(key).distinct()
    new = members.join(existing, key, "left_anti")
    size = existing.agg(F.count(F.lit(1)).alias("_old")).crossJoin(new.agg(F.count(F.lit(1)).alias("_new")))
    return new.crossJoin(size).select(
        F.lit(category).alias("category"),
        "order_id",
        "task_id",
        as_timestamp(as_of).alias("cleared_at"),
        (F.col("_old") + F.col("_new")).cast("bigint").alias("hidden_total"),
    )


def restore_list(category: str, hidden: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report row, hidden table without the category)."""
    if category not in CATEGORIES:
        raise ValueError(f"unknown list category: {category!r}")
    report = hidden.where(F.col("category") == category).agg(F.count(F.lit(1)).alias("restored")).select(
        F.lit(category).alias("category"), F.col("restored").cast("bigint")
    )
    return report, hidden.where(F.col("category") != category)
