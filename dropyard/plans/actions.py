"""Operator actions: read marks on notifications, and the ordered replay of
every operator click (clear, restore, mark read)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropyard.operators import lists as L
from dropyard.operators import notifications as N
from dropyard.operators import workers as W
from dropyard.sources.store import TableStore, materialize, new_run_root
from dropyard.sources.tables import Tables


def mark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    changed = materialize(N.mark_read(t.notifications, t.operator_actions))
    store = TableStore(spark, new_run_root(spark, "mark_read"))
    store.write("notifications", N.apply_read_marks(t.notifications, changed), 1)
    store.write("rejected_actions", N.read_action_errors(t.operator_actions), 1)
    return changed


def _cleared(t: Tables) -> DataFrame:
    """What the first and second clear of each list hide, starting from the stored hidden rows or from none.

    Hiding the tasks that workers point to moves the workers to a fallback task,
    so a second clear of ``processing`` can hide one more. No later clear hides
    anything, nor does a second clear of another list.
    """
    workers = materialize(W.fold_heartbeats(t.worker_heartbeats))
    key = ["category", "order_id", "task_id"]
    parts = []
    for start, hidden in (("stored", t.hidden_entries.select(*key)), ("none", t.hidden_entries.select(*key).where(F.lit(False)))):
        for nth, categories in ((1, L.CATEGORIES), (2, ("processing",))):
            current = W.current_task(workers, t.purchase_tasks, hidden)
            for category in categories:
                new = L.clear_list(category, t.shop_orders, t.purchase_tasks, hidden, current).select(*key)
                parts.append(new.select(F.lit(start).alias("start"), F.lit(nth).alias("nth"), *key))
            hidden = hidden.unionByName(new)  # the last category is ``processing``, the only one that depends on it
    return materialize(reduce(DataFrame.unionByName, parts))


def _list_replay(t: Tables, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per clear/restore action its affected count, and the final hidden table.

    A restore empties its list, so an action depends only on whether its category
    was restored before it and on how many clears came since.
    """
    stored = t.hidden_entries
    cleared = _cleared(t)
    clicks = actions.where(F.col("action").isin("clear", "restore") & F.col("category").isin(*L.CATEGORIES))
    earlier = Window.partitionBy("category").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    clicks = clicks.select("seq", "received_at", "action", "category").withColumn(
        "restores", F.coalesce(F.count_if(F.col("action") == "restore").over(earlier), F.lit(0))
    )
    since = Window.partitionBy("category", "restores").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    clicks = clicks.withColumn("nth", F.count_if(F.col("action") == "clear").over(since).cast("int")).withColumn(
        "start", F.when(F.col("restores") == 0, "stored").otherwise("none")
    )

    sizes = cleared.groupBy("category", "start").agg(
        F.count_if(F.col("nth") == 1).alias("first"), F.count_if(F.col("nth") == 2).alias("second")
    )
    kept = stored.groupBy("category").agg(
        F.count_distinct(F.when(F.col("category") == "processing", F.col("task_id")).otherwise(F.col("order_id"))).alias("before")
    )
    first, second, before = (F.coalesce(c, F.lit(0)) for c in ("first", "second", "before"))
    nth = F.col("nth")
    affected = F.when(
        F.col("action") == "clear", F.when(nth == 1, first).when(nth == 2, second).otherwise(0)
    ).otherwise(
        F.when(F.col("start") == "stored", before).otherwise(0)
        + F.when(nth >= 1, first).otherwise(0)
        + F.when(nth >= 2, second).otherwise(0)
    )
    replay = materialize(
        clicks.join(sizes, ["category", "start"], "left")
        .join(kept, "category", "left")
        .withColumn("affected", affected.cast("bigint"))
    )

    restores = replay.where("action = 'restore'").groupBy("category").agg(F.count(F.lit(1)).alias("_all"))
    lasting = (
        replay.where("action = 'clear'")
        .join(restores, "category", "left")
        .where(F.col("restores") == F.coalesce("_all", F.lit(0)))
        .select("category", "start", "nth", F.col("received_at").alias("cleared_at"))
    )
    hidden = stored.join(restores, "category", "left_anti").unionByName(
        cleared.join(lasting, ["category", "start", "nth"]).select(*stored.columns)
    )
    return replay.select("seq", "affected"), hidden


def _read_replay(notes: DataFrame, actions: DataFrame) -> DataFrame:
    """Per read action, the number of notifications whose read time it changed."""
    ok = actions.where(
        ((F.col("action") == "mark_read") & F.col("notification_id").isNotNull())
        | ((F.col("action") == "mark_order_read") & F.col("order_id").isNotNull())
        | (F.col("action") == "mark_all_read")
    )
    by_id = ok.where(F.col("action") == "mark_read").join(
        notes.select("notification_id").distinct(), "notification_id", "left_semi"
    ).select("seq", F.lit(1).cast("bigint").alias("affected"))
    marks = N.read_marks(notes, ok)
    fill_counts = marks.where(F.col("_fill_seq").isNotNull() & (F.col("_ow_seq").isNull() | (F.col("_fill_seq") < F.col("_ow_seq"))))
    fills = fill_counts.groupBy(F.col("_fill_seq").alias("seq")).agg(F.count(F.lit(1)).alias("affected"))
    fill_actions = ok.where(F.col("action") != "mark_read").select("seq")
    fills = fill_actions.join(fills, "seq", "left").select("seq", F.coalesce("affected", F.lit(0)).cast("bigint").alias("affected"))
    return by_id.unionByName(fills)


def apply_operator_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay operator clicks in seq order; one row per action with its outcome."""
    t = Tables(spark, data_dir)
    actions = t.operator_actions
    lists_affected, hidden = _list_replay(t, actions)
    reads = _read_replay(t.notifications, actions)
    changed = materialize(N.mark_read(t.notifications, actions))
    store = TableStore(spark, new_run_root(spark, "apply_operator_actions"))
    store.write("hidden_entries", hidden, 1)
    store.write("notifications", N.apply_read_marks(t.notifications, changed), 1)
    affected = lists_affected.unionByName(reads)
    a = F.col("action")
    valid = (
        (a.isin("clear", "restore") & F.col("category").isin(*L.CATEGORIES))
        | ((a == "mark_read") & F.col("notification_id").isNotNull())
        | ((a == "mark_order_read") & F.col("order_id").isNotNull())
        | (a == "mark_all_read")
    )
    return actions.join(affected, "seq", "left").select(
        "seq",
        "action",
        F.when(valid, "applied").otherwise("error").alias("outcome"),
        F.when(valid, F.coalesce("affected", F.lit(0))).otherwise(0).cast("bigint").alias("affected"),
    )
