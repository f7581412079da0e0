"""Worker status from heartbeats: the folded status row, liveness, and the task
each worker is on.

The fold is expressed as aggregations rather than a window per worker, so one
very chatty worker never lands in a single task: every step is a partial
(map-side) aggregation followed by a small per-worker merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropyard.functions.columns import DEFAULT_AS_OF, as_timestamp
from dropyard.functions.variant import Fields, parse_json
from dropyard.sources.store import materialize

CURRENT_FIELDS = {
    "current_task_id": "task_id",
    "current_order_number": "order_number",
    "current_customer_name": "customer_name",
    "current_product_name": "product_name",
    "current_task_state": "task_state",
}


HEARTBEAT_PATHS = {k: f"$.{k}" for k in (
    "action", "error", "task_id", "order_number", "customer_name", "product_name", "task_state", "clear_current_task",
)}


def parse_heartbeats(beats: DataFrame) -> DataFrame:
    """Typed heartbeat fields; an unparseable body acts as an empty object."""
    v = F.coalesce(parse_json("body"), F.parse_json(F.lit("{}")))
    f = Fields(beats.select("seq", "received_at", "worker_id", v.alias("_v")), "_v", HEARTBEAT_PATHS)
    is_clear = f.truthy("clear_current_task")
    action = (
        F.when(f.v("action").isNotNull(), f.text("action"))
        .when(is_clear, F.lit("Worker idle"))
        .otherwise(F.lit("Heartbeat"))
    )
    return f.df.select(
        "seq",
        "received_at",
        "worker_id",
        is_clear.alias("is_clear"),
        action.alias("action"),
        f.text("error").alias("error"),
        f.integral("task_id").alias("task_id"),
        f.text("order_number").alias("order_number"),
        f.text("customer_name").alias("customer_name"),
        f.text("product_name").alias("product_name"),
        f.text("task_state").alias("task_state"),
    )


def _last_since_clear(field: str) -> Column:
    """Last non-NULL value of ``field`` after the worker's last clear (NULL if a clear came last)."""
    relevant = F.col("is_clear") | F.col(field).isNotNull()
    last = F.max_by(F.struct(F.col("is_clear").alias("c"), F.col(field).alias("v")), F.when(relevant, F.col("seq")))
    return F.when(~last["c"], last["v"])


def fold_heartbeats(beats: DataFrame) -> DataFrame:
    """Each worker's status row after applying its heartbeats in seq order.

    Repeated rows with one seq are copies, and every measure below (max_by,
    min_by, max) is unchanged by copies, so no de-duplication shuffle is needed.
    The bodies are parsed once into a narrow checkpointed projection that the
    three aggregations share, instead of parsing the largest log three times.
    """
    return fold_parsed(materialize(parse_heartbeats(beats)))


def decisive_beats(p: DataFrame) -> DataFrame:
    """The parsed heartbeats that a worker's status can still depend on, whatever lands later.

    These are the last one, the last clear, the last to name each field, the one received
    last, and all that name a task since the last clear: a late one among those can
    change when the current task began. ``fold_parsed`` gives the same rows with them
    as with all.
    """
    names = {src: F.max(F.when(~F.col("is_clear") & F.col(src).isNotNull(), F.col("seq"))) for src in CURRENT_FIELDS.values()}
    marks = p.groupBy("worker_id").agg(
        F.max(F.when(F.col("is_clear"), F.col("seq"))).alias("_clear"),
        F.array(F.max("seq"), F.max(F.when(F.col("is_clear"), F.col("seq"))), F.max_by("seq", F.struct("received_at", "seq")), *names.values()).alias("_seqs"),
    )
    since = F.col("task_id").isNotNull() & ~F.col("is_clear") & (F.col("_clear").isNull() | (F.col("seq") > F.col("_clear")))
    return (
        p.join(marks, "worker_id")
        .where(F.coalesce(F.array_contains("_seqs", F.col("seq")), F.lit(False)) | since)
        .select(*p.columns)
        .dropDuplicates(["worker_id", "seq"])
    )


def fold_parsed(p: DataFrame) -> DataFrame:
    """``fold_heartbeats`` over parsed heartbeats."""
    state = p.groupBy("worker_id").agg(
        F.max_by(F.struct("received_at", "action", "error"), "seq").alias("_last"),
        F.max(F.when(F.col("is_clear"), F.col("seq"))).alias("_last_clear"),
        *[_last_since_clear(src).alias(dst) for dst, src in CURRENT_FIELDS.items()],
    )
    # The current task's start: the first beat of the final run of that task id,
    # i.e. the first beat naming it after the last beat (since the last clear)
    # that named a different task.
    tail = (
        p.where(~F.col("is_clear") & F.col("task_id").isNotNull())
        .select("worker_id", "seq", "received_at", "task_id")
        .join(state.select("worker_id", "_last_clear", "current_task_id"), "worker_id")
        .where(F.col("seq") > F.coalesce(F.col("_last_clear"), F.lit(-(2**63))))
    )
    other = tail.where(F.col("task_id") != F.col("current_task_id")).groupBy("worker_id").agg(
        F.max("seq").alias("_other")
    )
    start = (
        tail.where(F.col("task_id") == F.col("current_task_id"))
        .join(other, "worker_id", "left")
        .where(F.col("seq") > F.coalesce(F.col("_other"), F.lit(-(2**63))))
        .groupBy("worker_id")
        .agg(F.min_by("received_at", "seq").alias("current_task_started_at"))
    )
    return state.join(start, "worker_id", "left").select(
        "worker_id",
        F.col("_last.received_at").alias("last_heartbeat_at"),
        F.col("_last.action").alias("last_action"),
        F.col("_last.error").alias("last_error"),
        *CURRENT_FIELDS.keys(),
        "current_task_started_at",
    )


def worker_liveness(workers: DataFrame, as_of=DEFAULT_AS_OF, threshold_seconds: int = 120) -> DataFrame:
    """Online when the whole seconds since the last heartbeat are under the threshold."""
    now = as_of if isinstance(as_of, Column) else as_timestamp(as_of)
    age = F.greatest(
        F.floor((F.unix_micros(now) - F.unix_micros("last_heartbeat_at")) / F.lit(1_000_000)), F.lit(0)
    ).cast("bigint")
    return workers.select(
        "worker_id",
        "last_heartbeat_at",
        age.alias("age_seconds"),
        F.coalesce(age < F.lit(int(threshold_seconds)), F.lit(False)).alias("online"),
    )


def current_task(workers: DataFrame, tasks: DataFrame, hidden: DataFrame) -> DataFrame:
    """The task each worker works on: its pointer if that task exists and is not
    hidden from the processing list, else the one most recently updated
    processing task if that one is not hidden."""
    hidden_ids = hidden.where((F.col("category") == "processing") & F.col("task_id").isNotNull()).select(
        "task_id"
    ).distinct()
    visible = tasks.select("task_id", "state", "updated_at").join(hidden_ids, "task_id", "left_anti")
    pointer = workers.select("worker_id", F.col("current_task_id").alias("task_id")).join(
        visible.select("task_id", "state"), "task_id"
    )
    fallback_pick = (
        tasks.where(F.col("state").startswith("processing"))
        .agg(F.max_by(F.struct("task_id", "state"), F.struct("updated_at", "task_id")).alias("f"))
        .select(F.col("f.task_id").alias("_fb_id"), F.col("f.state").alias("_fb_state"))
        .where(F.col("_fb_id").isNotNull())
        .join(hidden_ids.withColumnRenamed("task_id", "_fb_id"), "_fb_id", "left_anti")
    )
    # the fallback is a single row at most; attach it with a left join on a constant key
    fb = fallback_pick.withColumn("_k", F.lit(1))
    base = workers.select("worker_id").withColumn("_k", F.lit(1)).join(
        pointer.select("worker_id", F.col("task_id").alias("_p_id"), F.col("state").alias("_p_state")), "worker_id", "left"
    ).join(F.broadcast(fb), "_k", "left")
    has_p = F.col("_p_id").isNotNull()
    return base.select(
        "worker_id",
        F.when(has_p, F.col("_p_id")).otherwise(F.col("_fb_id")).alias("task_id"),
        F.when(has_p, F.col("_p_state")).otherwise(F.col("_fb_state")).alias("state"),
        F.when(has_p, F.lit("pointer")).when(F.col("_fb_id").isNotNull(), F.lit("fallback")).alias("source"),
    )
