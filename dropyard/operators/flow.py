"""How work moves: task states over time, what workers get done, and when they are online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.operators.updates import accepted, distinct_updates, trimmed

_HOUR, _DAY = 3_600_000_000, 86_400_000_000  # microseconds


def _start_of(micros: Column, unit: int) -> Column:
    return F.floor(micros / unit) * unit


def task_moves(updates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Reports that changed their task's state, with the state left and when it had been entered.

    A task starts in its stored state. Reports are taken by ``seq``; those without a
    state or naming an unknown task count for nothing, and one that repeats the
    current state is no move.
    """
    stored = tasks.select(
        "task_id", F.lower(trimmed(F.col("state"))).alias("_stored"), F.unix_micros("updated_at").alias("_since")
    )
    reports = (
        distinct_updates(updates)
        .where(accepted())
        .select("seq", "task_id", F.lower(trimmed(F.col("state"))).alias("to_state"), F.unix_micros("received_at").alias("moved_at"))
        .join(stored, "task_id")
    )
    by_arrival = Window.partitionBy("task_id").orderBy("seq")
    return (
        reports.withColumn("from_state", F.coalesce(F.lag("to_state").over(by_arrival), "_stored"))
        .where("from_state <> to_state")
        .withColumn("entered_at", F.coalesce(F.lag("moved_at").over(by_arrival), "_since"))
        .select("seq", "task_id", "from_state", "to_state", "entered_at", "moved_at")
    )


def task_flow(moves: DataFrame) -> DataFrame:
    """Per pair of states: how many moves, of how many tasks, and the mean seconds before them."""
    per_task = moves.groupBy("from_state", "to_state", "task_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("moved_at") - F.col("entered_at")).alias("_micros")
    )
    return per_task.groupBy("from_state", "to_state").agg(
        F.sum("_n").alias("moves"),
        F.count(F.lit(1)).alias("tasks"),
        (F.sum(F.col("_micros").cast("decimal(38,0)")).cast("double") / F.sum("_n") / 1e6).alias("avg_seconds"),
    )


def worker_throughput_by_hour(moves: DataFrame, senders: DataFrame) -> DataFrame:
    """Per worker and UTC hour, the distinct tasks moved to purchased and to failed.

    Moves whose sender is unknown are counted under a null ``worker_id``.
    """
    done = moves.where(F.col("to_state").isin("purchased", "failed"))
    per_task = (
        done.join(senders.select("seq", "worker_id").dropDuplicates(["seq"]), "seq", "left")
        .groupBy("worker_id", _start_of(F.col("moved_at"), _HOUR).alias("_hour"), "task_id")
        .agg(*[F.max((F.col("to_state") == s).cast("long")).alias(s) for s in ("purchased", "failed")])
    )
    return (
        per_task.groupBy("worker_id", "_hour")
        .agg(F.sum("purchased").alias("purchased"), F.sum("failed").alias("failed"))
        .select("worker_id", F.timestamp_micros("_hour").alias("hour"), "purchased", "failed")
    )


def worker_uptime(heartbeats: DataFrame, threshold_seconds: int = 120) -> DataFrame:
    """Per worker and UTC date: seconds online and how often the worker dropped out.

    A heartbeat keeps its worker online for ``threshold_seconds``, that end
    excluded; what it adds ends early where the next heartbeat takes over. The next
    heartbeat is looked up within the hour, and for an hour's last one among the
    hours' first ones, so that a busy worker's log is never sorted by one task.
    """
    span = int(threshold_seconds) * 1_000_000
    beats = heartbeats.select("worker_id", F.unix_micros("received_at").alias("_at")).distinct()
    beats = beats.withColumn("_hour", _start_of(F.col("_at"), _HOUR))
    firsts = beats.groupBy("worker_id", "_hour").agg(F.min("_at").alias("_first"))
    later = firsts.select(
        "worker_id", "_hour", F.lead("_first").over(Window.partitionBy("worker_id").orderBy("_hour")).alias("_later")
    )
    following = F.coalesce(F.lead("_at").over(Window.partitionBy("worker_id", "_hour").orderBy("_at")), "_later")
    stretches = (
        beats.join(later, ["worker_id", "_hour"])
        .select("worker_id", "_at", following.alias("_next"))
        .select(
            "worker_id", "_at",
            F.least(F.col("_at") + span, "_next").alias("_end"),
            F.coalesce(F.col("_next") > F.col("_at") + span, F.lit(True)).alias("_drops"),
        )
        .where("_end > _at")
    )
    last_day = _start_of(F.col("_end") - 1, _DAY)
    days = stretches.select(
        "*", F.explode(F.sequence(_start_of(F.col("_at"), _DAY), last_day, F.lit(_DAY).cast("long"))).alias("_day")
    )
    online = F.least("_end", F.col("_day") + _DAY) - F.greatest("_at", "_day")
    return days.groupBy("worker_id", F.date_from_unix_date((F.col("_day") / _DAY).cast("int")).alias("day")).agg(
        (F.sum(online) / 1e6).alias("online_seconds"),
        F.count_if(F.col("_drops") & (F.col("_day") == last_day)).alias("dropouts"),
    )
