"""Streams over logs split into several files, with a restart from the checkpoint
halfway: the final tables equal those of the batch jobs over the whole logs."""

from __future__ import annotations

from pyspark.sql import functions as F
from dropyard.operators import workers as W
from dropyard.sources.tables import Tables
from dropyard.streaming.workers_stream import WorkerStatusStream


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def texts(df, cols):
    return sorted(str([r[c] for c in cols]) for r in df.select(*cols).collect())


def test_worker_stream_equals_batch_fold_in_reverse(spark, root, tmp_path):
    data = f"{root}/sf0.001"
    beats = Tables(spark, data).worker_heartbeats
    low, high = beats.selectExpr("percentile_approx(seq, array(0.3, 0.7), 1000)").first()[0]

    def land(condition):
        beats.where(condition).coalesce(1).write.mode("append").parquet(f"{tmp_path}/beats")

    def stream():
        return WorkerStatusStream(spark, data, f"{tmp_path}/out", source=f"{tmp_path}/beats", max_files_per_trigger=1)

    # the latest heartbeats land first, and some land twice
    land(F.col("seq") > high)
    land((F.col("seq") > low) & (F.col("seq") <= high))
    stream().run()
    land((F.col("seq") <= low) | (F.col("seq") % 5 == 0))
    stream().run()
    folded = W.fold_heartbeats(beats)
    cols = ["worker_id", "last_heartbeat_at", "last_action", "current_task_id", "current_task_started_at"]
    assert texts(stream().result(), cols) == texts(folded, cols)
    now = beats.agg(F.max("received_at")).first()[0]
    online = {r["worker_id"]: (now - r["last_heartbeat_at"]).total_seconds() < 120 for r in folded.collect()}
    assert {r["worker_id"]: r["online"] for r in stream().result().collect()} == online
    assert stream().store().read("decisive_beats", beats.schema).count() < beats.count()
