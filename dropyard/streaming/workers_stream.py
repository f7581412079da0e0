"""Worker status kept current from the heartbeat stream.

Between batches only the heartbeats are kept that a worker's status can still depend
on. A batch adds its own to them, so late heartbeats count like all others, and any
order of arrival gives the same status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropyard.operators.workers import decisive_beats, fold_parsed, parse_heartbeats
from dropyard.schemas import WORKER_HEARTBEATS, WORKERS
from dropyard.sources.live import LiveStore
from dropyard.sources.tables import stream_log


class WorkerStatusStream:
    """Folds heartbeats into the table ``workers``; offline after ``threshold_seconds`` of silence."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, threshold_seconds: int = 120,
                 source: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root.rstrip("/")
        self.threshold = int(threshold_seconds)
        self.source_path = source or f"{data_dir.rstrip('/')}/worker_heartbeats.parquet"
        self.max_files = max_files_per_trigger

    def store(self) -> LiveStore:
        return LiveStore(self.spark, self.data_dir, f"{self.root}/store")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store()
        if store.run > batch_id:  # committed before a restart
            return
        new = parse_heartbeats(batch)
        kept = store.write("decisive_beats", decisive_beats(store.read("decisive_beats", new.schema).unionByName(new)))
        now = kept.agg(F.max("received_at").alias("judged_at"))
        store.commit(changed={"workers": fold_parsed(kept).crossJoin(now)})

    def run(self) -> None:
        """Process everything available, then stop (resumable from the checkpoint)."""
        beats = stream_log(self.spark, self.source_path, WORKER_HEARTBEATS, self.max_files)
        query = (
            beats.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.root + "/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        """Each worker's status; online is judged at the latest time that any heartbeat was received."""
        silence = F.unix_micros("judged_at") - F.unix_micros("last_heartbeat_at")
        schema = StructType(list(WORKERS.fields)).add("judged_at", "timestamp")
        return self.store().read("workers", schema).select(
            "worker_id", "last_heartbeat_at", "last_action", "current_task_id", "current_task_started_at",
            F.coalesce(silence < self.threshold * 1_000_000, F.lit(False)).alias("online"),
        )
