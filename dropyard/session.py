"""Recommended session settings for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings the jobs are designed for. AQE re-plans joins from runtime sizes
#: (broadcasting only sides that measure under the threshold) and splits skewed
#: partitions; UTC keeps day boundaries stable; the UI is off for batch runs.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # a repeated JSON key takes its last value
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "dropyard", **conf: str) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
