"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dropyard.sources.store import shared_root


def staged_path(df: DataFrame, name: str) -> str:
    """A new folder name for one intermediate table of one run."""
    return f"{shared_root(df.sparkSession)}/staging/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    path = staged_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
