"""Explicit-schema reads of the stored tables and landed logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dropyard.schemas import TABLES
from dropyard.sources.store import is_file, path_exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    A table that does not exist yet reads as empty, as a new store starts out.
    """
    schema = TABLES[name]
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_log(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A landed log, one file or a folder of files, as a stream."""
    if is_file(spark, path):
        # a file stream source watches a folder or a glob; a one-character
        # class turns a single file into a glob that matches just that file
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.read(name)
        return self._cache[name]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
