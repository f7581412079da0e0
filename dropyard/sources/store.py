"""Where jobs keep what they write, and how they cut lineage.

Jobs never write into the folder they read. Every written table goes to a new
version folder under a shared root, so a retried batch writes a fresh version
instead of overwriting a path that is still being read, and readers take the
latest complete version (one with Spark's ``_SUCCESS`` marker).

The shared root comes from the session: ``dropyard.store.dir`` if set, else a
``dropyard`` folder beside ``spark.checkpoint.dir``, else under the SQL
warehouse folder. The checkpoint folder is only set here when the session has
none, as in a local test run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder this library writes under (never a machine-local temp folder)."""
    explicit = _conf(spark, "dropyard.store.dir")
    if explicit:
        return explicit.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/dropyard"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set dropyard.store.dir or spark.checkpoint.dir to a folder that all executors share")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/dropyard"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; set one under the shared root only when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    ckpt = _conf(spark, "spark.checkpoint.dir") or shared_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(ckpt)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once to reliable storage and cut its lineage (``checkpoint``)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned tables under one root: ``<root>/<table>/v=<version>/``.

    ``write`` never overwrites: a version that already exists complete is left as
    it is, which makes re-running a batch with the same version harmless.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:012d}"

    def is_complete(self, table: str, version: int) -> bool:
        return path_exists(self.spark, self.path(table, version) + "/_SUCCESS")

    def versions(self, table: str) -> list[int]:
        out = []
        for name in list_dirs(self.spark, f"{self.root}/{table}"):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{table}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, table: str) -> int | None:
        v = self.versions(table)
        return v[-1] if v else None

    def write(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` of ``table`` (skipped if already complete) and read it back."""
        path = self.path(table, version)
        if not self.is_complete(table, version):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, table: str, schema: StructType, version: int | None = None) -> DataFrame | None:
        """The given (or latest complete) version, or None when there is none."""
        if version is None:
            version = self.latest_version(table)
        if version is None:
            return None
        return self.spark.read.schema(schema).parquet(self.path(table, version))


class BatchLog:
    """Append-only tables written one folder per batch: ``<root>/<table>/batch=<id>/``.

    A batch folder is complete once it has Spark's ``_SUCCESS`` marker; a retried
    batch finds its folder complete and does not write it twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/batch={batch:012d}"

    def append(self, table: str, df: DataFrame, batch: int) -> None:
        path = self.path(table, batch)
        if not path_exists(self.spark, path + "/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)

    def read(self, table: str, schema: StructType, up_to: int | None) -> DataFrame:
        """Rows of every complete batch up to ``up_to`` (inclusive); empty if none."""
        paths = []
        if up_to is not None:
            for name in list_dirs(self.spark, f"{self.root}/{table}"):
                if name.startswith("batch=") and int(name[6:]) <= up_to:
                    p = f"{self.root}/{table}/{name}"
                    if path_exists(self.spark, p + "/_SUCCESS"):
                        paths.append(p)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
