"""Stage tables: write a job's result once, reuse it while it is complete.

A stage is a folder under the stage root; each build writes a new attempt folder inside
it, never over an earlier one. An attempt counts as written only when Spark's job commit
left its ``_SUCCESS`` marker, so a run that stopped half-way is rebuilt, never half-read,
and readers take the newest complete attempt. Reading the stage back also cuts the
lineage, so a lost executor later on recomputes from the stage, not from the landed files.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberpanel.session import code_version, stage_root

log = logging.getLogger(__name__)


class EmptySourceError(RuntimeError):
    """A required input has no rows."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail with a clear message when ``df`` is empty (one row is read at most)."""
    if df.isEmpty():
        raise EmptySourceError(f"no {what} found; nothing to build from")
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def input_state(spark: SparkSession, inputs: Sequence[str]) -> list[str]:
    """Each input path with the name, length and modification time of every file below it.

    A table that gains, loses or changes a file so gets another state. Paths that do not exist, and inputs
    that are no paths, stand for themselves.
    """
    jvm = spark.sparkContext._jvm
    state = []
    for path in inputs:
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        state.append(path)
        if fs.exists(root):
            files = fs.listFiles(root, True)
            found = []
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
            state += sorted(found)
    return state


def complete_attempt(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The newest attempt folder under ``path`` holding ``marker``, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    attempts = sorted((st for st in fs.listStatus(root) if st.isDirectory()),
                      key=lambda st: st.getModificationTime(), reverse=True)
    for st in attempts:
        folder = st.getPath().toString()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{marker}")):
            return folder
    return None


def new_attempt(path: str) -> str:
    """A fresh attempt folder under ``path``."""
    return f"{path}/{uuid.uuid4().hex}"


def stage_path(spark: SparkSession, name: str, inputs: Sequence[str], params: dict | None = None,
               stage_dir: str | None = None) -> str:
    """Location of a stage built from the present ``inputs`` with ``params`` by this library version."""
    key = "|".join([code_version(), *input_state(spark, inputs), repr(sorted((params or {}).items()))])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{stage_root(spark, stage_dir)}/{name}/{digest}"


def stage(spark: SparkSession, name: str, build: Callable[[], DataFrame], inputs: Sequence[str],
          params: dict | None = None, stage_dir: str | None = None,
          partition_by: Sequence[str] = (), refresh: bool = False) -> DataFrame:
    """Return stage ``name``: read it when complete, else build, write and read it."""
    path = stage_path(spark, name, inputs, params, stage_dir)
    done = None if refresh else complete_attempt(spark, path)
    if done:
        log.info("reusing stage %s at %s", name, done)
        return spark.read.parquet(done)
    attempt = new_attempt(path)
    log.info("writing stage %s at %s", name, attempt)
    # Stages of detections and panels are as large as their input; zstd keeps them smaller than the default codec.
    writer = build().write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return spark.read.parquet(attempt)


class WorkTables:
    """Intermediate tables of one iterative job, written under the shared checkpoint folder.

    Writing a round's result and reading it back gives the next round a fresh plan and
    a one-round lineage; a lost executor re-reads the table instead of replaying rounds.
    Only folders made by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        from emberpanel.session import checkpoint_root

        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/emberpanel-work/{job}-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._made.append(path)
        return self.spark.read.parquet(path)

    def drop(self, name: str) -> None:
        """Remove table ``name`` if this object wrote it."""
        path = f"{self.root}/{name}"
        if path in self._made:
            self._delete(path)
            self._made.remove(path)

    def close(self) -> None:
        """Remove every table this object wrote, then its own folder."""
        for path in list(self._made):
            self._delete(path)
        self._made.clear()
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)
