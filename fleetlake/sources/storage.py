"""Snapshot folders, scratch folders and lineage cuts on shared storage.

A job that changes several tables writes every table of the next snapshot into
a new folder and only then publishes it with a marker, so a reader never sees
half of a change.  Nothing is overwritten: each write goes to a new folder, and the
newest published marker names the current snapshot.  Only intermediate tables are
deleted, by the run that stored them and once their result is stored.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PUBLISHED = "_published"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_own_dirs: dict[str, str] = {}
#: Folders stored by this thread since the innermost ``result_of`` began.
_steps = threading.local()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    Only a local session without the setting gets a folder of its own under the
    system temporary folder, the same one for the whole application; on a
    cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not re.match(r"local(\[|$)", context.master):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    if context.applicationId not in _own_dirs:
        _own_dirs[context.applicationId] = tempfile.mkdtemp(prefix="fleetlake-")
    return _own_dirs[context.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df``: later stages read it back instead of recomputing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's intermediate files."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of each query as soon as it ends, not at some later garbage collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    Later stages read the table instead of recomputing ``df``, also after an
    executor is lost.
    """
    path = scratch_dir(df.sparkSession, purpose)
    with _shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    if getattr(_steps, "paths", None) is not None:
        _steps.paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_of(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The table that ``build`` returns, stored; the tables that ``build`` itself stored on the way are removed.

    Nothing else may read those tables later.
    """
    outer, _steps.paths = getattr(_steps, "paths", None), []
    try:
        df = build()
        passed, _steps.paths = _steps.paths, outer
        result = stored(df, purpose)
    finally:
        _steps.paths = outer
    spark = result.sparkSession
    for path in passed:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def new_snapshot_id() -> str:
    """A snapshot name that sorts by creation time and never repeats."""
    return f"snapshot-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


def write_snapshot(tables: dict[str, DataFrame], root: str, snapshot_id: str | None = None) -> str:
    """Writes every table under ``root/<snapshot_id>/`` and then publishes that folder.

    Returns the snapshot folder.  The marker ``root/_published/<snapshot_id>``
    is written only after every table has been written.
    """
    if not tables:
        raise ValueError("no tables to write")
    spark = next(iter(tables.values())).sparkSession
    snap = snapshot_id or new_snapshot_id()
    folder = f"{root.rstrip('/')}/{snap}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(snap,)], "snapshot string").coalesce(1).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/{PUBLISHED}/{snap}"
    )
    return folder


def current_snapshot(spark: SparkSession, root: str) -> str:
    """The folder of the newest published snapshot under ``root``."""
    markers = spark.read.parquet(f"{root.rstrip('/')}/{PUBLISHED}/*")
    snap = markers.agg({"snapshot": "max"}).first()[0]
    return f"{root.rstrip('/')}/{snap}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def local_path(path: str) -> str:
    """Strips a ``file:`` scheme, for checks that look at local folders."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)
