"""Reading the notification feed as a stream and running jobs to completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.schemas import NOTIFICATIONS
from fleetlake.sources.storage import path_exists


def read_stream(spark: SparkSession, folder: str, schema: StructType = NOTIFICATIONS,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder``.

    With ``file_glob``, only of the files with such names and of those in folders with such names, as
    a table may be either.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        folder = f"{folder.rstrip('/')}/{{{file_glob}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, NOTIFICATIONS, file_glob, max_files_per_trigger)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the query with its checkpoint; with ``available_now`` waits until the input is drained."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty frame of ``schema`` before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def commit_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Stores one micro-batch's rows exactly once, without overwriting anything.

    Rows go to a fresh attempt folder; a commit marker written afterwards makes
    the attempt visible.  A replayed batch that finds a commit does nothing, and
    an attempt that failed before its commit stays invisible to readers.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{out}/_commits/batch_id={batch_id}"):
        return
    # A leading letter keeps partition discovery from reading the name as a number.
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{out}/data/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("errorifexists").parquet(
        f"{out}/_commits/batch_id={batch_id}/attempt={attempt}"
    )


def committed(spark: SparkSession, out: str) -> DataFrame:
    """All committed micro-batch rows, with their ``batch_id``."""
    commits = spark.read.parquet(f"{out}/_commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    data = spark.read.parquet(f"{out}/data")
    return data.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")
