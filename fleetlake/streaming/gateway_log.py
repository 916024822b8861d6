"""Continuous ingestion of the feed into typed events, rejects and the gateway log.

Deduplication happens at the sink instead of in streaming state: events are
stored partitioned by ``seq`` bucket, and each micro-batch anti-joins only the
buckets its own seqs fall into.  A replayed micro-batch finds its rows already
stored and appends nothing, and no row is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.status import BAD_STATUSES, OK_STATUSES, WAIT_STATUSES
from fleetlake.operators.payments import match_bookings
from fleetlake.schemas import GATEWAY_LOGS
from fleetlake.sources import notifications as feed_io
from fleetlake.streaming.feed import commit_batch, committed, read_or_empty, run

SEQ_BUCKET_BITS = 20


def _bucket(seq):
    return F.shiftright(seq, SEQ_BUCKET_BITS)


def _append_new(batch: DataFrame, path: str, batch_id: int, buckets: list[int], key: str = "seq") -> DataFrame:
    """Appends the rows of ``batch`` whose key is not stored under ``path``; returns this batch's rows.

    Rows carry the micro-batch id, so a replayed batch reads back what its
    first attempt stored instead of writing it again.
    """
    spark = batch.sparkSession
    batch = batch.withColumn("seq_bucket", _bucket(F.col(key))).withColumn("batch_id", F.lit(batch_id))
    stored = read_or_empty(spark, path, batch.schema)
    if buckets:
        stored = stored.where(F.col("seq_bucket").isin(buckets))
    fresh = batch.join(stored.select(key), key, "left_anti")
    fresh.write.mode("append").partitionBy("seq_bucket").parquet(path)
    written = spark.read.schema(batch.schema).parquet(path)
    if buckets:
        written = written.where(F.col("seq_bucket").isin(buckets))
    return written.where(F.col("batch_id") == batch_id).drop("seq_bucket", "batch_id")


def stream_gateway_log(feed: DataFrame, bookings: DataFrame, gateway_logs: DataFrame, out: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes ``out/events``, ``out/rejects`` and the log rows to add in ``out/gateway_logs``."""
    handled = F.col("transaction_status").isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parsed once per micro-batch; events, rejects and their seq buckets all read this copy.
        classified = feed_io.classify_notifications(batch, dedupe=True).persist()
        try:
            buckets = [r[0] for r in classified.select(_bucket(F.col("seq"))).distinct().collect()]
            events = feed_io.usable(classified)
            fresh = _append_new(events, f"{out}/events", batch_id, buckets)
            _append_new(feed_io.rejected(classified), f"{out}/rejects", batch_id, buckets)
            applied = match_bookings(fresh, bookings).where(handled).select(*events.columns)
            # Ids follow the stored log and the event's seq, and each seq is fresh in one batch only,
            # so earlier batches needn't be read.
            commit_batch(feed_io.append_gateway_log(gateway_logs, applied), f"{out}/gateway_logs", batch_id)
        finally:
            classified.unpersist()

    return run(feed.writeStream.foreachBatch(process), checkpoint, available_now)


def stored_events(spark, out: str) -> DataFrame:
    """The typed events ingested so far (the columns of ``ingest_notifications``)."""
    return spark.read.parquet(f"{out}/events").select(*feed_io.EVENT_COLUMNS)


def stored_logs(spark, out: str) -> DataFrame:
    """The log rows to add to the gateway log."""
    return committed(spark, f"{out}/gateway_logs").select(*GATEWAY_LOGS.fieldNames())


def stored_rejects(spark, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rejects").select("seq", "received_at", "body", "reason")
