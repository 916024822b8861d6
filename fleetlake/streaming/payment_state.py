"""Continuous payment state per booking from the notification stream.

The webhook fold is an aggregation (``fold_writes``), so the stream keeps one
state row per booking holding, per column, the value of the highest-seq event
that wrote it.  A late event with a lower seq cannot override a higher one,
and a repeated delivery re-applies the same value.  Each micro-batch's updated
rows are stored under their batch id and a fresh
attempt and become visible with a commit marker.  The current state is the
newest committed row per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.status import BAD_STATUSES, OK_STATUSES, WAIT_STATUSES
from fleetlake.operators.payments import STATE_COLUMNS, apply_folded, fold_writes, match_bookings, webhook_writes
from fleetlake.sources.notifications import parse_notifications
from fleetlake.streaming.feed import commit_batch, committed, run


def stream_payment_state(feed: DataFrame, bookings: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    events = parse_notifications(feed, dedupe=False)
    st = F.col("transaction_status")
    applied = match_bookings(events, bookings).where(st.isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES))
    folded = fold_writes(applied, "booking_id", "seq", webhook_writes())

    def store(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out, batch_id)

    return run(folded.writeStream.outputMode("update").foreachBatch(store), checkpoint, available_now)


def current_state(spark: SparkSession, out: str, bookings: DataFrame) -> DataFrame:
    """Per booking with an applied event: code and the payment columns, as the batch fold gives them."""
    stored = committed(spark, out)
    fold_cols = [c for c in stored.columns if c.startswith("_w_")]
    newest = stored.groupBy("booking_id").agg(
        F.max_by(F.struct(*fold_cols), F.col("batch_id")).alias("s")
    ).select(F.col("booking_id").alias("id"), "s.*")
    return apply_folded(bookings, newest, "id", STATE_COLUMNS).select("code", *STATE_COLUMNS)
