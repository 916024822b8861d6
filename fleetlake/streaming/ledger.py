"""Continuous ledger entries from the notification stream.

The stream's state keeps, per (booking, transaction id) pair, the OK event with the
lowest seq, and when the pair's first event arrived. A pair that arrives for the first
time becomes an entry. If a later micro-batch brings an event with a lower seq, the
entry stays the only one and a correction is stored beside it. So a batch looks only
at its own pairs, never at what earlier ones have written, and a replayed batch finds
itself committed and writes nothing.

All events of a micro-batch share its start time, which Spark keeps in the
checkpoint, also for a replay. That tells new pairs from known ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.status import OK_STATUSES
from fleetlake.operators.payments import LEDGER_COLUMNS, ledger_with_ids, match_bookings
from fleetlake.schemas import TS
from fleetlake.sources.notifications import parse_notifications
from fleetlake.streaming.feed import commit_batch, committed, run

PAIR = ["booking_id", "transaction_id"]
_DETAILS = ["seq", *(c for c in LEDGER_COLUMNS if c not in PAIR)]


def stream_payment_ledger(feed: DataFrame, bookings: DataFrame, payments: DataFrame, out: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stores the entries owed for OK notifications under ``out``, one per pair that ``payments`` lacks."""
    events = parse_notifications(feed, dedupe=False).drop("payload").withColumn("arrived", F.current_timestamp())
    ok = match_bookings(events, bookings).where(F.col("transaction_status").isin(*OK_STATUSES))
    details = F.struct(
        "seq", "arrived", F.col("booking_total").alias("amount"), F.lit("gateway").alias("method"), F.lit("success").alias("status"),
        F.col("settlement_time").cast(TS).alias("paid_at"), "payment_type", "bank", "va_number")
    pairs = ok.groupBy(*PAIR).agg(
        F.min_by(details, F.struct("seq", "arrived")).alias("e"), F.min("arrived").alias("first"), F.max("arrived").alias("last"))
    ledger = payments.select(*(F.col(c).alias(f"_{c}") for c in PAIR))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.join(ledger, (F.col("booking_id") == F.col("_booking_id")) & F.col("transaction_id").eqNullSafe(F.col("_transaction_id")), "left_anti")
        new = F.col("first") == F.col("last")
        rows = [*PAIR, *(F.col(f"e.{c}").alias(c) for c in _DETAILS)]
        commit_batch(batch.where(new).select(rows), f"{out}/entries", batch_id)
        commit_batch(batch.where(~new & (F.col("e.arrived") == F.col("last"))).select(rows), f"{out}/corrections", batch_id)

    return run(pairs.writeStream.outputMode("update").foreachBatch(store), checkpoint, available_now)


def _entries(spark: SparkSession, out: str) -> DataFrame:
    """The entries appended so far, each with the details of its pair's lowest-seq event."""
    better = committed(spark, f"{out}/corrections").groupBy(*PAIR).agg(F.min_by(F.struct(*_DETAILS), "seq").alias("better"))
    better = better.select(F.col("booking_id").alias("_b"), F.col("transaction_id").alias("_t"), "better")
    entries = committed(spark, f"{out}/entries").select(*PAIR, F.struct(*_DETAILS).alias("own"))
    same = (F.col("booking_id") == F.col("_b")) & F.col("transaction_id").eqNullSafe(F.col("_t"))
    return entries.join(better, same, "left").select(*PAIR, F.coalesce("better", "own").alias("e")).select(*PAIR, "e.*")


def appended_entries(spark: SparkSession, out: str) -> DataFrame:
    """The entries appended so far, one per pair."""
    return _entries(spark, out).select(*LEDGER_COLUMNS)


def with_appended(payments: DataFrame, out: str, as_of: dt.datetime) -> DataFrame:
    """The payments table with those of the stream's entries that it lacks, under new ids."""
    ledger = payments.select(*(F.col(c).alias(f"_{c}") for c in PAIR))
    held = (F.col("booking_id") == F.col("_booking_id")) & F.col("transaction_id").eqNullSafe(F.col("_transaction_id"))
    entries = _entries(payments.sparkSession, out).join(ledger, held, "left_anti")
    return payments.unionByName(ledger_with_ids(entries, payments, as_of), allowMissingColumns=True)
