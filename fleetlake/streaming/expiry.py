"""Continuous expiry of bookings left unpaid for 24 hours.

Two facts arrive as streams: a pending booking's creation (event time =
``created_at + 24h``, the moment it would expire) and each deciding gateway
notification (event time = ``received_at``).  For every booking,
``applyInPandasWithState`` keeps the expiry time and the earliest deciding
notification. The two meet by booking code, ignoring case, so it doesn't matter
which comes first. Codes are grouped into buckets by their hash, and each bucket has one event-time timer at its earliest pending expiry.  When the
watermark (the latest ``received_at`` minus ``delay``) reaches a booking's
expiry, the booking is emitted once if nothing decided it in time.  The watermark is defined on the
notification side only, so it follows arrival time as documented.
Creations already behind the watermark are left to the nightly close.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlake.functions.status import BAD_STATUSES, OK_STATUSES
from fleetlake.schemas import TS
from fleetlake.sources.notifications import parse_notifications
from fleetlake.streaming.feed import run

UNPAID_EXPIRY = dt.timedelta(hours=24)

# The state function ships to Python workers by value, so they need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "id long, code string, expires_ms long"
STATE_SCHEMA = "keys array<string>, ids array<long>, codes array<string>, expires array<long>, decided array<long>"
_NONE, _NEVER = -1, 2**62
_FIELDS = ["key", "id", "code", "expires", "decided"]
#: How long a decision waits for its booking to arrive.
_WAIT_MS = 7 * 24 * 3600 * 1000
#: Buckets of a new stream. A restarted stream must keep its number, as bookings stay in their buckets.
BUCKETS = 256


def _merge(entries: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
    """Adds one chunk of facts to a bucket's entries: creation sets code and expiry, decisions keep the earliest."""
    created = pdf["kind"].to_numpy() == "created"
    new = pd.DataFrame({
        "key": pdf["key"].to_numpy(dtype=object),
        "id": np.where(created, pdf["booking_id"].fillna(_NONE).to_numpy(dtype="int64"), _NONE),
        "code": pdf["code"].to_numpy(dtype=object),
        "expires": np.where(created, pdf["event_ms"].to_numpy(dtype="int64"), _NONE),
        "decided": np.where(created, _NEVER, pdf["event_ms"].to_numpy(dtype="int64")),
    })
    both = pd.concat([entries, new], ignore_index=True) if len(entries) else new
    both["decided"] = both.groupby("key")["decided"].transform("min")
    merged = both.groupby(["key", "id"], sort=False).agg(
        code=("code", "first"), expires=("expires", "max"), decided=("decided", "min")).reset_index()
    known = merged.groupby("key")["id"].transform("max") != _NONE
    return merged[(merged["id"] != _NONE) | ~known]


def _timers(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Expiry timers of one bucket of bookings.

    Entries are (lower-case code, booking id, code, expiry ms, earliest deciding ms).
    Whenever the watermark has reached an entry's expiry it is settled: emitted if
    nothing decided it by then, dropped either way.  A decision whose booking has
    not arrived waits a week for it.  The bucket's timer is its earliest deadline.
    """
    entries = pd.DataFrame(dict(zip(_FIELDS, state.get if state.exists else [[]] * 5)))
    if not state.hasTimedOut:
        for pdf in rows:
            if len(pdf):
                entries = _merge(entries, pdf)
    watermark = state.getCurrentWatermarkMs()
    waiting = entries["id"] == _NONE
    due = ~waiting & (entries["expires"] <= watermark)
    expired = entries[due & (entries["decided"] > entries["expires"])]
    deadlines = entries["expires"].where(~waiting, entries["decided"] + _WAIT_MS)
    keep = deadlines > watermark
    if keep.any():
        state.update(tuple(entries.loc[keep, c].tolist() for c in _FIELDS))
        # The timer fires once the watermark passes its timestamp, i.e. when watermark >= deadline.
        state.setTimeoutTimestamp(max(int(deadlines[keep].min()) - 1, watermark))
    elif state.exists:
        state.remove()
    if len(expired):
        yield pd.DataFrame({"id": expired["id"], "code": expired["code"], "expires_ms": expired["expires"]})


def stream_payment_expiry(bookings_stream: DataFrame, feed: DataFrame, out: str, checkpoint: str,
                          delay: str = "1 hour", available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Writes one row per expired booking (id, code, expires_at) to the Parquet sink ``out``.

    The watermark is taken over every feed row's ``received_at``, usable or not.
    Timers are kept in ``buckets`` groups of bookings, so each Python call settles
    many bookings at once. Choose the number for the largest expected count of open
    bookings, and keep it when the stream restarts from its checkpoint.
    """
    created = bookings_stream.where(
        (F.col("payment_status") == "pending") & F.col("created_at").isNotNull()
    ).select(
        F.lower("code").alias("key"), F.col("id").alias("booking_id"), F.lit("created").alias("kind"), "code",
        (F.col("created_at") + F.expr("INTERVAL 24 HOURS")).cast("timestamp").alias("event_time"),
    )
    stamped = feed.withColumn("event_time", F.col("received_at").cast("timestamp"))
    events = parse_notifications(stamped, dedupe=False)
    deciding = events.where(
        F.col("transaction_status").isin(*OK_STATUSES, *BAD_STATUSES)
    ).select(F.lower("order_id").alias("key"), F.lit(None).cast("long").alias("booking_id"), F.lit("decided").alias("kind"),
             F.lit(None).cast("string").alias("code"), "event_time")
    # Every feed row, usable or not, moves the clock.  The watermark sits above the
    # union with these ticks, and the filter that drops them names the event-time
    # column, so the optimizer cannot push it (or the deciding filters) below the
    # watermark and make the clock follow deciding events only.
    ticks = stamped.select(
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("long").alias("booking_id"), F.lit("tick").alias("kind"),
        F.lit(None).cast("string").alias("code"), "event_time",
    )
    clock = deciding.unionByName(ticks).withWatermark("event_time", delay)
    clock = clock.where(F.col("key").isNotNull() | F.col("event_time").isNull())
    facts = clock.unionByName(created).withColumn("event_ms", F.unix_millis("event_time"))
    facts = facts.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    expired = facts.groupBy("bucket").applyInPandasWithState(
        _timers, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    expired = expired.select("id", "code", F.timestamp_millis("expires_ms").cast(TS).alias("expires_at"))
    writer = expired.writeStream.format("parquet").option(
        "path", out
    ).outputMode("append")
    return run(writer, checkpoint, available_now)


STREAM_PAYMENT_EXPIRY_SQL = """
WITH ev AS ({events}),
w AS (SELECT MAX(received_at) - INTERVAL '{delay}' AS wm FROM notifications)
SELECT b.id, b.code, b.created_at + INTERVAL 24 HOUR AS expires_at
FROM bookings b, w
WHERE b.payment_status = 'pending' AND b.created_at IS NOT NULL
  AND b.created_at + INTERVAL 24 HOUR <= w.wm
  AND NOT EXISTS (SELECT 1 FROM ev WHERE lower(ev.order_id) = lower(b.code)
                  AND ev.transaction_status IN ('settlement', 'capture', 'deny', 'cancel', 'expire', 'failure')
                  AND ev.received_at <= b.created_at + INTERVAL 24 HOUR)
"""
