"""Nightly maintenance: complete, expire and fail bookings, free cars, purge logs.

Each step is a transform of the bookings, cars or gateway-log snapshot.  The
steps that look at other rows (a car's bookings, a booking's logs) use a
semi-join or a per-key aggregate, so several matching rows never duplicate
a booking or a car.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.status import BAD_STATUSES, is_terminal
from fleetlake.schemas import TS

UNPAID_EXPIRY = dt.timedelta(hours=24)
FAILURE_GRACE = dt.timedelta(hours=1)
LOG_RETENTION = dt.timedelta(days=30)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast(TS)


def _today(as_of: dt.datetime) -> Column:
    return F.lit(as_of.date()).cast("date")


def completes(as_of: dt.datetime) -> Column:
    """Confirmed bookings whose rental ended before today."""
    return F.coalesce((F.col("status") == "confirmed") & (F.col("end_date") < _today(as_of)), F.lit(False))


def expires(as_of: dt.datetime) -> Column:
    """Pending payments created more than 24 hours before ``as_of``."""
    return F.coalesce(
        (F.col("payment_status") == "pending") & (F.col("created_at") < _ts(as_of - UNPAID_EXPIRY)), F.lit(False)
    )


def complete_finished_bookings(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    return bookings.where(completes(as_of)).select(
        "id", "code", F.lit("completed").alias("status"), "payment_status"
    )


COMPLETE_FINISHED_BOOKINGS_SQL = """
SELECT id, code, 'completed' AS status, payment_status FROM bookings
WHERE status = 'confirmed' AND end_date < DATE '{today}'
"""


def expire_unpaid_bookings(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    return bookings.where(expires(as_of)).select(
        "id", "code", F.col("status").alias("previous_status"), F.lit("cancelled").alias("status"),
        F.lit("expired").alias("payment_status"),
    )


EXPIRE_UNPAID_BOOKINGS_SQL = """
SELECT id, code, status AS previous_status, 'cancelled' AS status, 'expired' AS payment_status FROM bookings
WHERE payment_status = 'pending' AND created_at < TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
"""


def stale_failures(gateway_logs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct lower-case codes with a failure log older than the grace hour."""
    return gateway_logs.where(
        F.col("transaction_status").isin(*BAD_STATUSES) & (F.col("created_at") < _ts(as_of - FAILURE_GRACE))
    ).select(F.lower("code").alias("_code")).distinct()


def fails(bookings: DataFrame, gateway_logs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings with a pending payment and a stale failure log, flagged in ``_fails``."""
    flagged = stale_failures(gateway_logs, as_of).withColumn("_fails", F.lit(True))
    j = bookings.withColumn("_code", F.lower("code")).join(flagged, "_code", "left").drop("_code")
    return j.withColumn(
        "_fails", F.coalesce(F.col("_fails") & (F.col("payment_status") == "pending"), F.lit(False))
    )


def fail_stale_pending(bookings: DataFrame, gateway_logs: DataFrame, as_of: dt.datetime) -> DataFrame:
    return fails(bookings, gateway_logs, as_of).where("_fails").select(
        "id", "code", F.lit("cancelled").alias("status"), F.lit("failed").alias("payment_status")
    )


FAIL_STALE_PENDING_SQL = """
SELECT id, code, 'cancelled' AS status, 'failed' AS payment_status FROM bookings b
WHERE payment_status = 'pending' AND EXISTS (
  SELECT 1 FROM gateway_logs l WHERE lower(l.code) = lower(b.code)
    AND l.transaction_status IN ('deny', 'cancel', 'expire', 'failure')
    AND l.created_at < TIMESTAMP '{as_of}' - INTERVAL 1 HOUR)
"""


def _live(as_of: dt.datetime) -> Column:
    return (F.col("status") == "confirmed") & (F.col("payment_status") == "paid") & (F.col("end_date") >= _today(as_of))


def release_cars_where(cars: DataFrame, bookings: DataFrame, qualifies: Column, as_of: dt.datetime) -> DataFrame:
    """Cars with at least one qualifying booking: previous status, available, live-booking flag."""
    per_car = bookings.groupBy("car_id").agg(
        F.max(F.coalesce(qualifies, F.lit(False))).alias("_q"),
        F.max(F.coalesce(_live(as_of), F.lit(False))).alias("has_live_booking"),
    ).where("_q")
    return cars.select(F.col("id").alias("car_id"), F.col("status").alias("previous_status")).join(
        per_car, "car_id"
    ).select("car_id", "previous_status", F.lit("available").alias("status"), "has_live_booking")


def release_returned_cars(cars: DataFrame, bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    returned = (F.col("status") == "completed") & (F.col("end_date") < _today(as_of))
    return release_cars_where(cars, bookings, returned, as_of)


def release_expired_cars(cars: DataFrame, bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    expired = (F.col("payment_status") == "expired") & (F.col("status") == "cancelled")
    return release_cars_where(cars, bookings, expired, as_of)


_RELEASE_SQL = """
SELECT c.id AS car_id, c.status AS previous_status, 'available' AS status,
       EXISTS (SELECT 1 FROM bookings l WHERE l.car_id = c.id AND l.status = 'confirmed'
               AND l.payment_status = 'paid' AND l.end_date >= DATE '{today}') AS has_live_booking
FROM cars c WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.car_id = c.id AND QUALIFIES)
"""
RELEASE_RETURNED_CARS_SQL = _RELEASE_SQL.replace("QUALIFIES", "b.status = 'completed' AND b.end_date < DATE '{today}'")
RELEASE_EXPIRED_CARS_SQL = _RELEASE_SQL.replace("QUALIFIES", "b.payment_status = 'expired' AND b.status = 'cancelled'")


def purge_gateway_logs(gateway_logs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Log rows inside the 30-day retention window; rows without a time are kept."""
    return gateway_logs.where(
        F.col("created_at").isNull() | (F.col("created_at") >= _ts(as_of - LOG_RETENTION))
    )


PURGE_GATEWAY_LOGS_SQL = """
SELECT * FROM gateway_logs WHERE created_at IS NULL OR created_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
"""


@dataclass
class NightlyClose:
    """Result of one nightly close: the changed bookings and the next snapshots."""

    changes: DataFrame
    bookings: DataFrame
    cars: DataFrame
    gateway_logs: DataFrame


def free_cars(cars: DataFrame, car_ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cars whose id is in ``car_ids`` become available with updated_at = as_of."""
    hit = car_ids.select(F.col("car_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    j = cars.join(hit, "id", "left")
    return j.select(
        *[
            F.when(F.col("_hit"), F.lit("available")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(F.col("_hit"), _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at" else F.col(c)
            for c in cars.columns
        ]
    )


def nightly_close(bookings: DataFrame, cars: DataFrame, gateway_logs: DataFrame, as_of: dt.datetime) -> NightlyClose:
    """The nightly steps in order, as one plan per output table.

    1. Cars with a completed booking that ended before today are freed.
    2. Confirmed bookings that ended before today become completed.
    3. Pending payments older than 24 hours become expired and cancelled.
    4. Cars with an expired, cancelled booking are freed.
    5. Gateway logs older than 30 days are purged.
    6. Bookings still pending with a failure log older than an hour become failed and cancelled.
    Cars of bookings that step from a non-terminal to a terminal status in 2, 3 or 6 are freed.
    """
    b0 = bookings.withColumns({"_s0": F.col("status"), "_p0": F.col("payment_status")})
    b1 = b0.withColumn("status", F.when(completes(as_of), F.lit("completed")).otherwise(F.col("status")))
    exp = expires(as_of)
    b2 = b1.withColumns({
        "status": F.when(exp, F.lit("cancelled")).otherwise(F.col("status")),
        "payment_status": F.when(exp, F.lit("expired")).otherwise(F.col("payment_status")),
    })
    b3 = fails(b2, gateway_logs, as_of)
    compared = b3.withColumns({
        "status": F.when(F.col("_fails"), F.lit("cancelled")).otherwise(F.col("status")),
        "payment_status": F.when(F.col("_fails"), F.lit("failed")).otherwise(F.col("payment_status")),
    }).drop("_fails")

    # The starting values ride along in _s0/_p0, so no self-join is needed to find changes.
    changed = ~F.col("status").eqNullSafe(F.col("_s0")) | ~F.col("payment_status").eqNullSafe(F.col("_p0"))
    new_bookings = compared.withColumn(
        "updated_at", F.when(changed, _ts(as_of)).otherwise(F.col("updated_at"))
    ).select(*bookings.columns)
    changes = compared.where(changed).select("id", "code", "status", "payment_status")

    returned = bookings.where((F.col("status") == "completed") & (F.col("end_date") < _today(as_of))).select("car_id")
    stepped = compared.where(~is_terminal(F.col("_s0")) & is_terminal(F.col("status"))).select("car_id")
    expired = new_bookings.where(
        (F.col("payment_status") == "expired") & (F.col("status") == "cancelled")
    ).select("car_id")
    freed = returned.unionByName(stepped).unionByName(expired)
    return NightlyClose(
        changes=changes,
        bookings=new_bookings,
        cars=free_cars(cars, freed, as_of),
        gateway_logs=purge_gateway_logs(gateway_logs, as_of),
    )


NIGHTLY_CLOSE_SQL = """
WITH s1 AS (
  SELECT id, code, end_date, created_at, payment_status,
         CASE WHEN status = 'confirmed' AND end_date < DATE '{today}' THEN 'completed' ELSE status END AS status,
         status AS s0, payment_status AS p0
  FROM bookings),
s2 AS (
  SELECT id, code, end_date, created_at, s0, p0,
         CASE WHEN payment_status = 'pending' AND created_at < TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
              THEN 'cancelled' ELSE status END AS status,
         CASE WHEN payment_status = 'pending' AND created_at < TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
              THEN 'expired' ELSE payment_status END AS payment_status
  FROM s1),
s3 AS (
  SELECT id, code, s0, p0,
         CASE WHEN f THEN 'cancelled' ELSE status END AS status,
         CASE WHEN f THEN 'failed' ELSE payment_status END AS payment_status
  FROM (SELECT *, payment_status = 'pending' AND EXISTS (
          SELECT 1 FROM gateway_logs l WHERE lower(l.code) = lower(s2.code)
            AND l.transaction_status IN ('deny', 'cancel', 'expire', 'failure')
            AND l.created_at < TIMESTAMP '{as_of}' - INTERVAL 1 HOUR) AS f FROM s2))
SELECT id, code, status, payment_status FROM s3
WHERE status IS DISTINCT FROM s0 OR payment_status IS DISTINCT FROM p0
"""
