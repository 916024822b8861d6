"""Bookings that the gateway was paid for after the shop had given them up."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.status import OK_STATUSES
from fleetlake.operators.availability import blocked_days
from fleetlake.operators.overlaps import first_come
from fleetlake.schemas import TS
from fleetlake.sources.storage import stored


@dataclass
class LatePayments:
    """``decisions``: one row per late payment. The other tables are complete new versions."""

    decisions: DataFrame
    bookings: DataFrame
    cars: DataFrame
    payments: DataFrame


def late_payments(bookings: DataFrame, gateway_logs: DataFrame) -> DataFrame:
    """Unpaid bookings whose last final log row says that the gateway has the money, with its time as ``paid_at``."""
    final = gateway_logs.where(F.col("created_at").isNotNull() & ~F.col("transaction_status").isin("pending", "authorize"))
    last = final.groupBy(F.lower("code").alias("key")).agg(F.max(F.struct("created_at", "id", "transaction_status")).alias("log"))
    unpaid = F.coalesce(F.col("payment_status") != "paid", F.lit(True)) & F.coalesce(F.col("status") != "completed", F.lit(True))
    return bookings.where(unpaid).withColumn("key", F.lower("code")).join(last.where(F.col("log.transaction_status").isin(*OK_STATUSES)), "key").select(
        "id", "code", "car_id", "start_date", "end_date", "total", F.col("log.created_at").alias("paid_at"))


def settle_late_payments(
    bookings: DataFrame, gateway_logs: DataFrame, cars: DataFrame, payments: DataFrame, as_of: dt.datetime,
) -> LatePayments:
    """Confirms late paid bookings in the order of payment while their car is free, and refunds the rest.

    The car must be free of bookings that already have it, and of those confirmed
    before. Confirmed bookings count as paid from then on, so a second run finds none
    of them.
    """
    stamp = F.lit(as_of).cast(TS)
    late = stored(late_payments(bookings, gateway_logs), "late-payments")
    ahead = late.where((F.col("start_date") > F.lit(as_of.date())) & (F.col("start_date") <= F.col("end_date"))).join(
        cars.select(F.col("id").alias("car_id")), "car_id", "left_semi")
    days = ahead.select("id", "car_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    taken = days.join(blocked_days(bookings), ["car_id", "day"], "left_semi").select("id").distinct()
    free = stored(ahead.join(taken, "id", "left_anti"), "late-payments")
    back = stored(first_come(free).where("id = kept_id").select("id", F.lit(True).alias("back")), "late-payments")
    decisions = late.join(back, "id", "left").withColumn("decision", F.when(F.col("back"), "reinstate").otherwise("refund"))
    decisions = stored(decisions, "late-payments")

    paid = decisions.where("back").select("id", F.col("paid_at").alias("paid"))
    known = F.col("paid").isNotNull()
    next_id = payments.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    settled = payments.where("status = 'success'").select(F.col("booking_id").alias("id"))
    entries = decisions.where("back").join(settled, "id", "left_anti").select(
        (next_id + F.col("id")).alias("id"), F.col("id").alias("booking_id"), F.col("total").alias("amount"), F.lit("gateway").alias("method"),
        F.lit("success").alias("status"), "paid_at", stamp.alias("created_at"), stamp.alias("updated_at"))
    rented = decisions.where("back").select(F.col("car_id").alias("id")).distinct().withColumn("rented", F.lit(True))
    return LatePayments(
        decisions=decisions.select("id", "code", "paid_at", "decision", F.col("total").alias("amount")),
        bookings=bookings.join(paid, "id", "left").withColumns({
            "payment_status": F.when(known, "paid").otherwise(F.col("payment_status")), "status": F.when(known, "confirmed").otherwise(F.col("status")),
            "paid_at": F.coalesce("paid", "paid_at"), "updated_at": F.when(known, stamp).otherwise(F.col("updated_at"))}).select(*bookings.columns),
        cars=cars.join(rented, "id", "left").withColumns({
            "status": F.when(F.col("rented"), "rented").otherwise(F.col("status")),
            "updated_at": F.when(F.col("rented"), stamp).otherwise(F.col("updated_at"))}).select(*cars.columns),
        payments=payments.unionByName(entries, allowMissingColumns=True),
    )
