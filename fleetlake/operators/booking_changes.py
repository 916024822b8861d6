"""Administrators' booking changes of every kind, applied in the order made.

Three kinds of change reach one booking: setting its status, forcing its payment
status, and overriding both. What a change writes doesn't depend on what was there
before, so the last change that writes a column decides it. Whether a change frees
the car does depend on the status before it, which is the last one written by an
earlier change of the same booking. A car follows the last decision over all of its
bookings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.status import is_terminal
from fleetlake.operators.payments import apply_folded, fold_writes
from fleetlake.operators.ranking import running
from fleetlake.schemas import TS
from fleetlake.sources.storage import stored

WRITTEN = ["status", "payment_status", "paid_at"]


@dataclass
class BookingChanges:
    """``changed``: one row per changed booking. The other tables are complete new versions."""

    changed: DataFrame
    bookings: DataFrame
    cars: DataFrame
    payments: DataFrame


def _known(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _effects(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Changes that write anything, with the value for each column in a struct, null where it isn't written."""
    status, paid = F.col("status"), F.col("payment_status")
    forced = _known((F.col("action") == "payment") & paid.isin("paid", "failed", "pending"))
    override = _known(F.col("action") == "override")
    sets_status = _known(F.col("action") == "status") | override
    paid_at = F.when(paid == "paid", F.coalesce(F.col("paid_date").cast(TS), F.lit(as_of).cast(TS)))
    value = lambda v: F.struct(v.alias("v"))
    return changes.where(sets_status | forced).select(
        "seq", "booking_id",
        F.when(sets_status, value(status)).when(paid == "paid", value(F.lit("confirmed"))).when(paid == "failed", value(F.lit("cancelled")))
        .alias("status"),
        F.when(forced | override, value(paid)).alias("payment_status"),
        F.when(forced, value(paid_at)).alias("paid_at"),
        F.when((forced | override) & (paid == "paid"), "rented").when((forced & (paid == "failed")) | (override & paid.isin("failed", "pending")), "available")
        .alias("car"),
    )


def _car_statuses(effects: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per car the status that the last deciding change gives it."""
    steps = running(effects, ["booking_id"], ["seq"], lasts={"before": F.col("status")}).join(
        bookings.select(F.col("id").alias("booking_id"), "car_id", F.col("status").alias("stored")), "booking_id")
    before = F.when(F.col("before").isNotNull(), F.col("before.v")).otherwise(F.col("stored"))
    freed = F.when(F.col("status").isNotNull() & is_terminal(F.col("status.v")) & ~is_terminal(before), "available")
    decided = steps.withColumn("car", F.coalesce("car", freed)).where("car is not null and car_id is not null")
    return decided.groupBy("car_id").agg(F.max_by("car", "seq").alias("car_status"))


def apply_booking_changes(
    changes: DataFrame, bookings: DataFrame, cars: DataFrame, payments: DataFrame, as_of: dt.datetime,
) -> BookingChanges:
    """Applies all changes of known bookings to bookings, cars and the ledger.

    A booking that some change sets paid gets one ledger entry over its total,
    unless the ledger already has a successful one for it. So a second run over the
    new tables adds none.
    """
    stamp = F.lit(as_of).cast(TS)
    effects = stored(_effects(changes, as_of).join(bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi"), "booking-changes")
    writes = {c: (F.col(c).isNotNull(), F.col(f"{c}.v")) for c in WRITTEN}
    folded = fold_writes(effects, "booking_id", "seq", writes).withColumnRenamed("booking_id", "id")
    final = apply_folded(bookings.select("id", "car_id", "total", *WRITTEN), folded, "id", WRITTEN)

    paid = effects.where("payment_status.v = 'paid'").select(F.col("booking_id").alias("id")).distinct()
    settled = payments.where("status = 'success'").select(F.col("booking_id").alias("id"))
    owed = paid.join(settled, "id", "left_anti").withColumn("ledger_added", F.lit(True))
    decided = stored(_car_statuses(effects, bookings), "car-statuses")
    car_status = cars.select(F.col("id").alias("car_id"), F.col("status").alias("stored")).join(decided, "car_id", "left").select(
        "car_id", F.coalesce("car_status", "stored").alias("car_status"))
    final = stored(final.join(owed, "id", "left").join(car_status, "car_id", "left").fillna(False, ["ledger_added"]), "booking-changes")

    new = final.select("id", F.struct(*WRITTEN).alias("new"))
    values = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in WRITTEN}
    values["updated_at"] = F.when(F.col("new").isNotNull(), stamp).otherwise(F.col("updated_at"))
    next_id = payments.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    entries = final.where("ledger_added").select(
        (next_id + F.col("id")).alias("id"), F.col("id").alias("booking_id"), F.col("total").alias("amount"), F.lit("manual_admin").alias("method"),
        F.lit("success").alias("status"), F.coalesce("paid_at", stamp).alias("paid_at"), stamp.alias("created_at"), stamp.alias("updated_at"))
    moved = {"status": F.coalesce("car_status", "status"), "updated_at": F.when(F.col("car_status").isNotNull(), stamp).otherwise(F.col("updated_at"))}
    return BookingChanges(
        changed=final.select("id", *WRITTEN, "car_status", "ledger_added"),
        bookings=bookings.join(new, "id", "left").withColumns(values).select(*bookings.columns),
        cars=cars.join(decided.withColumnRenamed("car_id", "id"), "id", "left").withColumns(moved).select(*cars.columns),
        payments=payments.unionByName(entries, allowMissingColumns=True),
    )
