"""New cars, car edits and removals, applied in the order made.

A plate belongs to one car at a time. Removing a car or giving it another plate frees
the old one for later changes (see ``claims``). The first removal of a car always goes
through, so which changes still find their car needs no replay.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.changes import CAR_EDIT_FIELDS, Deletion, delete_cars, new_ids
from fleetlake.operators.claims import refused_claims
from fleetlake.operators.payments import apply_folded, fold_writes
from fleetlake.schemas import REQUIRED, TS
from fleetlake.sources.storage import stored

RESULT = ["seq", "car_id", "brand", "model", "model_year", "plate", "car_type", "transmission", "seats", "daily_rate", "description",
          "image", "status"]


@dataclass
class FleetChanges:
    """``changed``: cars added or edited and still there. ``tables``: cars and what refers to them. ``refused``: seq and reason."""

    changed: DataFrame
    tables: dict[str, DataFrame]
    refused: DataFrame


def _checked(changes: DataFrame, cars: DataFrame) -> DataFrame:
    """Every change with its reason for refusal, if any."""
    removed = changes.where("action = 'delete'").groupBy("car_id").agg(F.min("seq").alias("removed"))
    known = cars.select(F.col("id").alias("car_id"), F.lit(True).alias("known")).join(removed, "car_id", "left")
    add, edit, delete = (F.col("action") == a for a in ("add", "edit", "delete"))
    incomplete = F.lit(False)
    for c in REQUIRED["cars"]:
        incomplete |= F.col(c).isNull()
    reason = (
        F.when(~F.coalesce(add | edit | delete, F.lit(False)), "unknown_action")
        .when(~add & F.col("known").isNull(), "unknown_car")
        .when(~add & (F.col("seq") > F.col("removed")), "car_removed")
        .when(~delete & incomplete, "missing_field")
    )
    rows = stored(changes.join(known, "car_id", "left").withColumn("reason", reason).drop("known"), "car-changes")
    car = lambda c: F.concat(F.lit("car "), F.col(c))
    plate = F.array_compact(F.array(F.lower("plate")))
    taken = refused_claims(
        rows.where("reason is null").select(
            "seq", F.when(add, F.concat(F.lit("new "), F.col("seq"))).otherwise(car("car_id")).alias("holder"),
            F.when(delete, F.array().cast("array<string>")).otherwise(plate).alias("values")),
        cars.select(car("id").alias("holder"), plate.alias("values")))
    return stored(rows.join(taken, "seq", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("taken").isNotNull(), "plate_taken"))).drop("taken"), "car-changes")


def apply_fleet_changes(changes: DataFrame, tables: dict[str, DataFrame], as_of: dt.datetime) -> FleetChanges:
    """Applies a batch of changes to the cars in ``tables`` (cars, bookings, payments and reviews).

    Nulls in an edit overwrite, except for the image, which is kept if none is given.
    Added cars are available and get new ids. A removed car takes its bookings and
    reviews and those bookings' payments and reviews with it.
    """
    cars, stamp = tables["cars"], F.lit(as_of).cast(TS)
    checked = _checked(changes, cars)
    done = checked.where("reason is null")
    image = F.when(F.col("image") != "", F.col("image"))

    edits = done.where("action = 'edit' and removed is null")
    writes = {c: (F.lit(True), F.col(c)) for c in CAR_EDIT_FIELDS} | {"image": (image.isNotNull(), image)}
    last = edits.groupBy(F.col("car_id").alias("id")).agg(F.max("seq").alias("seq"))
    folded = fold_writes(edits, "car_id", "seq", writes).withColumnRenamed("car_id", "id")
    edited = apply_folded(cars, folded, "id", list(writes)).withColumn("updated_at", stamp).join(last, "id")
    edited = stored(edited, "cars")

    added = done.where("action = 'add'").withColumns({"image": image, "status": F.lit("available")})
    inserted = new_ids(added, cars).withColumns({"created_at": stamp, "updated_at": stamp}).select(*cars.columns)
    removal: Deletion = delete_cars(tables, done.where("action = 'delete'").select(F.col("car_id").alias("id")))
    kept = removal.kept["cars"].join(edited.select("id"), "id", "left_anti").select(*cars.columns)
    return FleetChanges(
        changed=edited.withColumn("car_id", F.col("id")).select(*RESULT).unionByName(
            added.withColumn("car_id", F.lit(None).cast("long")).select(*RESULT)),
        tables=removal.kept | {"cars": kept.unionByName(edited.select(*cars.columns)).unionByName(inserted)},
        refused=checked.where("reason is not null").select("seq", "reason"),
    )
