"""Demand for car types against the cars there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.ranking import running
from fleetlake.sources.storage import stored

_MOMENT = ["at", "kind", "number"]


def _week(at: str) -> Column:
    return F.trunc(F.to_date(at), "week")


def car_type_demand(requests: DataFrame, cars: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per car type and week: requests, those for a car not available, those when none was left, and available cars.

    A car has the status of its latest log entry at that moment. Log entries and
    requests are lined up by time, first per car, which gives each request the
    status of its car, and each entry the change it makes to the number of available
    cars; then per type, which gives the number available at every request. Both run
    over ranges of rows, as there are only a few types.
    """
    types = cars.select(F.col("id").alias("car_id"), "car_type")
    free = F.coalesce(F.col("status") == "available", F.lit(False))
    log = status_log.groupBy("car_id", F.col("changed_at").alias("at")).agg(F.max_by(free, "id").alias("free"), F.max("id").alias("number"))
    log = log.select("car_id", "at", F.lit(0).alias("kind"), "number", "free")
    asked = requests.select("car_id", F.col("requested_at").alias("at"), F.lit(2).alias("kind"), F.col("seq").alias("number"), F.lit(None).cast("boolean"))
    moments = running(log.union(asked).join(types, "car_id"), ["car_id"], _MOMENT, lasts={"before": F.col("free")})
    before = F.coalesce("before", F.lit(False)).cast("int")
    moments = stored(moments.select(
        "car_id", "car_type", *_MOMENT, before.alias("before"), F.when(F.col("kind") == 0, F.col("free").cast("int") - before).otherwise(0).alias("change")),
        "demand")

    weeks = moments.where("kind = 2").select("car_type", _week("at").alias("week")).distinct()
    starts = weeks.select("car_type", F.col("week").cast("timestamp_ntz").alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("number"))
    lined_up = moments.where("kind = 2 or change != 0").unionByName(starts, allowMissingColumns=True)
    counted = running(lined_up, ["car_type"], _MOMENT, sums={"available": F.coalesce("change", F.lit(0))})
    refused = (F.col("kind") == 2) & (F.col("before") == 0)
    weekly = counted.where("kind > 0").groupBy("car_type", _week("at").alias("week")).agg(
        F.count_if(F.col("kind") == 2).alias("requests"), F.count_if(refused).alias("refused"),
        F.count_if(refused & (F.col("available") == 0)).alias("no_car_left"),
        F.sum(F.when(F.col("kind") == 1, F.col("available"))).alias("at_start"))
    # Cars that weren't available when the week began but were later: their first change in it is for the better.
    later = moments.where((F.col("change") != 0) & (F.col("at") > _week("at").cast("timestamp_ntz")))
    joined = later.groupBy("car_type", _week("at").alias("week"), "car_id").agg(F.min_by("change", "at").alias("first")).where("first = 1")
    joined = joined.groupBy("car_type", "week").agg(F.count("*").alias("joined"))
    return weekly.join(joined, ["car_type", "week"], "left").select(
        "car_type", "week", "requests", "refused", "no_car_left", (F.col("at_start") + F.coalesce("joined", F.lit(0))).alias("available_cars"))


def fleet_need(bookings: DataFrame, cars: DataFrame) -> DataFrame:
    """Per car type and month: the most cars out on one day, the first such day, the fleet, and days on which it fell short.

    Cars out change only where a paid rental begins or the day after it ends. These
    changes are added up per type and day, so what follows grows with the calendar, not
    with the bookings.
    """
    types = cars.select(F.col("id").alias("car_id"), "car_type")
    rented = bookings.where((F.col("payment_status") == "paid") & F.coalesce(F.col("status") != "cancelled", F.lit(True)) & (F.col("start_date") <= F.col("end_date")))
    ends = F.inline(F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
                            F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change"))))
    changes = rented.join(types, "car_id").select("car_type", ends).groupBy("car_type", "day").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("car_type").orderBy("day")
    levels = changes.select("car_type", "day", F.sum("change").over(in_order).alias("out"), F.lead("day").over(in_order).alias("until")).where("out > 0")
    days = levels.select("car_type", "out", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    fleet = cars.groupBy("car_type").agg(F.count("*").alias("fleet"))
    peak = F.max(F.struct(F.col("out"), (-F.unix_date("day")).alias("earlier"), F.col("day")))
    return days.join(fleet, "car_type").groupBy("car_type", F.trunc("day", "month").alias("month"), "fleet").agg(
        peak.alias("peak"), F.count_if(F.col("out") > F.col("fleet")).alias("short_days")).select(
        "car_type", "month", F.col("peak.out").alias("cars_needed"), F.col("peak.day").alias("peak_day"), "fleet", "short_days")
