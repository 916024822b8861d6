"""Date-range availability of cars against their paid, still-active bookings.

An interval overlap test joined on ``car_id`` alone compares every request of a
busy car with every booking of it.  Instead both sides are cut into days: the
blocking bookings become distinct (car, day) pairs and each request becomes its
own (car, day) rows, so the join is a plain equi-join on (car_id, day) whose
keys spread evenly however busy one car is.  Rental spans are short (the
booking form allows at most 30 days), so the day rows stay close to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.dates import parse_ymd
from fleetlake.functions.status import is_terminal


def blocked_days(bookings: DataFrame) -> DataFrame:
    """Distinct (car_id, day) held by a paid booking whose status is set and not terminal."""
    blocking = bookings.where(
        (F.col("payment_status") == "paid")
        & F.col("status").isNotNull()
        & ~is_terminal(F.col("status"))
        & (F.col("start_date") <= F.col("end_date"))
    )
    return blocking.select(
        "car_id", F.explode(F.sequence("start_date", "end_date")).alias("day")
    ).distinct()


def car_availability(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per request with a valid range: whether no blocking booking shares a day with it.

    ``requests`` has ``seq``, ``car_id`` and ``start_date``/``end_date`` as typed text.
    """
    req = requests.select(
        "seq", "car_id", parse_ymd(F.col("start_date")).alias("s"), parse_ymd(F.col("end_date")).alias("e")
    ).where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    req_days = req.select("seq", "car_id", F.explode(F.sequence("s", "e")).alias("day"))
    blocked = req_days.join(blocked_days(bookings), ["car_id", "day"], "left_semi").select("seq").distinct()
    return req.join(blocked.withColumn("_blocked", F.lit(True)), "seq", "left").select(
        "seq", "car_id", F.col("_blocked").isNull().alias("available")
    )
