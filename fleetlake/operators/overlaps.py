"""Bookings that want the same car on the same days."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.status import is_terminal
from fleetlake.sources.storage import stored

RANGE = ["car_id", "start_date", "end_date"]


def holding_bookings(bookings: DataFrame) -> DataFrame:
    """Paid bookings that are still active and have a valid period."""
    active = F.col("status").isNotNull() & ~is_terminal(F.col("status"))
    return bookings.where((F.col("payment_status") == "paid") & active & (F.col("start_date") <= F.col("end_date")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Goes through each car's periods by payment and says which booking has the car then.

    Periods that keep the car don't overlap, so they stay in date order, and those
    that meet a new one lie side by side. There are never more than days in the calendar.
    """
    car, kept = None, []
    for batch in batches:
        holders = []
        for k, (c, start, end) in enumerate(zip(*(batch.column(i).to_pylist() for i in RANGE))):
            if c != car:
                car, kept, paid = c, [], 0
            paid += 1
            at = bisect_left(kept, (start,), key=lambda p: (p[1],))
            met = []
            while at < len(kept) and kept[at][0] <= end:
                met.append(kept[at][2:])
                at += 1
            own = batch.column("id")[k].as_py()
            if not met:
                insort(kept, (start, end, paid, own))
            holders.append(min(met)[1] if met else own)
        yield batch.select([*RANGE]).append_column("kept_id", pa.array(holders, pa.int64()))


def first_come(wanted: DataFrame) -> DataFrame:
    """Gives each car to bookings in the order of payment: id, car, period and ``kept_id``, the one that has the car then.

    Of bookings for the same car and days, only the first can get the car. So each car
    is gone through by its different periods, however many bookings it has.
    """
    wanted = wanted.select("id", *RANGE, F.struct(F.col("paid_at").isNull(), "paid_at", "id").alias("order"))
    periods = wanted.groupBy(*RANGE).agg(F.min("order").alias("order")).select(*RANGE, "order", F.col("order.id").alias("id"))
    kept = periods.repartition("car_id").sortWithinPartitions("car_id", "order").drop("order").mapInArrow(
        _kept, "car_id bigint, start_date date, end_date date, kept_id bigint")
    return wanted.join(stored(kept, "kept-periods"), RANGE).select("id", *RANGE, "kept_id")


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings whose car is taken on one of their days by one that was paid earlier.

    The car goes to bookings in the order of payment, unknown times last, as long as
    it is free on all of their days; one that doesn't get it blocks nobody. ``kept_id``
    is the earliest paid booking that has the car on one of these days.

    """
    return first_come(holding_bookings(bookings)).where("id != kept_id")
