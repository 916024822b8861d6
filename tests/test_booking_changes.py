"""Administrators' changes against a replay of one change after another. Built rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from frames import frame

from fleetlake.operators.booking_changes import apply_booking_changes
from fleetlake.operators.ranking import running
from fleetlake.plans import jobs, runs
from fleetlake.sources.tables import Tables
from pyspark.sql import functions as F

AS_OF = dt.datetime(2025, 1, 1, 0, 5)
DONE = ("cancelled", "completed")


def replayed(changes, bookings, cars, payments):
    state = {b.id: [b.status, b.payment_status, b.paid_at] for b in bookings}
    car_of, car_status, touched, paid = {b.id: b.car_id for b in bookings}, {c.id: c.status for c in cars}, set(), set()
    for c in sorted(changes, key=lambda c: c.seq):
        if c.booking_id not in state:
            continue
        status, payment, paid_at = state[c.booking_id]
        car = None
        if c.action == "status":
            new = [c.status, payment, paid_at]
        elif c.action == "override":
            new = [c.status, c.payment_status, paid_at]
            car = {"paid": "rented", "failed": "available", "pending": "available"}.get(c.payment_status)
        elif c.action == "payment" and c.payment_status in ("paid", "failed", "pending"):
            date = dt.datetime.combine(c.paid_date, dt.time()) if c.paid_date else AS_OF
            new = {"paid": ["confirmed", "paid", date], "failed": ["cancelled", "failed", None], "pending": [status, "pending", None]}[c.payment_status]
            car = {"paid": "rented", "failed": "available"}.get(c.payment_status)
        else:
            continue
        if car is None and new[0] in DONE and status not in DONE:
            car = "available"
        if car and car_of[c.booking_id] in car_status:
            car_status[car_of[c.booking_id]] = car
        if c.action != "status" and c.payment_status == "paid":
            paid.add(c.booking_id)
        state[c.booking_id] = new
        touched.add(c.booking_id)
    settled = {p.booking_id for p in payments if p.status == "success"}
    return {b: (*state[b], car_status.get(car_of[b]), b in paid - settled) for b in touched}, car_status


def made_up_shop(spark):
    rng = random.Random(4)
    statuses, paid = [None, "pending", "confirmed", "cancelled", "completed", "processing"], [None, "paid", "failed", "pending", "expired"]
    bookings = [dict(id=i, car_id=rng.randint(1, 6), status=rng.choice(statuses), payment_status=rng.choice(paid), total=Decimal(i)) for i in range(1, 30)]
    changes = [dict(seq=s, booking_id=1 if rng.random() < 0.3 else rng.randint(1, 32), action=rng.choice(["status", "payment", "override", "other"]),
                    status=rng.choice(statuses), payment_status=rng.choice(paid), paid_date=rng.choice([None, dt.date(2024, 5, 6)]))
               for s in rng.sample(range(1000), 300)]
    return (frame(spark, "booking_changes", changes), frame(spark, "bookings", bookings),
            frame(spark, "cars", [dict(id=i, status="maintenance") for i in range(1, 6)]),
            frame(spark, "payments", [dict(id=3, booking_id=1, status="success"), dict(id=4, booking_id=2, status="capture")]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_changes_equal_a_replay(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    tables = (t.booking_changes, t.bookings, t.cars, t.payments) if folder else made_up_shop(spark)
    expected, car_status = replayed(*(df.collect() for df in tables))
    done = apply_booking_changes(*tables, AS_OF)
    rows = done.changed.collect()
    assert len(rows) == len(expected) > 0
    assert {r.id: tuple(r)[1:] for r in rows} == expected
    assert {c.id: c.status for c in done.cars.collect()} == car_status
    new = {b.id: b for b in done.bookings.collect()}
    assert len(new) == tables[1].count()
    assert all((new[i].status, new[i].payment_status, new[i].paid_at, new[i].updated_at) == (*v[:3], AS_OF) for i, v in expected.items())


def test_second_run_adds_no_ledger_entry(spark, data_dir, scratch):
    first = runs.run_booking_changes(spark, f"{data_dir}/sf0.01", f"{scratch}/snaps", AS_OF)
    second = runs.run_booking_changes(spark, first, f"{scratch}/snaps", AS_OF)
    before, once, twice = (spark.read.parquet(f"{f}/payments.parquet") for f in (f"{data_dir}/sf0.01", first, second))
    added = once.join(before, "id", "left_anti")
    assert added.count() == jobs.apply_booking_changes(spark, f"{data_dir}/sf0.01").where("ledger_added").count() > 0
    assert once.count() == twice.count() == once.select("id").distinct().count()
    assert {(r.method, r.status) for r in added.collect()} == {("manual_admin", "success")}


def test_running_values_over_a_hot_key(spark):
    rows = [(k, i, None if i % 3 else i * 10) for k, n in (("hot", 3000), ("a", 1), ("b", 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(4)
    found = running(df, ["k"], ["i"], sums={"n": F.lit(1)}, lasts={"last": F.col("v")}).collect()
    assert len(found) == len(rows)
    assert all((r.n, r.last) == (r.i, (r.i - 1) // 3 * 30 if r.i else None) for r in found)
