"""Cascades leave no orphans; snapshots publish whole; status steps free cars.

Rows built in these tests are made up for them.
"""

import datetime as dt
import os
import re
from decimal import Decimal

from frames import frame
from pyspark.sql import functions as F

from fleetlake.operators import changes
from fleetlake.sources import load, storage

AS_OF = dt.datetime(2025, 1, 1, 0, 5)


def test_load_tables_publishes_after_every_table(spark, data_dir, scratch):
    folder, summary = load.load_tables(spark, f"{data_dir}/odd", f"{scratch}/snapshots")
    assert storage.current_snapshot(spark, f"{scratch}/snapshots") == folder
    for name in ("users", "cars", "bookings", "payments", "messages", "reviews", "gateway_logs", "quarantine"):
        assert os.path.isdir(storage.local_path(f"{folder}/{name}.parquet"))
    rows = {r.table_name: r for r in summary.collect()}
    for name, r in rows.items():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined
        assert spark.read.parquet(f"{folder}/{name}.parquet").count() == r.rows_loaded
    q = spark.read.parquet(f"{folder}/quarantine.parquet")
    assert q.count() == sum(r.rows_quarantined for r in rows.values())
    folder2, _ = load.load_tables(spark, f"{data_dir}/odd", f"{scratch}/snapshots")
    a = spark.read.parquet(f"{folder}/bookings.parquet")
    b = spark.read.parquet(f"{folder2}/bookings.parquet")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_steps(spark):
    bookings = frame(spark, "bookings", [
        {"id": 1, "car_id": 10, "status": "confirmed"},
        {"id": 2, "car_id": 20, "status": "cancelled"},
        {"id": 3, "car_id": 30, "status": None},
        {"id": 4, "car_id": 40, "status": "completed"},
    ])
    edits = frame(spark, "booking_changes", [
        {"seq": 1, "booking_id": 1, "action": "status", "status": "completed"},
        {"seq": 2, "booking_id": 1, "action": "status", "status": "pending"},
        {"seq": 3, "booking_id": 2, "action": "status", "status": "completed"},
        {"seq": 4, "booking_id": 3, "action": "status", "status": "cancelled"},
        {"seq": 5, "booking_id": 4, "action": "status", "status": "pending"},
        {"seq": 6, "booking_id": 99, "action": "status", "status": "cancelled"},
    ])
    got = {r.id: (r.previous_status, r.status, r.car_freed) for r in changes.set_booking_status(edits, bookings).collect()}
    assert got == {1: ("confirmed", "pending", True), 2: ("cancelled", "completed", False),
                   3: (None, "cancelled", True), 4: ("completed", "pending", False)}


def test_toggle_parity(spark):
    users = frame(spark, "users", [{"id": 1, "status": "active"}, {"id": 2, "status": "banned"},
                                   {"id": 3, "status": None}])
    reqs = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)], "seq long, user_id long")
    got = {r.id: r.status for r in changes.toggle_user_status(users, reqs, AS_OF).collect()}
    assert got == {1: "active", 2: "inactive", 3: "active"}


def test_append_rows_fills_defaults(spark):
    users = frame(spark, "users", [{"id": 40, "name": "A", "email": "a@b.cd", "national_id": "1"}])
    rows = spark.createDataFrame([(7, "B", "b@c.de", "2"), (3, "C", "c@d.ef", "3")],
                                 "seq long, name string, email string, national_id string")
    out = {r.name: r for r in changes.append_rows("users", users, rows, AS_OF).collect()}
    assert out["C"].id == 43 and out["B"].id == 47
    assert out["B"].role == "customer" and out["B"].status == "active" and out["B"].created_at == AS_OF
    assert out["A"].role is None
    kept = changes.append_rows("users", users, rows.withColumn("status", F.lit(None).cast("string")), AS_OF).collect()
    assert {(r.status, r.role) for r in kept if r.id > 40} == {(None, "customer")}


def test_new_bookings_get_codes_that_nobody_has(spark):
    at = dt.datetime(2024, 5, 1)
    bookings = frame(spark, "bookings", [dict(id=10, code="RENT-20240501-00000B"), dict(id=9, code="rent-20240501-00000c")])
    cars = frame(spark, "cars", [dict(id=i, status="available", daily_rate=Decimal(5)) for i in (1, 2, 3)])
    requests = frame(spark, "booking_requests", [dict(seq=i, car_id=i, start_date="2024-05-03", end_date="2024-05-04", requested_at=at) for i in (1, 2, 3)])
    codes = {r.seq: r.code for r in changes.create_bookings(requests, cars, bookings).accepted.collect()}
    assert len({c.lower() for c in codes.values()} - {"rent-20240501-00000b", "rent-20240501-00000c"}) == 3
    assert all(re.fullmatch("RENT-20240501-[0-9A-F]{6}", c) for c in codes.values())


def test_stamp_updates(spark):
    old = frame(spark, "cars", [{"id": 1, "status": "available"}, {"id": 2, "status": "available"},
                                {"id": 3, "status": "available"}])
    new = frame(spark, "cars", [{"id": 1, "status": "rented"}, {"id": 2, "status": "available"},
                                {"id": 3, "status": "available"}, {"id": 4, "status": "available"}])
    targeted = spark.createDataFrame([(3,)], "id long")
    got = {r.id: r.updated_at for r in changes.stamp_updates(old, new, AS_OF, targeted).collect()}
    assert got == {1: AS_OF, 2: None, 3: AS_OF, 4: AS_OF}


def test_accepted_cars_refuse_plates(spark):


    cars = frame(spark, "cars", [{"id": 5, "brand": "A", "model": "B", "plate": "B 1234 CD", "status": "rented"}])
    fresh = spark.createDataFrame(
        [(1, "Honda", "Brio", "b1234cd", Decimal("250000")), (2, "Honda", "Jazz", "D 77 XY", Decimal("300000")),
         (3, "Honda", "City", "d  77 xy", Decimal("350000")), (4, "Honda", "HRV", None, Decimal("400000"))],
        "seq long, brand string, model string, plate string, daily_rate decimal(10,2)")
    decisions = {r.seq: r.reason for r in changes.add_cars(cars, fresh).collect()}
    assert decisions == {1: "plate_registered", 2: None, 3: "plate_repeated", 4: "missing_plate"}
    out = {r.id: r for r in changes.accepted_cars(cars, fresh, AS_OF).collect()}
    assert sorted(out) == [5, 7] and out[7].status == "available" and out[7].transmission == "automatic"
