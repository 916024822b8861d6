"""Boundary cases of the nightly close, availability, searches, ranking and estimates.

Rows built in these tests are made up for them.
"""

import datetime as dt
import random
from decimal import Decimal

from frames import frame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import availability, nightly, ranking, search

AS_OF = dt.datetime(2025, 1, 1, 0, 5)


def test_expiry_cutoff_is_strict(spark):
    b = frame(spark, "bookings", [
        {"id": 1, "code": "A", "payment_status": "pending", "status": "pending",
         "created_at": AS_OF - dt.timedelta(hours=24)},
        {"id": 2, "code": "B", "payment_status": "pending", "status": "confirmed",
         "created_at": AS_OF - dt.timedelta(hours=24, seconds=1)},
        {"id": 3, "code": "C", "payment_status": "pending", "status": "pending", "created_at": None},
    ])
    got = {r.id: r.previous_status for r in nightly.expire_unpaid_bookings(b, AS_OF).collect()}
    assert got == {2: "confirmed"}


def test_completion_needs_end_before_today(spark):
    b = frame(spark, "bookings", [
        {"id": 1, "code": "A", "status": "confirmed", "end_date": dt.date(2024, 12, 31)},
        {"id": 2, "code": "B", "status": "confirmed", "end_date": dt.date(2025, 1, 1)},
        {"id": 3, "code": "C", "status": None, "end_date": dt.date(2024, 1, 1)},
    ])
    assert [r.id for r in nightly.complete_finished_bookings(b, AS_OF).collect()] == [1]


def test_nightly_order_and_rerun(spark):
    b = frame(spark, "bookings", [
        {"id": 1, "code": "RENT-1", "car_id": 1, "status": "confirmed", "payment_status": "paid",
         "end_date": dt.date(2024, 12, 30)},
        {"id": 2, "code": "RENT-2", "car_id": 2, "status": "processing", "payment_status": "pending",
         "end_date": dt.date(2025, 2, 1), "created_at": dt.datetime(2024, 12, 1)},
        {"id": 3, "code": "RENT-3", "car_id": 3, "status": "pending", "payment_status": "pending",
         "end_date": dt.date(2025, 2, 1), "created_at": AS_OF - dt.timedelta(hours=2)},
    ])
    cars = frame(spark, "cars", [{"id": i, "status": "rented"} for i in (1, 2, 3)])
    logs = frame(spark, "gateway_logs", [
        {"id": 1, "code": "rent-3", "transaction_status": "deny", "created_at": AS_OF - dt.timedelta(hours=2)},
        {"id": 2, "code": "rent-3", "transaction_status": "expire", "created_at": AS_OF - dt.timedelta(hours=3)},
        {"id": 3, "code": "rent-2", "transaction_status": "deny", "created_at": AS_OF - dt.timedelta(days=40)},
    ])
    run = nightly.nightly_close(b, cars, logs, AS_OF)
    got = {r.id: (r.status, r.payment_status) for r in run.changes.collect()}
    assert got == {1: ("completed", "paid"), 2: ("cancelled", "expired"), 3: ("cancelled", "failed")}
    assert {r.id: r.status for r in run.cars.collect()} == {1: "available", 2: "available", 3: "available"}
    assert [r.id for r in run.gateway_logs.collect()] == [1, 2]
    again = nightly.nightly_close(run.bookings, run.cars, run.gateway_logs, AS_OF)
    assert again.changes.count() == 0


def test_overlap_ends_are_included(spark):
    bookings = frame(spark, "bookings", [
        {"id": 1, "car_id": 5, "start_date": dt.date(2025, 1, 10), "end_date": dt.date(2025, 1, 12),
         "payment_status": "paid", "status": "confirmed"},
        {"id": 2, "car_id": 5, "start_date": dt.date(2025, 1, 20), "end_date": dt.date(2025, 1, 22),
         "payment_status": "pending", "status": "pending"},
        {"id": 3, "car_id": 5, "start_date": dt.date(2025, 1, 25), "end_date": dt.date(2025, 1, 26),
         "payment_status": "paid", "status": "completed"},
    ])
    requests = frame(spark, "booking_requests", [
        {"seq": 1, "car_id": 5, "start_date": "2025-01-12", "end_date": "2025-01-14"},
        {"seq": 2, "car_id": 5, "start_date": "2025-01-13", "end_date": "2025-01-14"},
        {"seq": 3, "car_id": 5, "start_date": "2025-1-8", "end_date": "2025-01-10"},
        {"seq": 4, "car_id": 5, "start_date": "2025-01-20", "end_date": "2025-01-26"},
        {"seq": 5, "car_id": 5, "start_date": "2025-01-14", "end_date": "2025-01-13"},
        {"seq": 6, "car_id": 5, "start_date": "14/01/2025", "end_date": "2025-01-15"},
    ])
    got = {r.seq: r.available for r in availability.car_availability(requests, bookings).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True}


def test_search_wildcards_and_nulls(spark):
    cars = frame(spark, "cars", [
        {"id": 1, "brand": "Toyota", "model": "Rav_4", "plate": "B 1 AB", "status": "available",
         "created_at": dt.datetime(2024, 1, 1)},
        {"id": 2, "brand": "TOYOTA", "model": None, "plate": None, "status": "available", "created_at": None},
        {"id": 3, "brand": "Tōyota", "model": "x", "plate": "y", "status": "available",
         "created_at": dt.datetime(2024, 5, 1)},
    ])
    got = [r.id for r in search.fleet_search(cars, None, "toyota").orderBy("position").collect()]
    assert got == [1, 2]
    assert sorted(r.id for r in search.fleet_search(cars, "all", "t%a").collect()) == [1, 2, 3]
    assert sorted(r.id for r in search.fleet_search(cars, "all", "1%b").collect()) == [1]
    assert sorted(r.id for r in search.fleet_search(cars, None, "rav_4").collect()) == [1]
    assert sorted(r.id for r in search.fleet_search(cars, None, "r_v").collect()) == [1]
    assert search.fleet_search(cars, "rented", None).count() == 0


def test_number_rows_matches_window_under_skew(spark):
    rnd = random.Random(7)
    rows = [(i, 2 if rnd.random() < 0.4 else rnd.randint(1, 50), rnd.randint(0, 20)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, k long, v long").repartition(8)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = ranking.number_rows(df, ["k"], order, "rn", group_size="n")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order))).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    assert sorted(got.select("id", "rn", "n").collect()) == sorted(want.select("id", "rn", "n").collect())
    flat = ranking.number_rows(df, [], [F.col("id").asc()], "rn")
    assert sorted(r.rn for r in flat.collect()) == list(range(1, 4001))


def test_approx_customers_within_five_percent(spark, data_dir):
    from fleetlake.plans import jobs

    approx = {r.booking_date: r for r in jobs.approx_daily_customers(spark, f"{data_dir}/sf0.1").collect()}
    exact = {r.booking_date: r for r in jobs.daily_stats(spark, f"{data_dir}/sf0.1").collect()}
    assert approx.keys() == exact.keys()
    for d, r in approx.items():
        assert r.orders == exact[d].total_orders
        assert abs(r.approx_customers - exact[d].total_customers) <= 0.05 * exact[d].total_customers


def test_payment_latency_close_to_exact(spark, data_dir):
    import numpy as np

    from fleetlake.plans import jobs

    root = f"{data_dir}/sf0.01"
    got = {r.booking_date: r for r in jobs.payment_latency(spark, root).collect()}
    b = spark.read.parquet(f"{root}/bookings.parquet").where(
        "payment_status = 'paid' AND paid_at IS NOT NULL AND booked_at IS NOT NULL"
    ).select(F.to_date("booked_at").alias("d"),
             ((F.unix_timestamp("paid_at") - F.unix_timestamp("booked_at")) / 60.0).alias("m")).collect()
    per_day = {}
    for r in b:
        per_day.setdefault(r.d, []).append(r.m)
    assert got.keys() == per_day.keys()
    for d, values in per_day.items():
        values = np.sort(np.array(values))
        g = got[d]
        assert g.paid_bookings == len(values)
        assert abs(g.mean_minutes - values.mean()) < 1e-6 * max(1.0, abs(values.mean()))
        for q, est in ((0.5, g.median_minutes), (0.9, g.p90_minutes)):
            rank = np.searchsorted(values, est, side="right")
            assert abs(rank / len(values) - q) <= 1.0 / len(values) + 0.001


def test_paging_helpers(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(1, 24)], "id long, v long")
    page = search.paginate(df, [F.col("v").desc(), F.col("id").asc()], 3).collect()
    assert [(r.position, r.total_matches, r.total_pages) for r in page] == [(i, 23, 3) for i in (21, 22, 23)]
    ordered = sorted(range(1, 24), key=lambda i: (-(i % 7), i))
    assert [r.id for r in page] == ordered[20:30]
    assert search.paginate(df, [F.col("id").asc()], 4).count() == 0
