"""Reports and views over a few bookings, with results worked out by hand. All people and codes are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from frames import frame
from pyspark.sql import functions as F
from fleetlake.operators.availability import car_availability
from fleetlake.operators.ranking import number_rows
from fleetlake.plans import jobs

AT = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    booking = lambda i, code, user, car, at, total, paid, **more: dict(
        id=i, code=code, user_id=user, car_id=car, booked_at=at, total=Decimal(total), payment_status=paid, payment_method="gateway", **more)
    rows = {
        "users": [dict(id=1, name="Ana", email="ana@x.id", photo="a.png"), dict(id=2, name="Budi", email="b@x.id")],
        "cars": [dict(id=7, brand="Toyota", model="Avanza", status="rented"), dict(id=8, brand="Honda", model="Brio", status="available")],
        "bookings": [
            booking(1, "RENT-A", 1, 7, AT(2024, 7, 1, 0, 0), "100", "paid", status="confirmed",
                    start_date=dt.date(2024, 7, 10), end_date=dt.date(2024, 7, 12)),
            booking(2, "RENT-B", 1, 7, AT(2024, 7, 1, 23, 59, 59), "50", "paid", status="completed",
                    start_date=dt.date(2024, 7, 1), end_date=dt.date(2024, 7, 5)),
            booking(3, "RENT-C", 2, 8, AT(2024, 7, 1, 12), "70", "pending", status="pending"),
            booking(4, "RENT-D", 2, 8, AT(2024, 7, 2), "30", None),
            booking(5, "RENT-E", 2, 8, AT(2024, 8, 1), "10", "failed"),
        ],
        "payments": [dict(id=1, booking_id=1, status="success", transaction_id="t1"), dict(id=2, booking_id=1, status="success", transaction_id="t2"),
                     dict(id=3, booking_id=2, status="pending", transaction_id="t3")],
        "gateway_logs": [dict(id=1, code="rent-a", transaction_status="settlement"), dict(id=2, code="RENT-A", transaction_status="pending"),
                         dict(id=3, code="RENT-X", transaction_status="deny")],
        "messages": [dict(id=1, sender_id=1, receiver_id=2, message="hi"), dict(id=2, sender_id=2, receiver_id=9, message="lost")],
    }
    return {name: frame(spark, name, r) for name, r in rows.items()}


def picked(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_availability_counts_both_ends(spark, shop):
    """Only the paid booking from the 10th to the 12th still holds car 7."""
    spans = [("2024-07-12", "2024-07-20"), ("2024-07-13", "2024-07-20"), ("2024-07-01", "2024-07-09"), ("2024-07-01", "2024-07-31"),
             ("2024-07-11", "2024-07-11"), ("2024-07-12", "2024-07-11"), ("soon", "2024-07-11")]
    asked = frame(spark, "booking_requests", [dict(seq=i, car_id=7, start_date=a, end_date=b) for i, (a, b) in enumerate(spans)])
    assert picked(car_availability(asked, shop["bookings"]), "seq", "available") == [(0, False), (1, True), (2, True), (3, False), (4, False)]


def test_no_filters_give_the_full_list(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    available = jobs.available_car_count(spark, root).first()[0]
    assert jobs.catalog_search(spark, root).count() == jobs.catalog_search(spark, root, {}).count() == available
    assert jobs.fleet_search(spark, root).count() == jobs.fleet_census(spark, root).first()[0]


def test_rows_without_a_key_are_numbered(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), (1, 2)], "k int, v int")
    assert picked(number_rows(rows, ["k"], [F.col("v")], "n", "size"), "k", "v", "n", "size") == [(1, 2, 1, 1), (None, 1, 1, 2), (None, 3, 2, 2)]
