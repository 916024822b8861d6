"""The whole notification run: ids, idempotent logging and the trigger replay on top."""

import datetime as dt
from decimal import Decimal

from frames import frame

from fleetlake.operators import payments
from fleetlake.plans.webhook import open_payments_run, webhook_run

AS_OF = dt.datetime(2025, 1, 1, 0, 5)


def test_trigger_replay_restamps_payment_times(spark):
    # Made-up feed: one settlement whose payload time differs from its arrival time.
    body = ('{"order_id":"rent-20240501-00000a","transaction_status":"settlement","transaction_id":"t1",'
            '"payment_type":"qris","gross_amount":"100000.00","settlement_time":"2024-5-1 10:00:00.6"}')
    feed = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, 10, 5), body), (1, dt.datetime(2024, 5, 1, 10, 5), body)],
                                 "seq long, received_at timestamp_ntz, body string")
    bookings = frame(spark, "bookings", [{"id": 1, "code": "RENT-20240501-00000A", "user_id": 1, "car_id": 3,
                                          "total": Decimal("100000"), "status": "pending",
                                          "payment_status": "pending", "payment_method": "gateway"}])
    cars = frame(spark, "cars", [{"id": 3, "status": "available"}])
    entries = frame(spark, "payments", [{"id": 10, "booking_id": 9, "amount": Decimal("1"), "method": "gateway"}])
    logs = frame(spark, "gateway_logs", [{"id": 500, "code": "X"}])
    run = webhook_run(feed, bookings, entries, cars, logs, AS_OF)
    b = run.bookings.collect()[0]
    assert (b.payment_status, b.status) == ("paid", "confirmed")
    assert b.paid_at == dt.datetime(2024, 5, 1, 10, 5) and b.settlement_time == dt.datetime(2024, 5, 1, 10, 5)
    entries = {(r.id, r.status, r.paid_at) for r in run.payments.where("booking_id = 1").collect()}
    assert entries == {(11, "success", dt.datetime(2024, 5, 1, 10, 0, 1))}
    assert [r.status for r in run.cars.collect()] == ["rented"]
    assert run.gateway_logs.where("id = 501").count() == 1


def test_open_payment_is_settled_once(spark):
    """A made-up unpaid booking whose transaction the gateway reports as paid, and one that failed."""
    at = dt.datetime(2024, 5, 1)
    bookings = frame(spark, "bookings", [dict(id=i, code=f"B{i}", car_id=i, total=Decimal(i), status="pending", gateway_transaction_id=f"t{i}") for i in (1, 2, 3)])
    answers = spark.createDataFrame([(5, "t1", "settlement", at), (6, "t2", "deny", at), (7, "t3", "pending", at)],
                                    "seq long, transaction_id string, transaction_status string, settlement_time timestamp_ntz")
    answers = answers.selectExpr("*", *(f"CAST(NULL AS STRING) AS {c}" for c in ("payment_type", "bank", "va_number")))
    cars = frame(spark, "cars", [dict(id=i, status="maintenance") for i in (1, 2, 3)])
    run = open_payments_run(answers, bookings, frame(spark, "payments", []), cars, AS_OF)
    assert {b.id: (b.payment_status, b.status) for b in run.bookings.collect()} == {1: ("paid", "confirmed"), 2: ("failed", "cancelled"), 3: (None, "pending")}
    assert [(p.booking_id, p.transaction_id, p.amount, p.status) for p in run.payments.collect()] == [(1, "t1", 1, "success")]
    assert {c.id: c.status for c in run.cars.collect()} == {1: "rented", 2: "available", 3: "maintenance"}
