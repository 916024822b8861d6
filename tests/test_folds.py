"""Payment folds equal applying events one at a time, and splitting a batch changes nothing.

The gateway events here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from frames import frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.operators import payments
from fleetlake.plans.webhook import merge_rows

STATUSES = ["settlement", "capture", "pending", "deny", "cancel", "expire", "failure", "refund"]
BASE = dt.datetime(2024, 5, 1, 10, 0, 0)


def one_at_a_time(booking: dict, events: list[dict]) -> dict:
    """The webhook rules applied event by event in seq order."""
    b = dict(booking)
    for e in sorted(events, key=lambda e: e["seq"]):
        s = e["transaction_status"]
        ok, wait, bad = s in ("settlement", "capture"), s == "pending", s in ("deny", "cancel", "expire", "failure")
        if not (ok or wait or bad):
            continue
        b["gateway_transaction_id"], b["gateway_status"] = e["transaction_id"], s
        if ok:
            t = e["settlement_time"]
            b.update(payment_status="paid", status="confirmed", payment_type=e["payment_type"], bank=e["bank"],
                     va_number=e["va_number"], transaction_time=t, paid_at=t,
                     settlement_time=t if s == "settlement" else None)
        elif wait:
            b.update(payment_status="pending", payment_type=e["payment_type"], bank=e["bank"], va_number=e["va_number"])
        else:
            b.update(payment_status="failed", status="cancelled")
    return b


event = st.fixed_dictionaries({
    "transaction_status": st.sampled_from(STATUSES),
    "payment_type": st.sampled_from(["qris", "bank_transfer", None]),
    "bank": st.sampled_from(["bca", None]),
    "minutes": st.integers(0, 5000),
})


def _events(spark, draws):
    rows = []
    for i, d in enumerate(draws):
        t = BASE + dt.timedelta(minutes=d["minutes"])
        rows.append({"seq": 10 * (i + 1), "received_at": t, "order_id": "rent-20240501-00000a",
                     "transaction_status": d["transaction_status"], "transaction_id": f"tx{i % 3}",
                     "fraud_status": None, "payment_type": d["payment_type"], "bank": d["bank"], "va_number": None,
                     "gross_amount": None, "settlement_time": t})
    schema = ("seq long, received_at timestamp_ntz, order_id string, transaction_status string, transaction_id string,"
              " fraud_status string, payment_type string, bank string, va_number string,"
              " gross_amount decimal(10,2), settlement_time timestamp_ntz")
    return rows, spark.createDataFrame([tuple(r.values()) for r in rows], schema)


BOOKING = {"id": 1, "code": "RENT-20240501-00000A", "user_id": 1, "car_id": 1, "total": Decimal("100000"),
           "status": "pending", "payment_status": "pending", "payment_method": "gateway"}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=8), st.integers(0, 8))
def test_fold_equals_sequential_application(spark, draws, cut):
    rows, events = _events(spark, draws)
    bookings = frame(spark, "bookings", [BOOKING])
    want = one_at_a_time(BOOKING, rows)
    got = payments.apply_notifications(events, bookings).collect()
    if not any(r["transaction_status"] in STATUSES[:-1] for r in rows):
        assert got == []
        return
    g = got[0].asDict()
    for c in payments.STATE_COLUMNS:
        assert g[c] == want.get(c), c

    # Applying the events in two seq-ordered parts gives the same state.
    cut_seq = 10 * cut
    first, second = events.where(f"seq <= {cut_seq}"), events.where(f"seq > {cut_seq}")
    mid = merge_rows(bookings, payments.apply_notifications(first, bookings), "code", payments.STATE_COLUMNS)
    end = merge_rows(mid, payments.apply_notifications(second, mid), "code", payments.STATE_COLUMNS)
    e = end.collect()[0].asDict()
    for c in payments.STATE_COLUMNS:
        assert e[c] == want.get(c), c


def test_written_null_overwrites(spark):
    # A later OK capture writes a null settlement_time over an earlier settlement.
    rows, events = _events(spark, [
        {"transaction_status": "settlement", "payment_type": "qris", "bank": "bca", "minutes": 1},
        {"transaction_status": "capture", "payment_type": None, "bank": None, "minutes": 2},
    ])
    got = payments.apply_notifications(events, frame(spark, "bookings", [BOOKING])).collect()[0]
    assert got.settlement_time is None and got.bank is None and got.payment_status == "paid"


def test_ledger_pairs_are_null_safe(spark):
    schema = ("seq long, received_at timestamp_ntz, order_id string, transaction_status string, transaction_id string,"
              " fraud_status string, payment_type string, bank string, va_number string,"
              " gross_amount decimal(10,2), settlement_time timestamp_ntz")
    t = BASE
    events = spark.createDataFrame([
        (1, t, "RENT-20240501-00000A", "settlement", None, None, "qris", None, None, None, t),
        (2, t, "RENT-20240501-00000A", "settlement", None, None, "qris", None, None, None, t),
        (3, t, "RENT-20240501-00000A", "capture", "tx9", None, "qris", None, None, None, t),
    ], schema)
    bookings = frame(spark, "bookings", [BOOKING])
    ledger = frame(spark, "payments", [{"id": 5, "booking_id": 1, "amount": Decimal("1"), "method": "gateway",
                                        "transaction_id": "tx9", "status": "pending"}])
    got = payments.payment_ledger(events, bookings, ledger).collect()
    assert len(got) == 1 and got[0].transaction_id is None and got[0].amount == Decimal("100000.00")
