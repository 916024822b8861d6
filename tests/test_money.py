"""Invoice amounts against amounts written out by hand."""

import datetime as dt
from decimal import Decimal

from frames import frame

from fleetlake.operators.billing import invoice_amounts

#: Total, both currency formats, and the amount in words.
AMOUNTS = [
    ("0", "Rp 0", "Rp 0", "rupiah"),
    ("1", "Rp 1", "Rp 1", "satu rupiah"),
    ("11", "Rp 11", "Rp 11", "sebelas rupiah"),
    ("12", "Rp 12", "Rp 12", "dua belas rupiah"),
    ("19", "Rp 19", "Rp 19", "sembilan belas rupiah"),
    ("20", "Rp 20", "Rp 20", "dua puluh rupiah"),
    ("21", "Rp 21", "Rp 21", "dua puluh satu rupiah"),
    ("99", "Rp 99", "Rp 99", "sembilan puluh sembilan rupiah"),
    ("100", "Rp 100", "Rp 100", "seratus rupiah"),
    ("101", "Rp 101", "Rp 101", "seratus satu rupiah"),
    ("110", "Rp 110", "Rp 110", "seratus sepuluh rupiah"),
    ("111", "Rp 111", "Rp 111", "seratus sebelas rupiah"),
    ("199", "Rp 199", "Rp 199", "seratus sembilan puluh sembilan rupiah"),
    ("200", "Rp 200", "Rp 200", "dua ratus rupiah"),
    ("1000", "Rp 1,000", "Rp 1.000", "seribu rupiah"),
    ("1001", "Rp 1,001", "Rp 1.001", "seribu satu rupiah"),
    ("1100", "Rp 1,100", "Rp 1.100", "seribu seratus rupiah"),
    ("2000", "Rp 2,000", "Rp 2.000", "dua ribu rupiah"),
    ("11000", "Rp 11,000", "Rp 11.000", "sebelas ribu rupiah"),
    ("12345", "Rp 12,345", "Rp 12.345", "dua belas ribu tiga ratus empat puluh lima rupiah"),
    ("100000", "Rp 100,000", "Rp 100.000", "seratus ribu rupiah"),
    ("1000001", "Rp 1,000,001", "Rp 1.000.001", "satu juta satu rupiah"),
    ("1400000.50", "Rp 1,400,000", "Rp 1.400.000", "satu juta empat ratus ribu rupiah"),
    ("1400000.99", "Rp 1,400,001", "Rp 1.400.000", "satu juta empat ratus ribu rupiah"),
    ("1400001.50", "Rp 1,400,002", "Rp 1.400.001", "satu juta empat ratus ribu satu rupiah"),
    ("25000000", "Rp 25,000,000", "Rp 25.000.000", "dua puluh lima juta rupiah"),
    ("-5", "Rp -5", "Rp -5", None),
]


def test_amounts(spark):
    rows = [{"id": i, "code": a[0], "total": Decimal(a[0]), "payment_status": "paid"} for i, a in enumerate(AMOUNTS)]
    got = {(r.code, r.amount_text, r.amount_dotted, r.amount_words) for r in invoice_amounts(frame(spark, "bookings", rows)).collect()}
    assert got == set(AMOUNTS)


def test_unpaid_bookings_get_no_invoice(spark):
    rows = [{"id": 1, "code": "A", "total": Decimal("10"), "payment_status": "pending"},
            {"id": 2, "code": "B", "total": Decimal("10"), "payment_status": None}]
    assert invoice_amounts(frame(spark, "bookings", rows)).count() == 0


def test_invoice_issue_date_and_dashes(spark):
    from fleetlake.operators.billing import invoice_run

    users = frame(spark, "users", [{"id": 1, "name": "Ana", "email": "a@x.id", "phone": "  ", "address": None}])
    cars = frame(spark, "cars", [{"id": 7, "brand": "Toyota", "model": "Avanza", "plate": "B 1 AB",
                                  "daily_rate": Decimal("350000")}])
    bookings = frame(spark, "bookings", [{"id": 3, "code": "K", "user_id": 1, "car_id": 7, "days": 2,
                                          "total": Decimal("700000"), "payment_status": "paid", "pickup": "\t"}])
    row = invoice_run(bookings, users, cars, dt.date(2025, 1, 1)).collect()[0]
    assert (row.phone, row.address, row.pickup) == ("-", "-", "-")
    assert row.line == "Sewa Toyota Avanza (B 1 AB)"
    assert row.issue_date == dt.date(2025, 1, 1)
