"""Shop-database rows translate into the library's schema."""

import datetime as dt
from decimal import Decimal

from fleetlake.schemas import TABLES
from fleetlake.sources.shop_db import translate


def test_cars_and_bookings_translate(spark):
    # Made-up rows in the shop database's own column names and values.
    cars = spark.createDataFrame(
        [(1, "Toyota", "Avanza", 2022, "B 1234 CD", "mpv", "automatic", 7, Decimal("350000.00"), None, None,
          "tersedia", dt.datetime(2024, 1, 1), None),
         (2, "Honda", "Brio", 2023, "D 1 AB", "hatchback", "manual", 5, Decimal("250000.00"), None, "b.png",
          "disewa", None, None)],
        "id int, merk string, model string, tahun int, plat_nomor string, tipe string, transmisi string, "
        "kapasitas int, harga_per_hari decimal(10,2), deskripsi string, gambar string, status string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    out = translate("cars", cars)
    assert out.schema == TABLES["cars"]
    assert [(r.id, r.brand, r.status, r.seats) for r in out.orderBy("id").collect()] == [
        (1, "Toyota", "available", 7), (2, "Honda", "rented", 5)]

    bookings = spark.createDataFrame(
        [(7, "RENT-20240101-ABCDEF", 2, 1, "dikonfirmasi", "midtrans", "paid", Decimal("700000.00"))],
        "id int, kode_pesanan string, user_id int, mobil_id int, status string, metode_pembayaran string, "
        "status_pembayaran string, total_harga decimal(10,2)")
    b = translate("bookings", bookings).first()
    assert (b.code, b.car_id, b.status, b.payment_method, b.payment_status) == (
        "RENT-20240101-ABCDEF", 1, "confirmed", "gateway", "paid")
    assert b.days is None and b.total == Decimal("700000.00")


def test_users_lose_the_password(spark):
    # Made-up account; the password value is a placeholder.
    users = spark.createDataFrame([(1, "Ana", "a@x.id", "placeholder", "1234567890123456")],
                                  "id int, nama string, email string, password string, nik string")
    out = translate("users", users)
    assert "password" not in out.columns and out.first().national_id == "1234567890123456"
