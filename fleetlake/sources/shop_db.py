"""Reading the shop's own database tables and translating them to this library's schema.

The shop stores Indonesian table, column and status names.  ``translate``
renames columns, maps status values, drops the password column and casts to
the declared schemas, so every job runs unchanged on the result.
``read_source_tables`` scans the seven tables over JDBC, split into
``num_partitions`` parallel range reads on ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import SHOP_TABLES, TABLES

# Our table name -> the shop database's table name.
SOURCE_TABLES = {
    "users": "users",
    "cars": "mobil",
    "bookings": "pesanan",
    "payments": "pembayaran",
    "messages": "chat",
    "reviews": "reviews",
    "gateway_logs": "midtrans_logs",
}

# Per table: the shop database's column name -> our column name (columns not listed keep their name).
SOURCE_COLUMNS = {
    "users": {"nama": "name", "nik": "national_id", "alamat": "address", "no_telepon": "phone",
              "tanggal_lahir": "birth_date", "foto_profil": "photo"},
    "cars": {"merk": "brand", "tahun": "model_year", "plat_nomor": "plate", "tipe": "car_type",
             "transmisi": "transmission", "kapasitas": "seats", "harga_per_hari": "daily_rate",
             "deskripsi": "description", "gambar": "image"},
    "bookings": {"kode_pesanan": "code", "mobil_id": "car_id", "tanggal_pemesanan": "booked_at",
                 "tanggal_mulai": "start_date", "tanggal_selesai": "end_date", "durasi_hari": "days",
                 "total_harga": "total", "lokasi_penjemputan": "pickup", "catatan": "notes",
                 "metode_pembayaran": "payment_method", "status_pembayaran": "payment_status",
                 "midtrans_token": "gateway_token", "midtrans_order_id": "gateway_transaction_id",
                 "midtrans_transaction_status": "gateway_status", "tanggal_pembayaran": "paid_at"},
    "payments": {"pesanan_id": "booking_id", "jumlah": "amount", "metode": "method",
                 "bukti_pembayaran": "proof", "tanggal_pembayaran": "paid_at"},
    "messages": {},
    "reviews": {"pesanan_id": "booking_id", "mobil_id": "car_id", "komentar": "comment"},
    "gateway_logs": {"order_id": "code", "response_data": "payload"},
}

# Per (table, column): the shop database's value -> our value (values not listed are kept).
SOURCE_VALUES = {
    ("cars", "status"): {"tersedia": "available", "disewa": "rented"},
    ("bookings", "status"): {"diproses": "processing", "dikonfirmasi": "confirmed", "dibatalkan": "cancelled",
                             "selesai": "completed"},
    ("bookings", "payment_method"): {"midtrans": "gateway"},
    ("payments", "method"): {"midtrans": "gateway"},
}

# Columns read from the shop database that no job may see.
DROPPED_COLUMNS = {"users": ["password"]}


def _mapped(column: Column, values: dict[str, str]) -> Column:
    out = column
    for source, ours in values.items():
        out = F.when(column == source, F.lit(ours)).otherwise(out)
    return out


def translate(name: str, source: DataFrame) -> DataFrame:
    """One shop-database table in our schema: renamed, value-mapped, typed and in schema order."""
    renames = SOURCE_COLUMNS[name]
    df = source.drop(*DROPPED_COLUMNS.get(name, []))
    df = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
    schema = TABLES[name]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
            if (name, field.name) in SOURCE_VALUES:
                value = _mapped(value, SOURCE_VALUES[(name, field.name)])
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                      num_partitions: int = 64) -> DataFrame:
    """One shop table over JDBC as ``num_partitions`` range reads on id, translated."""
    table = SOURCE_TABLES[name]
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, table, properties=properties)
    else:
        raw = spark.read.jdbc(url, table, column="id", lowerBound=int(bounds["lo"]),
                              upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                              properties=properties)
    return translate(name, raw)


def read_source_tables(spark: SparkSession, url: str, properties: dict[str, str],
                       num_partitions: int = 64) -> dict[str, DataFrame]:
    """The seven shop tables over JDBC, in our schema."""
    return {name: read_source_table(spark, url, name, properties, num_partitions) for name in SHOP_TABLES}
