"""Pricing, booking codes, invoices, statements and checkout payloads.

Every value is a native column expression; nothing here leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.dates import parse_ymd
from fleetlake.functions.money import amount_words, rupiah_dotted, rupiah_rounded
from fleetlake.functions.text import blank_to_dash
from fleetlake.schemas import MONEY, TOTAL

CODE_PREFIX = "RENT-"
CODE_SUFFIX_SPACE = 16 ** 6


def rental_days(start_text: Column, end_text: Column) -> Column:
    """end - start + 1 when both parse as yyyy-M-d dates and the result is at least 1, else 0."""
    s, e = parse_ymd(start_text), parse_ymd(end_text)
    days = F.datediff(e, s) + 1
    return F.when(s.isNull() | e.isNull() | (days < 1), F.lit(0)).otherwise(days).cast("int")


def price_quotes(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Days and total at the car's current daily rate per request with a known car."""
    joined = requests.select("seq", "car_id", "start_date", "end_date").join(
        cars.select(F.col("id").alias("car_id"), "daily_rate"), "car_id"
    )
    days = rental_days(F.col("start_date"), F.col("end_date"))
    return joined.select(
        "seq", "car_id", days.alias("days"), (F.col("daily_rate") * days).cast(TOTAL).alias("total")
    )


PRICE_QUOTES_SQL = """
WITH q AS (
  SELECT r.seq, r.car_id, c.daily_rate,
         CASE WHEN regexp_full_match(r.start_date, '\\d{4}-\\d{1,2}-\\d{1,2}')
               AND regexp_full_match(r.end_date, '\\d{4}-\\d{1,2}-\\d{1,2}')
              THEN CAST(try_strptime(r.end_date, '%Y-%m-%d') AS DATE)
                 - CAST(try_strptime(r.start_date, '%Y-%m-%d') AS DATE) + 1 END AS d
  FROM booking_requests r JOIN cars c ON c.id = r.car_id)
SELECT seq, car_id, CAST(CASE WHEN d IS NULL OR d < 1 THEN 0 ELSE d END AS INTEGER) AS days,
       CAST(daily_rate * CASE WHEN d IS NULL OR d < 1 THEN 0 ELSE d END AS DECIMAL(20,2)) AS total
FROM q
"""


def booking_code(booked_at: Column, booking_id: Column) -> Column:
    """'RENT-' + yyyyMMdd of the booking time + '-' + six upper-case hex digits of the id."""
    suffix = F.lpad(F.upper(F.hex(F.pmod(booking_id, F.lit(CODE_SUFFIX_SPACE)))), 6, "0")
    return F.concat(F.lit(CODE_PREFIX), F.date_format(booked_at, "yyyyMMdd"), F.lit("-"), suffix)


def assign_booking_codes(bookings: DataFrame, id_col: str = "id", time_col: str = "booked_at") -> DataFrame:
    """Fills a null or empty ``code`` with a code derived from booking time and id."""
    missing = F.col("code").isNull() | (F.col("code") == "")
    return bookings.withColumn(
        "code", F.when(missing, booking_code(F.col(time_col), F.col(id_col))).otherwise(F.col("code"))
    )


def invoice_amounts(bookings: DataFrame) -> DataFrame:
    """Amount block of each paid booking's invoice."""
    paid = bookings.where(F.col("payment_status") == "paid")
    return paid.select(
        "code",
        rupiah_rounded(F.col("total")).alias("amount_text"),
        rupiah_dotted(F.col("total")).alias("amount_dotted"),
        amount_words(F.col("total")).alias("amount_words"),
    )


INVOICE_FORMATS_SQL = """
SELECT code,
       'Rp ' || format('{:,}', CAST(round_even(total, 0) AS BIGINT)) AS amount_text,
       'Rp ' || replace(format('{:,}', CAST(trunc(total) AS BIGINT)), ',', '.') AS amount_dotted
FROM bookings WHERE payment_status = 'paid'
"""

# Statement labels of the payment status, as the customer pages show them.
PAYMENT_LABELS = {"paid": "Lunas", "pending": "Menunggu", "failed": "Gagal"}


def booking_statements(bookings: DataFrame) -> DataFrame:
    """Customer statement rows with payment labels and a payable flag."""
    label = F.col("payment_status")
    for status, text in PAYMENT_LABELS.items():
        label = F.when(F.col("payment_status") == status, F.lit(text)).otherwise(label)
    payable = F.coalesce(F.col("payment_status") != "paid", F.lit(True)) & F.coalesce(
        F.col("status") == "pending", F.lit(False)
    )
    return bookings.select(
        "id", "code", label.alias("payment_label"), payable.alias("payable"), "start_date", "end_date", "total"
    )


BOOKING_STATEMENTS_SQL = """
SELECT id, code,
       CASE payment_status WHEN 'paid' THEN 'Lunas' WHEN 'pending' THEN 'Menunggu'
            WHEN 'failed' THEN 'Gagal' ELSE payment_status END AS payment_label,
       (payment_status IS DISTINCT FROM 'paid') AND COALESCE(status = 'pending', false) AS payable,
       start_date, end_date, total
FROM bookings
"""

DEFAULT_PHONE = "081234567890"


def checkout_payloads(bookings: DataFrame, users: DataFrame, cars: DataFrame) -> DataFrame:
    """Checkout request body of every unpaid booking that has no token yet."""
    return checkout_requests(bookings, users, cars).drop("id")


def checkout_requests(bookings: DataFrame, users: DataFrame, cars: DataFrame) -> DataFrame:
    """The same with the booking's id."""
    open_ = bookings.where(
        F.coalesce(F.col("payment_status") != "paid", F.lit(True))
        & (F.col("gateway_token").isNull() | (F.col("gateway_token") == ""))
    ).select("id", "code", "total", "days", "user_id", "car_id")
    joined = open_.join(
        users.select(F.col("id").alias("user_id"), "name", "email", "phone"), "user_id"
    ).join(cars.select(F.col("id").alias("car_id"), "brand", "model", "daily_rate"), "car_id")
    words = F.filter(F.split(F.col("name"), r"\s+"), lambda w: w != "")
    return joined.select(
        "id", F.col("code").alias("order_id"),
        F.col("total").cast("long").alias("gross_amount"),
        F.coalesce(F.try_element_at(words, F.lit(1)), F.lit("Customer")).alias("first_name"),
        F.array_join(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), " ").alias("last_name"),
        "email",
        F.when(F.coalesce(F.col("phone"), F.lit("")) == "", F.lit(DEFAULT_PHONE)).otherwise(F.col("phone")).alias(
            "phone"
        ),
        F.col("car_id").cast("string").alias("item_id"),
        F.col("daily_rate").cast("long").alias("item_price"),
        F.col("days").alias("item_quantity"),
        F.concat_ws(" ", F.col("brand"), F.col("model"), F.lit("Rental")).alias("item_name"),
    )


def checkout_documents(requests: DataFrame) -> DataFrame:
    """The requests as JSON documents with transaction, customer and item details, as the gateway takes them."""
    item = F.struct(F.col("item_id").alias("id"), F.col("item_price").alias("price"), F.col("item_quantity").alias("quantity"), F.col("item_name").alias("name"))
    return requests.select("order_id", F.to_json(F.struct(
        F.struct("order_id", "gross_amount").alias("transaction_details"),
        F.struct("first_name", "last_name", "email", "phone").alias("customer_details"), F.array(item).alias("item_details"))).alias("document"))


CHECKOUT_PAYLOADS_SQL = """
WITH j AS (
  SELECT b.code, b.total, b.days, u.email, u.phone, c.id AS car_id, c.brand, c.model, c.daily_rate,
         list_filter(regexp_split_to_array(u.name, '\\s+'), lambda x: x <> '') AS w
  FROM bookings b JOIN users u ON u.id = b.user_id JOIN cars c ON c.id = b.car_id
  WHERE b.payment_status IS DISTINCT FROM 'paid' AND (b.gateway_token IS NULL OR b.gateway_token = ''))
SELECT code AS order_id, CAST(trunc(total) AS BIGINT) AS gross_amount,
       COALESCE(w[1], 'Customer') AS first_name,
       array_to_string(w[2:], ' ') AS last_name,
       email, CASE WHEN phone IS NULL OR phone = '' THEN '081234567890' ELSE phone END AS phone,
       CAST(car_id AS VARCHAR) AS item_id, CAST(trunc(daily_rate) AS BIGINT) AS item_price,
       days AS item_quantity, brand || ' ' || model || ' Rental' AS item_name
FROM j
"""


def invoice_run(bookings: DataFrame, users: DataFrame, cars: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoice lines of every paid booking whose user and car exist."""
    paid = bookings.where(F.col("payment_status") == "paid").select(
        "code", "user_id", "car_id", "pickup", "start_date", "end_date", "days", "total"
    )
    joined = paid.join(
        users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"), "email", "phone", "address"),
        "user_id",
    ).join(cars.select(F.col("id").alias("car_id"), "brand", "model", "plate", "daily_rate"), "car_id")
    line = F.concat(F.lit("Sewa "), F.col("brand"), F.lit(" "), F.col("model"), F.lit(" ("), F.col("plate"), F.lit(")"))
    return joined.select(
        "code", "customer_name", "email",
        blank_to_dash(F.col("phone")).alias("phone"),
        blank_to_dash(F.col("address")).alias("address"),
        blank_to_dash(F.col("pickup")).alias("pickup"),
        line.alias("line"), "start_date", "end_date", "days", "daily_rate", "total",
        F.lit(as_of).cast("date").alias("issue_date"),
    )


INVOICE_RUN_SQL = """
SELECT b.code, u.name AS customer_name, u.email,
       CASE WHEN COALESCE(trim(u.phone, ' \t\n\r'), '') = '' THEN '-' ELSE u.phone END AS phone,
       CASE WHEN COALESCE(trim(u.address, ' \t\n\r'), '') = '' THEN '-' ELSE u.address END AS address,
       CASE WHEN COALESCE(trim(b.pickup, ' \t\n\r'), '') = '' THEN '-' ELSE b.pickup END AS pickup,
       'Sewa ' || c.brand || ' ' || c.model || ' (' || c.plate || ')' AS line,
       b.start_date, b.end_date, b.days, c.daily_rate, b.total, DATE '{as_of}' AS issue_date
FROM bookings b JOIN users u ON u.id = b.user_id JOIN cars c ON c.id = b.car_id
WHERE b.payment_status = 'paid'
"""


def invoices_with_amounts(invoices: DataFrame, bookings: DataFrame) -> DataFrame:
    """Invoice lines with their amount block attached by booking code."""
    return invoices.join(invoice_amounts(bookings), "code", "left")
