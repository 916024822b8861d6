"""Declared schemas of the shop tables and of the notification feed.

Reading with a declared schema skips inference and fixes the types every job
relies on: money is ``decimal(10,2)``, times are ``timestamp_ntz``.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
TS = TimestampNTZType()


def _schema(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


USERS = _schema(
    ("id", LongType()), ("name", StringType()), ("email", StringType()),
    ("national_id", StringType()), ("address", StringType()), ("phone", StringType()),
    ("birth_date", DateType()), ("role", StringType()), ("photo", StringType()),
    ("status", StringType()), ("created_at", TS), ("verified_at", TS),
    ("last_login", TS), ("updated_at", TS),
)

CARS = _schema(
    ("id", LongType()), ("brand", StringType()), ("model", StringType()),
    ("model_year", IntegerType()), ("plate", StringType()), ("car_type", StringType()),
    ("transmission", StringType()), ("seats", IntegerType()), ("daily_rate", MONEY),
    ("description", StringType()), ("image", StringType()), ("status", StringType()),
    ("created_at", TS), ("updated_at", TS),
)

BOOKINGS = _schema(
    ("id", LongType()), ("code", StringType()), ("user_id", LongType()),
    ("car_id", LongType()), ("booked_at", TS), ("start_date", DateType()),
    ("end_date", DateType()), ("days", IntegerType()), ("total", MONEY),
    ("pickup", StringType()), ("notes", StringType()), ("status", StringType()),
    ("payment_method", StringType()), ("payment_status", StringType()),
    ("gateway_token", StringType()), ("gateway_transaction_id", StringType()),
    ("gateway_status", StringType()), ("payment_type", StringType()),
    ("bank", StringType()), ("va_number", StringType()), ("transaction_time", TS),
    ("settlement_time", TS), ("paid_at", TS), ("created_at", TS), ("updated_at", TS),
)

PAYMENTS = _schema(
    ("id", LongType()), ("booking_id", LongType()), ("amount", MONEY),
    ("method", StringType()), ("status", StringType()), ("proof", StringType()),
    ("paid_at", TS), ("transaction_id", StringType()), ("payment_type", StringType()),
    ("bank", StringType()), ("va_number", StringType()), ("created_at", TS),
    ("updated_at", TS),
)

GATEWAY_LOGS = _schema(
    ("id", LongType()), ("code", StringType()), ("transaction_id", StringType()),
    ("transaction_status", StringType()), ("fraud_status", StringType()),
    ("payment_type", StringType()), ("bank", StringType()), ("va_number", StringType()),
    ("gross_amount", MONEY), ("payload", StringType()), ("created_at", TS),
)

NOTIFICATIONS = _schema(
    ("seq", LongType()), ("received_at", TS), ("body", StringType()),
)

MESSAGES = _schema(
    ("id", LongType()), ("sender_id", LongType()), ("receiver_id", LongType()),
    ("message", StringType()), ("is_read", BooleanType()), ("created_at", TS),
)

REVIEWS = _schema(
    ("id", LongType()), ("booking_id", LongType()), ("user_id", LongType()),
    ("car_id", LongType()), ("rating", IntegerType()), ("comment", StringType()),
    ("created_at", TS),
)

BOOKING_REQUESTS = _schema(
    ("seq", LongType()), ("user_id", LongType()), ("car_id", LongType()),
    ("start_date", StringType()), ("end_date", StringType()), ("pickup", StringType()),
    ("notes", StringType()), ("requested_at", TS),
)

SIGNUPS = _schema(
    ("seq", LongType()), ("name", StringType()), ("email", StringType()),
    ("national_id", StringType()), ("phone", StringType()), ("address", StringType()),
    ("birth_date", DateType()), ("submitted_at", TS),
)

BOOKING_CHANGES = _schema(
    ("seq", LongType()), ("booking_id", LongType()), ("action", StringType()),
    ("status", StringType()), ("payment_status", StringType()),
    ("paid_date", DateType()), ("changed_at", TS),
)

CAR_STATUS_LOG = _schema(
    ("id", LongType()), ("car_id", LongType()), ("status", StringType()), ("changed_at", TS),
)

ACCOUNT_CHANGES = _schema(
    ("seq", LongType()), ("user_id", LongType()), ("action", StringType()), ("name", StringType()),
    ("email", StringType()), ("national_id", StringType()), ("phone", StringType()),
    ("address", StringType()), ("birth_date", DateType()), ("role", StringType()),
    ("status", StringType()), ("photo", StringType()), ("changed_at", TS),
)

CAR_CHANGES = _schema(
    ("seq", LongType()), ("car_id", LongType()), ("action", StringType()), ("brand", StringType()),
    ("model", StringType()), ("model_year", IntegerType()), ("plate", StringType()),
    ("car_type", StringType()), ("transmission", StringType()), ("seats", IntegerType()),
    ("daily_rate", MONEY), ("description", StringType()), ("image", StringType()),
    ("status", StringType()), ("changed_at", TS),
)

# Body of a gateway notification: every value is read as text and cast later.
NOTIFICATION_BODY = _schema(
    ("order_id", StringType()), ("transaction_status", StringType()),
    ("transaction_id", StringType()), ("fraud_status", StringType()),
    ("payment_type", StringType()), ("bank", StringType()), ("va_number", StringType()),
    ("gross_amount", StringType()), ("transaction_time", StringType()),
    ("settlement_time", StringType()),
)

TABLES = {
    "users": USERS,
    "cars": CARS,
    "bookings": BOOKINGS,
    "payments": PAYMENTS,
    "gateway_logs": GATEWAY_LOGS,
    "notifications": NOTIFICATIONS,
    "messages": MESSAGES,
    "reviews": REVIEWS,
    "booking_requests": BOOKING_REQUESTS,
    "signups": SIGNUPS,
    "booking_changes": BOOKING_CHANGES,
    "car_status_log": CAR_STATUS_LOG,
    "account_changes": ACCOUNT_CHANGES,
    "car_changes": CAR_CHANGES,
}

# Columns a row of each stored table may not leave empty.
REQUIRED = {
    "users": ["name", "email", "national_id"],
    "cars": ["brand", "model", "model_year", "plate", "car_type", "seats", "daily_rate"],
    "bookings": ["code", "user_id", "car_id", "start_date", "end_date", "days", "total"],
    "payments": ["booking_id", "amount", "method"],
    "messages": ["sender_id", "receiver_id", "message"],
    "reviews": ["booking_id", "user_id", "car_id"],
    "gateway_logs": ["code"],
}

# The seven stored shop tables, in load order.
SHOP_TABLES = ["users", "cars", "bookings", "payments", "messages", "reviews", "gateway_logs"]
