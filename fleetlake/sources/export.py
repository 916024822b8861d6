"""JSON documents per user and per booking, for downstream systems.

Users carry their profile and paid totals and no credentials; bookings carry
their details, customer, car and first successful ledger entry.  Documents are built with
``to_json(struct(...))`` in the JVM and written as JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import first_success_entry
from fleetlake.operators.reports import customer_lifetime_value

USER_FIELDS = ["id", "name", "email", "national_id", "phone", "address", "birth_date", "role", "status",
               "created_at", "last_login"]


def user_documents(users: DataFrame, bookings: DataFrame) -> DataFrame:
    clv = customer_lifetime_value(users, bookings).select("id", "order_count", "total_spent")
    j = users.select(*USER_FIELDS).join(clv, "id")
    return j.select(
        F.lit("user").alias("kind"), F.col("id").alias("key"),
        F.to_json(F.struct(*USER_FIELDS, "order_count", "total_spent")).alias("document"),
    )


def booking_documents(bookings: DataFrame, users: DataFrame, cars: DataFrame, payments: DataFrame) -> DataFrame:
    customer = users.select(F.col("id").alias("user_id"), F.struct("name", "email", "phone", "address").alias("customer"))
    car = F.struct("brand", "model", "plate", "car_type", "daily_rate").alias("car")
    cars_doc = cars.select(F.col("id").alias("car_id"), car)
    ledger = first_success_entry(payments)
    j = bookings.join(cars_doc, "car_id", "left").join(customer, "user_id", "left").join(ledger, bookings["id"] == ledger["booking_id"], "left")
    payment = F.when(F.col("ledger_id").isNotNull(), F.struct(
        F.col("ledger_id").alias("id"), F.col("ledger_status").alias("status"), F.col("ledger_paid_at").alias("paid_at")
    ))
    fields = ["id", "code", "user_id", "car_id", "booked_at", "start_date", "end_date", "days", "total", "status",
              "payment_status", "payment_method", "paid_at"]
    return j.select(
        F.lit("booking").alias("kind"), F.col("id").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in fields], "customer", "car", payment.alias("payment"))).alias("document"),
    )


def export_documents(users: DataFrame, bookings: DataFrame, cars: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per document: kind ('user' or 'booking'), key and the JSON text."""
    return user_documents(users, bookings).unionByName(booking_documents(bookings, users, cars, payments))


def write_documents(documents: DataFrame, path: str) -> None:
    """Writes the documents as JSON-lines text, one folder per kind."""
    documents.select("kind", "document").write.mode("errorifexists").partitionBy("kind").text(path)
