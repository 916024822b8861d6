"""Typed scans of the shop tables stored as one Parquet dataset per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazily scanned shop tables under one folder, one attribute per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.root, "users")

    @cached_property
    def cars(self) -> DataFrame:
        return read_table(self.spark, self.root, "cars")

    @cached_property
    def bookings(self) -> DataFrame:
        return read_table(self.spark, self.root, "bookings")

    @cached_property
    def payments(self) -> DataFrame:
        return read_table(self.spark, self.root, "payments")

    @cached_property
    def gateway_logs(self) -> DataFrame:
        return read_table(self.spark, self.root, "gateway_logs")

    @cached_property
    def notifications(self) -> DataFrame:
        return read_table(self.spark, self.root, "notifications")

    @cached_property
    def messages(self) -> DataFrame:
        return read_table(self.spark, self.root, "messages")

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.root, "reviews")

    @cached_property
    def booking_requests(self) -> DataFrame:
        return read_table(self.spark, self.root, "booking_requests")

    @cached_property
    def signups(self) -> DataFrame:
        return read_table(self.spark, self.root, "signups")

    @cached_property
    def booking_changes(self) -> DataFrame:
        return read_table(self.spark, self.root, "booking_changes")

    @cached_property
    def car_status_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "car_status_log")

    @cached_property
    def account_changes(self) -> DataFrame:
        return read_table(self.spark, self.root, "account_changes")

    @cached_property
    def car_changes(self) -> DataFrame:
        return read_table(self.spark, self.root, "car_changes")
