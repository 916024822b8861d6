"""Runs write every table into a new snapshot and publish it last."""

import datetime as dt

from pyspark.sql import functions as F
from fleetlake.plans import runs
from fleetlake.schemas import SHOP_TABLES
from fleetlake.sources import storage
from fleetlake.sources.tables import Tables

AS_OF = dt.datetime(2025, 1, 1, 0, 5)


def _tables(spark, folder):
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in SHOP_TABLES}


def test_nightly_close_run_is_idempotent(spark, data_dir, scratch):
    first = runs.run_nightly_close(spark, f"{data_dir}/odd", f"{scratch}/snaps", AS_OF)
    assert storage.current_snapshot(spark, f"{scratch}/snaps") == first
    assert spark.read.parquet(f"{first}/nightly_changes.parquet").count() > 0
    second = runs.run_nightly_close(spark, first, f"{scratch}/snaps", AS_OF)
    assert storage.current_snapshot(spark, f"{scratch}/snaps") == second
    assert spark.read.parquet(f"{second}/nightly_changes.parquet").count() == 0


def test_webhook_run_writes_every_table(spark, data_dir, scratch):
    folder = runs.run_webhook(spark, f"{data_dir}/odd", f"{scratch}/snaps", AS_OF)
    t = _tables(spark, folder)
    before = Tables(spark, f"{data_dir}/odd")
    assert t["bookings"].count() == before.bookings.count()
    assert t["payments"].count() >= before.payments.count()
    assert t["payments"].select("id").distinct().count() == t["payments"].count()
    assert spark.read.parquet(f"{folder}/rejected_notifications.parquet").count() > 0


def test_create_bookings_run_holds_cars(spark, data_dir, scratch):
    folder = runs.run_create_bookings(spark, f"{data_dir}/sf0.01", f"{scratch}/snaps", AS_OF)
    t = _tables(spark, folder)
    before = Tables(spark, f"{data_dir}/sf0.01")
    added = t["bookings"].join(before.bookings.select("id"), "id", "left_anti")
    assert added.count() > 0 and added.select("car_id").distinct().count() == added.count()
    held = t["cars"].join(added.select(F.col("car_id").alias("id")), "id", "left_semi")
    assert {r.status for r in held.collect()} == {"rented"}
    assert spark.read.parquet(f"{folder}/checkout_payloads.parquet").count() == added.count()
    assert t["bookings"].select("code").distinct().count() == t["bookings"].count()


def test_invoices_run(spark, data_dir, scratch):
    inv = runs.run_invoices(spark, f"{data_dir}/sf0.01", f"{scratch}/inv", AS_OF.date())
    rows = spark.read.parquet(f"{inv}/invoices.parquet")
    assert rows.where("amount_words IS NULL").count() == 0 and rows.count() > 0


def test_ingest_run_appends_once(spark, data_dir, scratch):
    first = runs.run_ingest(spark, f"{data_dir}/odd", f"{scratch}/snaps")
    logs1 = spark.read.parquet(f"{first}/gateway_logs.parquet")
    before = spark.read.parquet(f"{data_dir}/odd/gateway_logs.parquet").count()
    assert logs1.count() > before
    second = runs.run_ingest(spark, first, f"{scratch}/snaps")
    assert spark.read.parquet(f"{second}/gateway_logs.parquet").count() == logs1.count()


def test_backfill_run_adds_and_restamps(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    entries = t.bookings.where("gateway_transaction_id IS NOT NULL").select(
        F.col("id").alias("booking_id"), F.col("gateway_transaction_id").alias("transaction_id"),
        F.when(F.col("payment_status") == "paid", "success").otherwise("pending").alias("status"))
    folder = runs.run_backfill_payments(spark, f"{data_dir}/sf0.01", f"{scratch}/snaps", entries, AS_OF)
    ledger = spark.read.parquet(f"{folder}/payments.parquet")
    assert ledger.select("id").distinct().count() == ledger.count()
    added = ledger.join(t.payments.select("id"), "id", "left_anti")
    assert added.count() > 0
    assert added.where(F.col("created_at") != F.lit(AS_OF)).count() == 0
    pairs = ledger.groupBy("booking_id", "transaction_id").count().where("count > 1")
    before = t.payments.groupBy("booking_id", "transaction_id").count().where("count > 1")
    assert pairs.count() == before.count()
