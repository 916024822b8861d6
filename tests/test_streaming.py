"""Streams over a feed split into several files equal the batch jobs, across a restart."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from frames import frame
from pyspark.sql import functions as F

from oracle import rows_of_spark

from fleetlake.operators import payments
from fleetlake.plans import jobs, runs
from fleetlake.schemas import NOTIFICATIONS
from fleetlake.sources.tables import Tables
from fleetlake.streaming import expiry, feed


@pytest.fixture(scope="module")
def split_feed(spark, data_dir):
    """The odd feed cut into five seq ranges, one file each; one repeated seq lands in two files."""
    import tempfile

    root = f"{data_dir}/odd"
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    notes = Tables(spark, root).notifications
    bounds = notes.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 5 + 1
    repeated = notes.groupBy("seq").count().where("count > 1").first()[0]
    parts = []
    for i in range(5):
        part = notes.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        if i == 4:
            part = part.unionByName(notes.where(F.col("seq") == repeated).limit(1))
        parts.append(part)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/stage/part{i}")
    return root, folder


def _publish(spark, folder, upto):
    """Moves the first ``upto`` part files into the watched folder, as a feed writer would."""
    import glob
    import shutil

    os.makedirs(f"{folder}/feed", exist_ok=True)
    for i in range(upto):
        for f in glob.glob(f"{folder}/stage/part{i}/*.parquet"):
            target = f"{folder}/feed/part{i}.parquet"
            if not os.path.exists(target):
                shutil.copy(f, target)
                # The file source reads files in modification order; publish them in seq order.
                os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _same(a, b):
    return sorted(rows_of_spark(a)[1]) == sorted(rows_of_spark(b)[1])


def test_paid_bookings_never_expire(spark, scratch):
    """A restart with another number of partitions, and bookings that arrive after the start. Codes are made up."""
    import datetime as dt
    import json

    from frames import frame

    start = dt.datetime(2024, 5, 1)
    at = lambda hours: start + dt.timedelta(hours=hours)

    def arrive(part, ids, paid, now):
        rows = [dict(id=i, code=f"RENT-{i}", payment_status="pending", created_at=start) for i in ids]
        frame(spark, "bookings", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/bookings")
        notes = [dict(seq=part * 1000 + i, received_at=at(now), body=json.dumps(dict(order_id=f"rent-{i}", transaction_status="settlement")))
                 for i in paid]
        notes.append(dict(seq=part * 1000 + 999, received_at=at(now), body="tick"))
        frame(spark, "notifications", notes).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for part, (ids, paid, now, partitions) in enumerate([
                (range(40), [41, 42], 1, "4"), (range(40, 45), [*range(30), 43], 10, "6"), ([45], [], 60, "3"), ([46], [45], 61, "4")]):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            arrive(part, ids, paid, now)
            stream = feed.read_stream(spark, f"{scratch}/bookings", frame(spark, "bookings", []).schema)
            expiry.stream_payment_expiry(stream, feed.read_feed(spark, f"{scratch}/feed"), f"{scratch}/out", f"{scratch}/ck")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expired = {r.id for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert set(range(30, 41)) | {44} <= expired
    assert not expired & ({*range(30), 41, 42, 43})


def test_replayed_batch_commits_once(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    feed.commit_batch(rows, f"{scratch}/store", 0)
    feed.commit_batch(rows, f"{scratch}/store", 0)
    feed.commit_batch(rows.limit(1), f"{scratch}/store", 1)
    got = sorted((r.batch_id, r.k) for r in feed.committed(spark, f"{scratch}/store").collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_late_notification_adds_no_second_entry(spark, scratch):
    """Two made-up payments; a notification with a lower seq, a retry and a copy arrive after the first entry was stored."""
    bookings = frame(spark, "bookings", [dict(id=1, code="RENT-1", total=Decimal(70)), dict(id=2, code="RENT-2", total=Decimal(90))])
    tables = {"bookings": bookings, "payments": frame(spark, "payments", [dict(id=7, booking_id=2, transaction_id="old")])}
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/shop/{name}.parquet")

    def deliver(*events):
        rows = [(seq, dt.datetime(2024, 5, seq), json.dumps({"order_id": code, "transaction_status": "settlement", "transaction_id": t, "bank": f"b{seq}"}))
                for seq, code, t in events]
        spark.createDataFrame(rows, NOTIFICATIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        folder = runs.run_payment_ledger(spark, f"{scratch}/shop", f"{scratch}/snaps", f"{scratch}/feed", f"{scratch}/state", dt.datetime(2024, 6, 1))
        return sorted((p.booking_id, p.transaction_id or "", p.bank or "", p.amount) for p in spark.read.parquet(f"{folder}/payments.parquet").collect())

    old = (2, "old", "", None)
    assert deliver((9, "rent-1", "t"), (8, "RENT-2", "old")) == [(1, "t", "b9", 70), old]
    assert deliver((5, "RENT-1", "t"), (9, "rent-1", "t"), (12, "RENT-1", "t"), (11, "RENT-2", None)) == [(1, "t", "b5", 70), (2, "", "b11", 90), old]
    assert deliver((7, "RENT-1", "t"), (10, "RENT-2", None)) == [(1, "t", "b5", 70), (2, "", "b10", 90), old]
    stored = feed.committed(spark, f"{scratch}/state/out/entries")
    assert stored.count() == stored.select("booking_id", "transaction_id").distinct().count() == 2


@pytest.fixture(scope="module")
def table_folders(spark):
    """A made-up shop whose tables are folders of several files: booking 1 is paid in time, booking 2 never."""
    import tempfile

    root, start = tempfile.mkdtemp(prefix="run-shop-", dir="/tmp"), dt.datetime(2024, 5, 1)
    note = lambda seq, days, **body: dict(seq=seq, received_at=start + dt.timedelta(days=days), body=json.dumps(body))
    rows = {
        "bookings": [dict(id=i, code=f"RENT-{i}", total=Decimal(70), payment_status="pending", created_at=start) for i in (1, 2)],
        "notifications": [note(1, 0, order_id="RENT-1", transaction_status="settlement", transaction_id="t"), note(2, 9, order_id="RENT-9", transaction_status="pending")],
        "payments": [], "gateway_logs": []}
    for name, table in rows.items():
        frame(spark, name, table).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_gateway_log_stream_reads_table_folders(spark, table_folders):
    assert sorted(r.seq for r in jobs.stream_gateway_log(spark, table_folders).collect()) == [1, 2]


def test_payment_expiry_stream_reads_table_folders(spark, table_folders):
    assert [r.code for r in jobs.stream_payment_expiry(spark, table_folders).collect()] == ["RENT-2"]


def test_payment_ledger_stream_reads_table_folders(spark, table_folders):
    assert [(r.booking_id, r.transaction_id, r.amount) for r in jobs.stream_payment_ledger(spark, table_folders).collect()] == [(1, "t", 70)]


def test_payment_state_stream_reads_table_folders(spark, table_folders):
    assert [(r.code, r.payment_status) for r in jobs.stream_payment_state(spark, table_folders).collect()] == [("RENT-1", "paid")]
