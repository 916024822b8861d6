"""Runs that write their results: each reads one snapshot folder and publishes the next.

Every run writes all of its tables into a new snapshot folder under
``out_root`` and publishes it only after the last write (``storage.write_snapshot``).
Tables a run does not change are written through unchanged, so each snapshot
is complete on its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.status import BAD_STATUSES, OK_STATUSES, WAIT_STATUSES
from fleetlake.operators import billing, changes, nightly, payments
from fleetlake.operators.account_changes import apply_account_changes
from fleetlake.operators.booking_changes import apply_booking_changes
from fleetlake.operators.fleet_changes import apply_fleet_changes
from fleetlake.operators.late_payments import settle_late_payments
from fleetlake.plans.webhook import GatewayRun, gateway_updates_run, merge_rows, open_payments_run, status_sync_run, webhook_run
from fleetlake.schemas import SHOP_TABLES, TABLES
from fleetlake.sources import notifications, storage
from fleetlake.sources.storage import path_exists
from fleetlake.sources.tables import Tables, table_path
from fleetlake.streaming import feed, ledger


def _complete(t: Tables, changed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Changed tables plus every other table present in the source folder, unchanged."""
    present = [n for n in TABLES if n in changed or path_exists(t.spark, table_path(t.root, n))]
    return {name: changed.get(name, t[name]) for name in present} | {
        k: v for k, v in changed.items() if k not in TABLES
    }


def run_nightly_close(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """The nightly close: new bookings, cars and gateway-log tables, plus the change list."""
    t = Tables(spark, root)
    close = nightly.nightly_close(t.bookings, t.cars, t.gateway_logs, as_of)
    return storage.write_snapshot(_complete(t, {
        "bookings": close.bookings, "cars": close.cars, "gateway_logs": close.gateway_logs,
        "nightly_changes": close.changes,
    }), out_root)


def run_webhook(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """The notification feed folded into bookings, ledger, cars and the log, with both reject lists."""
    t = Tables(spark, root)
    run = webhook_run(t.notifications, t.bookings, t.payments, t.cars, t.gateway_logs, as_of)
    return storage.write_snapshot(_complete(t, {
        "bookings": run.bookings, "payments": run.payments, "cars": run.cars, "gateway_logs": run.gateway_logs,
        "rejected_notifications": run.rejected_feed, "rejected_events": run.rejected_events,
    }), out_root)


def _save_gateway_run(t: Tables, out_root: str, run: GatewayRun, **more: DataFrame) -> str:
    tables = {"bookings": run.bookings, "payments": run.payments, "cars": run.cars}
    return storage.write_snapshot(_complete(t, tables | more), out_root)


def run_gateway_updates(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """The feed by the stored update procedure's rules; every event is logged."""
    t = Tables(spark, root)
    events = storage.cut_lineage(notifications.parse_notifications(t.notifications))
    run = gateway_updates_run(events, t.bookings, t.payments, t.cars, as_of)
    logs = t.gateway_logs.unionByName(notifications.append_gateway_log(t.gateway_logs, events))
    return _save_gateway_run(t, out_root, run, gateway_logs=logs)


def run_status_sync(spark: SparkSession, root: str, out_root: str, answers: DataFrame, as_of: dt.datetime) -> str:
    """The gateway's answers, one event per order_id, applied to all bookings."""
    t = Tables(spark, root)
    return _save_gateway_run(t, out_root, status_sync_run(answers, t.bookings, t.payments, t.cars, as_of))


def run_open_payments_check(spark: SparkSession, root: str, out_root: str, answers: DataFrame, as_of: dt.datetime) -> str:
    """The gateway's answers, one event per transaction_id, applied to unpaid bookings."""
    t = Tables(spark, root)
    return _save_gateway_run(t, out_root, open_payments_run(answers, t.bookings, t.payments, t.cars, as_of))


def run_create_bookings(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """Accepted requests appended to bookings, their cars held, rejects and checkout payloads written."""
    t = Tables(spark, root)
    made = changes.create_bookings(t.booking_requests, t.cars, t.bookings)
    new_bookings = changes.append_rows("bookings", t.bookings, made.accepted.drop("seq"), as_of)
    held = changes.hold_cars(made.accepted, t.cars, as_of)
    cars = merge_rows(t.cars, held.select("car_id", "status", "updated_at"), "id", ["status", "updated_at"],
                      updates_key="car_id")
    fresh = new_bookings.join(made.accepted.select("id"), "id", "left_semi")
    return storage.write_snapshot(_complete(t, {
        "bookings": new_bookings, "cars": cars, "rejected_requests": made.rejected,
        "checkout_payloads": billing.checkout_payloads(fresh, t.users, t.cars),
    }), out_root)


def run_register_users(spark: SparkSession, root: str, out_root: str, as_of: dt.date) -> str:
    """Accepted sign-ups appended to users with new ids; rejected ones listed with a reason."""
    t = Tables(spark, root)
    reg = changes.register_users(t.signups, t.users, as_of)
    users = changes.append_rows("users", t.users, reg.accepted.drop("role", "status"),
                                dt.datetime.combine(as_of, dt.time()))
    return storage.write_snapshot(_complete(t, {"users": users, "rejected_signups": reg.rejected}), out_root)


def run_deletes(spark: SparkSession, root: str, out_root: str, user_ids: DataFrame | None = None,
                car_ids: DataFrame | None = None) -> str:
    """Users and then cars deleted with their cascades; gateway logs stay untouched."""
    t = Tables(spark, root)
    tables = {n: t[n] for n in SHOP_TABLES}
    removed = []
    if user_ids is not None:
        d = changes.delete_users(tables, user_ids)
        tables.update(d.kept)
        removed.append(d.removed)
    if car_ids is not None:
        d = changes.delete_cars(tables, car_ids)
        tables.update(d.kept)
        removed.append(d.removed)
    out = dict(tables)
    if removed:
        summary = removed[0]
        for r in removed[1:]:
            summary = summary.unionByName(r)
        out["removed_rows"] = summary.groupBy("table_name").agg(F.sum("rows_removed").alias("rows_removed"))
    return storage.write_snapshot(out, out_root)


def run_invoices(spark: SparkSession, root: str, out_root: str, as_of: dt.date) -> str:
    """The invoice set of every paid booking with its amount block."""
    t = Tables(spark, root)
    invoices = billing.invoices_with_amounts(billing.invoice_run(t.bookings, t.users, t.cars, as_of), t.bookings)
    return storage.write_snapshot({"invoices": invoices}, out_root)


def run_booking_changes(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """Administrators' booking changes of every kind, in the order made: new bookings, cars and payments."""
    t = Tables(spark, root)
    done = apply_booking_changes(t.booking_changes, t.bookings, t.cars, t.payments, as_of)
    return storage.write_snapshot(_complete(t, {
        "bookings": done.bookings, "cars": done.cars, "payments": done.payments, "booking_results": done.changed,
    }), out_root)


def run_account_changes(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """Edits of accounts and sign-ins in the order made: the new users table, and refused changes with a reason."""
    t = Tables(spark, root)
    done = apply_account_changes(t.account_changes, t.users, as_of)
    return storage.write_snapshot(_complete(t, {"users": done.users, "refused_account_changes": done.refused}), out_root)


def run_fleet_changes(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """New, edited and removed cars in the order made, with all that goes with a removed car; refused changes with a reason."""
    t = Tables(spark, root)
    done = apply_fleet_changes(t.car_changes, {n: t[n] for n in ("cars", "bookings", "payments", "reviews")}, as_of)
    return storage.write_snapshot(_complete(t, done.tables | {"refused_car_changes": done.refused}), out_root)


def run_checkout(spark: SparkSession, root: str, out_root: str, ask: Callable[[DataFrame], DataFrame], as_of: dt.datetime) -> str:
    """Asks the gateway for a token for every unpaid booking without one, and saves the tokens on the bookings.

    ``ask`` takes the requests (``billing.checkout_requests``) and returns order_id,
    token and reason, the token null where the gateway refuses. Refused bookings stay
    without a token, so the next run asks for them again.
    """
    t = Tables(spark, root)
    requests = storage.stored(billing.checkout_requests(t.bookings, t.users, t.cars), "checkout-requests")
    answers = storage.stored(ask(requests), "checkout-answers")
    tokens = requests.select("id", "order_id").join(answers.where("token is not null"), "order_id").withColumnRenamed("token", "gateway_token")
    return storage.write_snapshot(_complete(t, {
        "bookings": merge_rows(t.bookings, tokens, "id", ["gateway_token"], as_of),
        "checkout_documents": billing.checkout_documents(requests),
        "refused_checkouts": answers.where("token is null").select("order_id", "reason"),
    }), out_root)


def run_late_payments(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime) -> str:
    """Late payments settled: bookings whose car is still free are confirmed, the rest are listed as refunds."""
    t = Tables(spark, root)
    done = settle_late_payments(t.bookings, t.gateway_logs, t.cars, t.payments, as_of)
    return storage.write_snapshot(_complete(t, {
        "bookings": done.bookings, "cars": done.cars, "payments": done.payments, "refunds": done.decisions.where("decision = 'refund'"),
    }), out_root)


def run_ingest(spark: SparkSession, root: str, out_root: str) -> str:
    """The feed parsed: applied events appended to the gateway log, rejects written.

    Rerunning over a snapshot that already holds the appended rows appends
    nothing: log rows are matched on their identity (code, transaction,
    status, time and payload) before ids are assigned.
    """
    t = Tables(spark, root)
    events = notifications.parse_notifications(t.notifications)
    applied = payments.match_bookings(events, t.bookings).where(
        F.col("transaction_status").isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES)
    ).select(*events.columns)
    logs = t.gateway_logs.unionByName(notifications.append_gateway_log(t.gateway_logs, applied))
    return storage.write_snapshot(_complete(t, {
        "gateway_logs": logs, "events": notifications.ingest_notifications(t.notifications),
        "rejected_notifications": notifications.rejected_notifications(t.notifications),
    }), out_root)


def run_payment_ledger(spark: SparkSession, root: str, out_root: str, feed_folder: str, state: str, as_of: dt.datetime) -> str:
    """Reads what is new in the feed since the last run and adds the ledger entries owed for it to payments.

    ``state`` is the folder in which the stream keeps its place and its entries. A rerun adds nothing.
    """
    t = Tables(spark, root)
    ledger.stream_payment_ledger(feed.read_feed(spark, feed_folder), t.bookings, t.payments, f"{state}/out", f"{state}/checkpoint")
    return storage.write_snapshot(_complete(t, {"payments": ledger.with_appended(t.payments, f"{state}/out", as_of)}), out_root)


def run_backfill_payments(spark: SparkSession, root: str, out_root: str, entries: DataFrame,
                          as_of: dt.datetime) -> str:
    """Ledger entries (booking_id, transaction_id, status) the ledger lacks are added; existing ones re-stamped.

    New ids are the ledger's largest id plus the entry's rank by (booking_id,
    transaction_id), numbered without a single-task window.
    """
    from fleetlake.operators.ranking import number_rows

    t = Tables(spark, root)
    fresh = payments.backfill_payments(entries, t.bookings, t.payments, as_of)
    base = t.payments.agg(F.coalesce(F.max("id"), F.lit(0)))
    numbered = number_rows(fresh, [], [F.col("booking_id").asc(), F.col("transaction_id").asc_nulls_first()], "_n")
    added = numbered.withColumn("id", base.scalar() + F.col("_n")).drop("_n").withColumn(
        "updated_at", F.col("created_at"))
    ledger = payments.restamp_existing(entries, t.payments, as_of).unionByName(added, allowMissingColumns=True)
    return storage.write_snapshot(_complete(t, {"payments": ledger}), out_root)
