"""The whole payment-notification run: parse, fold, ledger, cars, log, trigger replay.

Mirrors what one webhook delivery does, for a whole batch at once:

1. parse the feed (rejects kept apart);
2. fold applied events into bookings by the webhook rules;
3. add owed ledger entries and set car status from the last deciding event;
4. log the applied events;
5. replay the new log rows by the trigger rules over the result of 2-3,
   which overwrites the payment times with the log time and adds the
   trigger's ledger entries (capture entries stay capture).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.status import BAD_STATUSES, OK_STATUSES, WAIT_STATUSES
from fleetlake.operators import payments as pay
from fleetlake.operators.changes import steps_to_terminal
from fleetlake.schemas import TS
from fleetlake.sources import notifications as feed_io
from fleetlake.sources.storage import cut_lineage


def merge_rows(table: DataFrame, updates: DataFrame, key: str, columns: list[str],
               as_of: dt.datetime | None = None, updates_key: str | None = None) -> DataFrame:
    """``table`` with ``columns`` replaced by the update row of the same key, where one exists.

    Updated rows get updated_at = as_of when given.
    """
    ukey = updates_key or key
    u = updates.select(F.col(ukey).alias("_k"), *[F.col(c).alias(f"_u_{c}") for c in columns]).withColumn(
        "_hit", F.lit(True)
    )
    j = table.join(u, table[key] == u["_k"], "left")
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and as_of is not None:
            out.append(F.when(F.col("_hit"), F.lit(as_of).cast(TS)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


@dataclass
class WebhookRun:
    bookings: DataFrame
    payments: DataFrame
    cars: DataFrame
    gateway_logs: DataFrame
    rejected_feed: DataFrame
    rejected_events: DataFrame
    touched: DataFrame


def webhook_run(feed: DataFrame, bookings: DataFrame, payments: DataFrame, cars: DataFrame,
                gateway_logs: DataFrame, as_of: dt.datetime) -> WebhookRun:
    # Parsed once and materialized: five branches below read the events, and
    # re-parsing the JSON feed in each would multiply the most expensive step.
    events = cut_lineage(feed_io.parse_notifications(feed))
    st = F.col("transaction_status")
    handled = st.isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES)

    state = pay.apply_notifications(events, bookings)
    b1 = merge_rows(bookings, state, "code", pay.STATE_COLUMNS, as_of)
    entries = pay.ledger_with_ids(pay.payment_ledger_with_seq(events, bookings, payments), payments, as_of)
    p1 = payments.unionByName(entries, allowMissingColumns=True)
    car_state = pay.car_status_from_payments(events, bookings, cars)
    c1 = merge_rows(cars, car_state, "id", ["status"], as_of, updates_key="car_id")

    applied = pay.match_bookings(events, bookings).where(handled).select(*events.columns)
    new_logs = cut_lineage(feed_io.append_gateway_log(gateway_logs, applied))
    logs = gateway_logs.unionByName(new_logs)

    replayed = pay.replay_gateway_log(new_logs, b1)
    b2 = merge_rows(b1, replayed, "code", pay.STATE_COLUMNS, as_of)
    trigger_entries = pay.ledger_with_ids(pay.log_ledger(new_logs, b1, p1), p1, as_of)
    p2 = p1.unionByName(trigger_entries, allowMissingColumns=True)
    log_cars = pay.car_status_from_events(
        pay.match_bookings(new_logs.withColumnRenamed("id", "log_id"), b1, "code"), c1, "log_id"
    )
    c2 = merge_rows(c1, log_cars, "id", ["status"], as_of, updates_key="car_id")

    touched = b2.join(state.select("code").unionByName(replayed.select("code")).distinct(), "code", "left_semi")
    return WebhookRun(
        bookings=b2, payments=p2, cars=c2, gateway_logs=logs,
        rejected_feed=feed_io.rejected_notifications(feed),
        rejected_events=pay.rejected_events(events, bookings),
        touched=touched.select("code", *pay.STATE_COLUMNS),
    )


@dataclass
class GatewayRun:
    """``changed``: the bookings an answer or event applied to. The other tables are complete new versions."""

    changed: DataFrame
    bookings: DataFrame
    payments: DataFrame
    cars: DataFrame


def _gateway_run(changed: DataFrame, entries: DataFrame, car_status: DataFrame, bookings: DataFrame, payments: DataFrame,
                 cars: DataFrame, as_of: dt.datetime) -> GatewayRun:
    changed = cut_lineage(changed)
    return GatewayRun(
        changed=changed,
        bookings=merge_rows(bookings, changed, "code", [c for c in changed.columns if c != "code"], as_of),
        payments=payments.unionByName(pay.ledger_with_ids(entries, payments, as_of), allowMissingColumns=True),
        cars=merge_rows(cars, car_status, "id", ["status"], as_of, updates_key="car_id"),
    )


def gateway_updates_run(events: DataFrame, bookings: DataFrame, payments: DataFrame, cars: DataFrame, as_of: dt.datetime) -> GatewayRun:
    """Events by the update procedure's rules, with ledger entries; a booking that ends on the way frees its car."""
    statuses = pay.match_bookings(events, bookings).select("booking_id", "seq", pay.procedure_writes()["status"][1].alias("status"))
    freed = steps_to_terminal(statuses, bookings).where("car_freed").join(
        bookings.select(F.col("id").alias("booking_id"), "car_id"), "booking_id").select("car_id", F.lit("available").alias("status")).distinct()
    return _gateway_run(pay.apply_gateway_updates(events, bookings), pay.payment_ledger_with_seq(events, bookings, payments), freed,
                        bookings, payments, cars, as_of)


def status_sync_run(answers: DataFrame, bookings: DataFrame, payments: DataFrame, cars: DataFrame, as_of: dt.datetime) -> GatewayRun:
    """The gateway's current answer per order applied to every booking, with ledger entries and car status."""
    return _gateway_run(pay.sync_gateway_snapshot(answers, bookings), pay.payment_ledger_with_seq(answers, bookings, payments),
                        pay.car_status_from_payments(answers, bookings, cars), bookings, payments, cars, as_of)


def open_payments_run(answers: DataFrame, bookings: DataFrame, payments: DataFrame, cars: DataFrame, as_of: dt.datetime) -> GatewayRun:
    """The gateway's answer per transaction applied to unpaid bookings, with ledger entries and car status."""
    matched = pay.match_open_payments(answers, bookings)
    entries = pay.owed_entries(matched.where(F.col("transaction_status").isin(*OK_STATUSES)), payments, "seq", F.lit("success"), "settlement_time")
    # A transaction may belong to several bookings, so new ids follow the booking, not the event.
    entries = entries.withColumn("seq", F.col("booking_id"))
    return _gateway_run(pay.check_open_payments(answers, bookings), entries, pay.car_status_from_events(matched, cars, "seq"),
                        bookings, payments, cars, as_of)
