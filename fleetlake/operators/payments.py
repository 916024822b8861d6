"""Payment state from gateway notifications, admin changes and ledger rules.

The value an event writes to a booking never depends on the booking's old
value, so folding a whole batch of events is one aggregation: per booking and
column, keep the value of the last event (by ``seq``, or log ``id``) that
writes the column.  ``max_by(struct(value), when(writes, seq))`` does that
with a partial aggregate, so a booking with many events never gathers them in
one task, and a written null stays distinguishable from "not written".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.status import BAD_STATUSES, OK_STATUSES, WAIT_STATUSES, is_terminal
from fleetlake.schemas import TS
from fleetlake.sources.notifications import INGEST_NOTIFICATIONS_SQL

# Booking columns that payment events write.
STATE_COLUMNS = [
    "payment_status", "status", "gateway_transaction_id", "gateway_status", "payment_type", "bank",
    "va_number", "transaction_time", "settlement_time", "paid_at",
]

Writes = dict[str, tuple[Column, Column]]


def fold_writes(events: DataFrame, key: str, order: str, writes: Writes) -> DataFrame:
    """Per ``key``: for each column, a struct ``{v}`` of the last writing event, or null.

    ``writes`` maps a column to (condition, value).  An event writes the column
    when its condition holds; the last such event by ``order`` wins.
    """
    aggs = [
        F.max_by(F.struct(value.alias("v")), F.when(F.coalesce(cond, F.lit(False)), F.col(order))).alias(f"_w_{c}")
        for c, (cond, value) in writes.items()
    ]
    return events.groupBy(key).agg(*aggs)


def apply_folded(rows: DataFrame, folded: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``rows`` that have a fold, with every folded column overwritten where written."""
    joined = rows.join(folded, key, "inner")
    return joined.select(
        *[c for c in rows.columns if c not in columns],
        *[F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(c)).alias(c)
          for c in columns if c in rows.columns],
    )


def match_bookings(events: DataFrame, bookings: DataFrame, code_col: str = "order_id") -> DataFrame:
    """Events whose code names a booking ignoring case, with the booking's id, code and car."""
    b = bookings.select(
        F.lower("code").alias("_code"), F.col("id").alias("booking_id"), F.col("code").alias("booking_code"),
        "car_id", F.col("total").alias("booking_total"),
    )
    return events.withColumn("_code", F.lower(code_col)).join(b, "_code").drop("_code")


def _state(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(F.col("code"), *columns)


# --- the webhook's rules -----------------------------------------------------------

def webhook_writes(time_col: str = "settlement_time") -> Writes:
    """Columns written by OK, WAIT and BAD notifications as the application applies them."""
    st = F.col("transaction_status")
    ok, wait, bad = st.isin(*OK_STATUSES), st.isin(*WAIT_STATUSES), st.isin(*BAD_STATUSES)
    applied = ok | wait | bad
    t = F.col(time_col)
    return {
        "payment_status": (applied, F.when(ok, "paid").when(wait, "pending").otherwise("failed")),
        "status": (ok | bad, F.when(ok, "confirmed").otherwise("cancelled")),
        "gateway_transaction_id": (applied, F.col("transaction_id")),
        "gateway_status": (applied, st),
        "payment_type": (ok | wait, F.col("payment_type")),
        "bank": (ok | wait, F.col("bank")),
        "va_number": (ok | wait, F.col("va_number")),
        "transaction_time": (ok, t),
        "settlement_time": (ok, F.when(st == "settlement", t).cast(TS)),
        "paid_at": (ok, t),
    }


def apply_notifications(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking with an applied event: the folded payment state by the webhook rules."""
    st = F.col("transaction_status")
    applied = match_bookings(events, bookings).where(st.isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES))
    folded = fold_writes(applied, "booking_id", "seq", webhook_writes()).withColumnRenamed("booking_id", "id")
    return _state(apply_folded(bookings, folded, "id", STATE_COLUMNS), STATE_COLUMNS)


def rejected_events(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Events the webhook rejects, with the reason: unknown booking or unhandled status."""
    matched = match_bookings(events, bookings).select("seq", F.lit(True).alias("_known"))
    st = F.col("transaction_status")
    return events.join(matched, "seq", "left").select(
        "seq", "order_id", "transaction_status",
        F.when(F.col("_known").isNull(), F.lit("unknown_booking"))
        .when(~F.coalesce(st.isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES), F.lit(False)),
              F.lit("unhandled_status")).alias("reason"),
    ).where(F.col("reason").isNotNull())


# --- the database trigger's rules ----------------------------------------------------

def replay_gateway_log(gateway_logs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking with an applied log row: the state folded in log-id order, times = log time."""
    st = F.col("transaction_status")
    applied = match_bookings(gateway_logs.withColumnRenamed("id", "log_id"), bookings, "code").where(
        st.isin(*OK_STATUSES, *WAIT_STATUSES, *BAD_STATUSES)
    )
    folded = fold_writes(applied, "booking_id", "log_id", webhook_writes("created_at")).withColumnRenamed(
        "booking_id", "id"
    )
    return _state(apply_folded(bookings, folded, "id", STATE_COLUMNS), STATE_COLUMNS)


# --- the stored update procedure's rules ------------------------------------------------

def procedure_writes() -> Writes:
    st = F.col("transaction_status")
    ok, wait = st.isin(*OK_STATUSES), st.isin(*WAIT_STATUSES)
    t = F.col("received_at")
    every = F.lit(True)
    return {
        "payment_status": (every, F.when(ok, "paid").when(wait, "pending").otherwise("failed")),
        "status": (every, F.when(ok, "confirmed").when(wait, "pending").otherwise("cancelled")),
        "gateway_transaction_id": (every, F.col("transaction_id")),
        "gateway_status": (every, st),
        "payment_type": (every, F.col("payment_type")),
        "bank": (every, F.col("bank")),
        "va_number": (every, F.col("va_number")),
        "transaction_time": (every, t),
        "settlement_time": (every, F.when(st == "settlement", t).cast(TS)),
        "paid_at": (every, F.when(ok, t).cast(TS)),
    }


def apply_gateway_updates(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking with a matched event: the state folded by the procedure's rules."""
    matched = match_bookings(events, bookings)
    folded = fold_writes(matched, "booking_id", "seq", procedure_writes()).withColumnRenamed("booking_id", "id")
    return _state(apply_folded(bookings, folded, "id", STATE_COLUMNS), STATE_COLUMNS)


# --- ledger -----------------------------------------------------------------------------

LEDGER_COLUMNS = ["booking_id", "transaction_id", "amount", "method", "status", "paid_at", "payment_type", "bank",
                  "va_number"]


def owed_entries(ok_events: DataFrame, payments: DataFrame, order: str, status: Column, time_col: str) -> DataFrame:
    """One entry per (booking_id, transaction_id) from its first event, unless the ledger has the pair.

    Pairs compare null-safely: grouping keeps null transaction ids together and
    the anti-join uses ``<=>``.
    """
    first = ok_events.groupBy("booking_id", "transaction_id").agg(
        F.min_by(F.struct(
            F.col("booking_total").alias("amount"), status.alias("status"), F.col(time_col).alias("paid_at"),
            "payment_type", "bank", "va_number", F.col(order).alias("seq"),
        ), F.col(order)).alias("e")
    )
    ledger = payments.select(F.col("booking_id").alias("_b"), F.col("transaction_id").alias("_t"))
    fresh = first.join(
        ledger,
        (first["booking_id"] == ledger["_b"]) & first["transaction_id"].eqNullSafe(ledger["_t"]),
        "left_anti",
    )
    return fresh.select(
        "booking_id", "transaction_id", F.col("e.amount").alias("amount"), F.lit("gateway").alias("method"),
        F.col("e.status").alias("status"), F.col("e.paid_at").cast(TS).alias("paid_at"),
        F.col("e.payment_type").alias("payment_type"), F.col("e.bank").alias("bank"),
        F.col("e.va_number").alias("va_number"), F.col("e.seq").alias("seq"),
    )


def payment_ledger(events: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Entries owed for OK notifications: booking total, method gateway, status success."""
    ok = match_bookings(events, bookings).where(F.col("transaction_status").isin(*OK_STATUSES))
    return owed_entries(ok, payments, "seq", F.lit("success"), "settlement_time").drop("seq")


def payment_ledger_with_seq(events: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """``payment_ledger`` plus the seq of each entry's event, for id assignment."""
    ok = match_bookings(events, bookings).where(F.col("transaction_status").isin(*OK_STATUSES))
    return owed_entries(ok, payments, "seq", F.lit("success"), "settlement_time")


def log_ledger(gateway_logs: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Entries the trigger adds for OK log rows: success for settlement, capture for capture.

    ``seq`` holds the id of the log row each entry comes from.
    """
    ok = match_bookings(gateway_logs.withColumnRenamed("id", "log_id"), bookings, "code").where(
        F.col("transaction_status").isin(*OK_STATUSES)
    )
    status = F.when(F.col("transaction_status") == "settlement", "success").otherwise("capture")
    return owed_entries(ok, payments, "log_id", status, "created_at")


def ledger_with_ids(entries: DataFrame, payments: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Entries with ids = the ledger's largest id + the entry's source ``seq``, ready to append.

    Each source event or log row yields at most one entry, so the ids are
    unique and the same input gives the same ids.
    """
    base = payments.agg(F.coalesce(F.max("id"), F.lit(0)))
    out = entries.withColumn("id", base.scalar() + F.col("seq")).drop("seq")
    if as_of is not None:
        stamp = F.lit(as_of).cast(TS)
        out = out.withColumn("created_at", stamp).withColumn("updated_at", stamp)
    return out


# --- car status ----------------------------------------------------------------------------

def car_status_from_events(matched: DataFrame, cars: DataFrame, order: str) -> DataFrame:
    """Per car present in ``cars``: rented or available from its last OK or BAD event."""
    st = F.col("transaction_status")
    deciding = matched.where(st.isin(*OK_STATUSES, *BAD_STATUSES))
    last = deciding.groupBy("car_id").agg(
        F.max_by(F.when(st.isin(*OK_STATUSES), "rented").otherwise("available"), F.col(order)).alias("status")
    )
    return last.join(cars.select(F.col("id").alias("car_id")), "car_id", "left_semi")


def car_status_from_payments(events: DataFrame, bookings: DataFrame, cars: DataFrame) -> DataFrame:
    return car_status_from_events(match_bookings(events, bookings), cars, "seq")


# --- status checks against the gateway -------------------------------------------------------

def latest_per(events: DataFrame, key: str) -> DataFrame:
    """The highest-seq event per ``key`` (the gateway's current answer for it)."""
    return events.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*events.columns), F.col("seq")).alias("e")
    ).select("e.*")


def sync_gateway_snapshot(answers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Applies each booking's current gateway answer by the webhook rules, paid bookings included."""
    return apply_notifications(answers, bookings)


def _open_payments(bookings: DataFrame) -> DataFrame:
    """Unpaid bookings that have a gateway transaction."""
    return bookings.where(
        F.coalesce(F.col("payment_status") != "paid", F.lit(True)) & F.col("gateway_transaction_id").isNotNull())


def match_open_payments(answers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Answers for the transactions of unpaid bookings, with the booking's id, car and total."""
    open_ = _open_payments(bookings).select(
        F.col("gateway_transaction_id").alias("transaction_id"), F.col("id").alias("booking_id"), "car_id", F.col("total").alias("booking_total"))
    return answers.join(open_, "transaction_id")


CHECK_COLUMNS = ["payment_status", "status", "gateway_status", "payment_type", "bank", "va_number",
                 "transaction_time", "settlement_time", "paid_at"]


def check_open_payments(answers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Open bookings with a gateway transaction, updated where the answer is OK or BAD.

    ``answers`` holds one event per transaction_id.
    """
    st = F.col("transaction_status")
    open_ = _open_payments(bookings)
    a = answers.where(st.isin(*OK_STATUSES, *BAD_STATUSES)).select(
        F.col("transaction_id").alias("gateway_transaction_id"),
        F.col("transaction_status").alias("_st"), F.col("payment_type").alias("_pt"),
        F.col("bank").alias("_bank"), F.col("va_number").alias("_va"), F.col("settlement_time").alias("_t"),
    )
    j = open_.join(a, "gateway_transaction_id")
    ok = F.col("_st").isin(*OK_STATUSES)
    return j.select(
        "code",
        F.when(ok, "paid").otherwise("failed").alias("payment_status"),
        F.when(ok, "confirmed").otherwise("cancelled").alias("status"),
        F.col("_st").alias("gateway_status"),
        F.when(ok, F.col("_pt")).otherwise(F.col("payment_type")).alias("payment_type"),
        F.when(ok, F.col("_bank")).otherwise(F.col("bank")).alias("bank"),
        F.when(ok, F.col("_va")).otherwise(F.col("va_number")).alias("va_number"),
        F.when(ok, F.col("_t")).otherwise(F.col("transaction_time")).alias("transaction_time"),
        F.when(ok, F.when(F.col("_st") == "settlement", F.col("_t"))).otherwise(F.col("settlement_time")).cast(TS)
        .alias("settlement_time"),
        F.when(ok, F.col("_t")).otherwise(F.col("paid_at")).alias("paid_at"),
    )


def payment_status_lookup(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payment status per distinct order_id sent, or 'not_found'."""
    codes = events.select(F.col("order_id").alias("code")).distinct()
    b = bookings.select(F.lower("code").alias("_code"), F.col("payment_status").alias("_ps"))
    return codes.withColumn("_code", F.lower("code")).join(b, "_code", "left").groupBy("code").agg(
        F.max("_ps").alias("_ps")
    ).select("code", F.coalesce("_ps", F.lit("not_found")).alias("payment_status"))


# --- administrators' changes ------------------------------------------------------------------

def known_changes(changes: DataFrame, bookings: DataFrame, action: str | None) -> DataFrame:
    c = changes if action is None else changes.where(F.col("action") == action)
    return c.join(bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi")


def forced_writes(as_of: dt.datetime) -> Writes:
    ps = F.col("payment_status")
    paid, failed, pending = ps == "paid", ps == "failed", ps == "pending"
    paid_at = F.coalesce(F.col("paid_date").cast(TS), F.lit(as_of).cast(TS))
    return {
        "payment_status": (paid | failed | pending, ps),
        "status": (paid | failed, F.when(paid, "confirmed").otherwise("cancelled")),
        "paid_at": (paid | failed | pending, F.when(paid, paid_at).cast(TS)),
    }


def force_payment_status(changes: DataFrame, bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per booking with an applied forced payment status: id, payment_status, status, paid_at."""
    c = known_changes(changes, bookings, "payment").where(F.col("payment_status").isin("paid", "failed", "pending"))
    folded = fold_writes(c, "booking_id", "seq", forced_writes(as_of)).withColumnRenamed("booking_id", "id")
    cols = ["payment_status", "status", "paid_at"]
    return apply_folded(bookings.select("id", *cols), folded, "id", cols)


def manual_entries(paid_changes: DataFrame, bookings: DataFrame, payments: DataFrame,
                   paid_at: Column) -> DataFrame:
    """One manual success entry per booking with a paid change and no success entry yet."""
    has_success = payments.where(F.col("status") == "success").select("booking_id")
    targets = paid_changes.groupBy("booking_id").agg(F.max_by(paid_at, F.col("seq")).alias("paid_at")).join(
        has_success, "booking_id", "left_anti"
    )
    return targets.join(bookings.select(F.col("id").alias("booking_id"), F.col("total").alias("amount")),
                        "booking_id").select(
        "booking_id", F.lit(None).cast("string").alias("transaction_id"), "amount",
        F.lit("manual_admin").alias("method"), F.lit("success").alias("status"), F.col("paid_at").cast(TS),
        *[F.lit(None).cast("string").alias(c) for c in ("payment_type", "bank", "va_number")],
    )


def forced_ledger(changes: DataFrame, bookings: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    c = known_changes(changes, bookings, "payment").where(F.col("payment_status") == "paid")
    return manual_entries(c, bookings, payments, F.coalesce(F.col("paid_date").cast(TS), F.lit(as_of).cast(TS)))


def car_status_from_changes(changes: DataFrame, bookings: DataFrame, cars: DataFrame) -> DataFrame:
    """Per car: rented for a last paid change, available for a last failed (or pending) one."""
    c = changes.join(bookings.select(F.col("id").alias("booking_id"), "car_id"), "booking_id")
    last = c.groupBy("car_id").agg(
        F.max_by(F.when(F.col("payment_status") == "paid", "rented").otherwise("available"), F.col("seq")).alias(
            "status")
    )
    return last.join(cars.select(F.col("id").alias("car_id")), "car_id", "left_semi")


def override_statuses(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking with an override: the last override's status and payment status; paid_at kept."""
    c = known_changes(changes, bookings, "override")
    last = c.groupBy("booking_id").agg(
        F.max_by(F.struct("status", "payment_status"), F.col("seq")).alias("o")
    ).withColumnRenamed("booking_id", "id")
    return bookings.select("id", "paid_at").join(last, "id").select(
        "id", F.col("o.status").alias("status"), F.col("o.payment_status").alias("payment_status"), "paid_at"
    )


def override_ledger(changes: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    c = known_changes(changes, bookings, "override").where(F.col("payment_status") == "paid")
    paid_at = bookings.select(F.col("id").alias("booking_id"), F.col("paid_at").alias("_stored_paid_at"))
    return manual_entries(c.join(paid_at, "booking_id"), bookings, payments, F.col("_stored_paid_at"))


def override_car_status(changes: DataFrame, bookings: DataFrame, cars: DataFrame) -> DataFrame:
    """The last override's payment status decides the car: paid rents it, failed or pending frees it."""
    c = known_changes(changes, bookings, "override").where(F.col("payment_status").isin("paid", "failed", "pending"))
    return car_status_from_changes(c, bookings, cars)


def backfill_payments(entries: DataFrame, bookings: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New ledger rows for (booking_id, transaction_id, status) entries the ledger lacks."""
    ledger = payments.select(F.col("booking_id").alias("_b"), F.col("transaction_id").alias("_t"))
    fresh = entries.join(
        ledger, (entries["booking_id"] == ledger["_b"]) & entries["transaction_id"].eqNullSafe(ledger["_t"]),
        "left_anti",
    ).dropDuplicates(["booking_id", "transaction_id"])
    return fresh.join(bookings.select(F.col("id").alias("booking_id"), F.col("total").alias("amount")),
                      "booking_id").select(
        "booking_id", "transaction_id", "amount", F.lit("gateway").alias("method"), "status",
        F.lit(as_of).cast(TS).alias("created_at"),
    )


def restamp_existing(entries: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The ledger with updated_at = as_of on rows matching an entry's (booking_id, transaction_id)."""
    keys = entries.select(F.col("booking_id").alias("_b"), F.col("transaction_id").alias("_t"), F.lit(True).alias("_m"))
    keys = keys.dropDuplicates(["_b", "_t"])
    j = payments.join(keys, (payments["booking_id"] == keys["_b"]) & payments["transaction_id"].eqNullSafe(keys["_t"]),
                      "left")
    return j.withColumn("updated_at", F.when(F.col("_m"), F.lit(as_of).cast(TS)).otherwise(F.col("updated_at"))).select(
        *payments.columns
    )


def status_transitions_free(bookings: DataFrame, new_state: DataFrame) -> DataFrame:
    """Bookings (id, car_id) whose status moves from non-terminal to terminal between two states."""
    old = bookings.select("id", "car_id", F.col("status").alias("_old"))
    return old.join(new_state.select("id", F.col("status").alias("_new")), "id").where(
        ~is_terminal(F.col("_old")) & is_terminal(F.col("_new"))
    ).select("id", "car_id")


# --- SQL statements of the results above, used as independent checks --------------------------
# Each column is read from the last writing event with a correlated ORDER BY .. LIMIT 1,
# the way the rules apply one event after another.

def _fold_sql(events_sql: str, match: str, order: str, writes: dict[str, tuple[str, str]],
              key_cols: str, table: str = "bookings", out_key: str = "b.code") -> str:
    cols = []
    for c, (cond, value) in writes.items():
        sub = f"(SELECT [{value}] FROM m WHERE m.booking_id = b.id AND ({cond}) ORDER BY m.{order} DESC LIMIT 1)"
        cols.append(f"CASE WHEN {sub} IS NULL THEN b.{c} ELSE {sub}[1] END AS {c}")
    return (
        f"WITH ev AS ({events_sql}),\n"
        f"m AS (SELECT e.*, b.id AS booking_id FROM ev e JOIN {table} b ON {match})\n"
        f"SELECT {out_key}, " + ",\n       ".join(cols) + f"\nFROM {table} b WHERE b.id IN (SELECT booking_id FROM m)"
    )


_OK = "m.transaction_status IN ('settlement', 'capture')"
_WAIT = "m.transaction_status = 'pending'"
_BAD = "m.transaction_status IN ('deny', 'cancel', 'expire', 'failure')"
_APPLIED = f"({_OK} OR {_WAIT} OR {_BAD})"


def _webhook_sql_writes(t: str) -> dict[str, tuple[str, str]]:
    return {
        "payment_status": (_APPLIED, f"CASE WHEN {_OK} THEN 'paid' WHEN {_WAIT} THEN 'pending' ELSE 'failed' END"),
        "status": (f"{_OK} OR {_BAD}", f"CASE WHEN {_OK} THEN 'confirmed' ELSE 'cancelled' END"),
        "gateway_transaction_id": (_APPLIED, "m.transaction_id"),
        "gateway_status": (_APPLIED, "m.transaction_status"),
        "payment_type": (f"{_OK} OR {_WAIT}", "m.payment_type"),
        "bank": (f"{_OK} OR {_WAIT}", "m.bank"),
        "va_number": (f"{_OK} OR {_WAIT}", "m.va_number"),
        "transaction_time": (_OK, f"m.{t}"),
        "settlement_time": (_OK, f"CASE WHEN m.transaction_status = 'settlement' THEN m.{t} END"),
        "paid_at": (_OK, f"m.{t}"),
    }


_EVENTS_SQL = INGEST_NOTIFICATIONS_SQL
_MATCH_EVENT = "lower(b.code) = lower(e.order_id)"

APPLY_NOTIFICATIONS_SQL = _fold_sql(
    f"SELECT * FROM ({_EVENTS_SQL}) WHERE transaction_status IN "
    "('settlement', 'capture', 'pending', 'deny', 'cancel', 'expire', 'failure')",
    _MATCH_EVENT, "seq", _webhook_sql_writes("settlement_time"), "",
)

REPLAY_GATEWAY_LOG_SQL = _fold_sql(
    "SELECT * FROM gateway_logs WHERE transaction_status IN "
    "('settlement', 'capture', 'pending', 'deny', 'cancel', 'expire', 'failure')",
    "lower(b.code) = lower(e.code)", "id", _webhook_sql_writes("created_at"), "",
)

APPLY_GATEWAY_UPDATES_SQL = _fold_sql(_EVENTS_SQL, _MATCH_EVENT, "seq", {
    "payment_status": ("true", f"CASE WHEN {_OK} THEN 'paid' WHEN {_WAIT} THEN 'pending' ELSE 'failed' END"),
    "status": ("true", f"CASE WHEN {_OK} THEN 'confirmed' WHEN {_WAIT} THEN 'pending' ELSE 'cancelled' END"),
    "gateway_transaction_id": ("true", "m.transaction_id"),
    "gateway_status": ("true", "m.transaction_status"),
    "payment_type": ("true", "m.payment_type"),
    "bank": ("true", "m.bank"),
    "va_number": ("true", "m.va_number"),
    "transaction_time": ("true", "m.received_at"),
    "settlement_time": ("true", "CASE WHEN m.transaction_status = 'settlement' THEN m.received_at END"),
    "paid_at": ("true", f"CASE WHEN {_OK} THEN m.received_at END"),
}, "")

PAYMENT_LEDGER_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
m AS (SELECT e.*, b.id AS booking_id, b.total FROM ev e JOIN bookings b ON {_MATCH_EVENT}
      WHERE e.transaction_status IN ('settlement', 'capture')),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY booking_id, transaction_id ORDER BY seq) AS rn FROM m)
SELECT booking_id, transaction_id, total AS amount, 'gateway' AS method, 'success' AS status,
       settlement_time AS paid_at, payment_type, bank, va_number
FROM f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = f.booking_id
                             AND p.transaction_id IS NOT DISTINCT FROM f.transaction_id)
"""

CAR_STATUS_FROM_PAYMENTS_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
m AS (SELECT e.*, b.car_id FROM ev e JOIN bookings b ON {_MATCH_EVENT}
      WHERE e.transaction_status IN ('settlement', 'capture', 'deny', 'cancel', 'expire', 'failure'))
SELECT c.id AS car_id,
       (SELECT CASE WHEN m.transaction_status IN ('settlement', 'capture') THEN 'rented' ELSE 'available' END
        FROM m WHERE m.car_id = c.id ORDER BY m.seq DESC LIMIT 1) AS status
FROM cars c WHERE c.id IN (SELECT car_id FROM m)
"""

PAYMENT_STATUS_LOOKUP_SQL = f"""
WITH ev AS ({_EVENTS_SQL})
SELECT r.code, COALESCE(MAX(b.payment_status), 'not_found') AS payment_status
FROM (SELECT DISTINCT order_id AS code FROM ev) r LEFT JOIN bookings b ON lower(b.code) = lower(r.code)
GROUP BY r.code
"""

FORCE_PAYMENT_STATUS_SQL = _fold_sql(
    "SELECT * FROM booking_changes WHERE action = 'payment' AND payment_status IN ('paid', 'failed', 'pending')",
    "b.id = e.booking_id", "seq", {
        "payment_status": ("true", "m.payment_status"),
        "status": ("m.payment_status IN ('paid', 'failed')",
                   "CASE WHEN m.payment_status = 'paid' THEN 'confirmed' ELSE 'cancelled' END"),
        "paid_at": ("true", "CASE WHEN m.payment_status = 'paid' THEN COALESCE(CAST(m.paid_date AS TIMESTAMP), "
                            "TIMESTAMP '{as_of}') END"),
    }, "", out_key="b.id",
).replace("SELECT e.*, b.id AS booking_id FROM ev e", "SELECT e.* FROM ev e")

OVERRIDE_STATUSES_SQL = """
SELECT b.id,
       (SELECT c.status FROM booking_changes c WHERE c.booking_id = b.id AND c.action = 'override'
        ORDER BY c.seq DESC LIMIT 1) AS status,
       (SELECT c.payment_status FROM booking_changes c WHERE c.booking_id = b.id AND c.action = 'override'
        ORDER BY c.seq DESC LIMIT 1) AS payment_status,
       b.paid_at
FROM bookings b WHERE b.id IN (SELECT booking_id FROM booking_changes WHERE action = 'override')
"""
