"""One function per job, each taking ``(spark, root)``.

``root`` is a folder holding one Parquet dataset per shop table
(``users.parquet``, ``bookings.parquet``, ...).  Each function reads what its job
needs, passes the report parameters shown in its signature and returns the
job's result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import (
    account_changes, accounting, availability, billing, booking_changes, changes, demand, fleet_changes, joins, late_payments, links, nightly, overlaps,
    payments, quality, reports, search,
)
from fleetlake.plans import sql, webhook
from fleetlake.sources import export, load, notifications, storage
from fleetlake.streaming import expiry, feed, gateway_log, ledger, payment_state
from fleetlake.sources.tables import Tables

# Clock reading shared by the reporting jobs unless a caller passes its own.
DASHBOARD_AS_OF = dt.datetime(2024, 7, 15, 12, 0, 0)
NIGHTLY_AS_OF = dt.datetime(2025, 1, 1, 0, 5, 0)


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per booking date: orders, customers, paid revenue, rented cars, pending and failed."""
    return reports.daily_stats(Tables(spark, root).bookings)


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per booking date: exact orders and a HyperLogLog++ estimate of distinct customers."""
    return reports.approx_daily_customers(Tables(spark, root).bookings)


def monthly_revenue(spark: SparkSession, root: str, year: int = 2024, month: int = 7) -> DataFrame:
    """Per day of one month: orders, paid revenue, paid, pending and failed counts."""
    return reports.monthly_revenue(Tables(spark, root).bookings, year, month)


def admin_kpis(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """One row of dashboard figures: active customers, fleet size, confirmed bookings, today's revenue."""
    t = Tables(spark, root)
    return reports.admin_kpis(t.users, t.cars, t.bookings, as_of)


def customer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: confirmed bookings, paid bookings and total spent (null without bookings)."""
    t = Tables(spark, root)
    return reports.customer_stats(t.users, t.bookings)


def customer_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: bookings paid, pending and failed; zeros when none."""
    t = Tables(spark, root)
    return reports.customer_payment_counts(t.users, t.bookings)


def customer_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user over paid bookings: count, total amount and distinct cars."""
    t = Tables(spark, root)
    return reports.customer_payment_summary(t.users, t.bookings)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Every user's profile with paid order count and total spent, zeros when none."""
    t = Tables(spark, root)
    return reports.customer_lifetime_value(t.users, t.bookings)


def user_total_spent(spark: SparkSession, root: str) -> DataFrame:
    """Paid total for each user id that appears in the booking requests; 0 for unknown ids."""
    t = Tables(spark, root)
    return reports.user_total_spent(t.booking_requests, t.bookings)


def available_car_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of cars whose status is available."""
    return reports.available_car_count(Tables(spark, root).cars)


def available_car_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct car types among available cars."""
    return reports.available_car_types(Tables(spark, root).cars)


def user_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all users, administrators, customers and active users."""
    return reports.user_census(Tables(spark, root).users)


def fleet_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all cars and of available, rented and maintenance cars."""
    return reports.fleet_census(Tables(spark, root).cars)


def booking_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all bookings, of paid, pending and failed payments, and of gateway bookings."""
    return reports.booking_census(Tables(spark, root).bookings)


def payment_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all ledger entries, of success and pending entries, and of gateway entries."""
    return reports.payment_census(Tables(spark, root).payments)


def recent_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Among the ten newest bookings only: pending, processing and paid counts."""
    return reports.recent_status_counts(Tables(spark, root).bookings)


def featured_cars(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The k newest available cars, numbered from 1."""
    return reports.featured_cars(Tables(spark, root).cars, k)


def recent_bookings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k newest bookings with customer name, brand and model."""
    t = Tables(spark, root)
    return reports.recent_bookings(t.bookings, t.users, t.cars, k)


def recent_customer_bookings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each user's k newest bookings with car brand, model and image."""
    t = Tables(spark, root)
    return reports.recent_customer_bookings(t.bookings, t.cars, k)


def admin_roster(spark: SparkSession, root: str) -> DataFrame:
    """All administrators, newest first, numbered across the whole list."""
    return reports.admin_roster(Tables(spark, root).users)


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's paid bookings with car, numbered newest payment first."""
    t = Tables(spark, root)
    return reports.payment_history(t.bookings, t.cars)


def booking_details(spark: SparkSession, root: str) -> DataFrame:
    """Every booking with its customer and car; booking and car status kept apart."""
    t = Tables(spark, root)
    return joins.booking_details(t.bookings, t.users, t.cars)


def booking_with_payment(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's details plus its first successful ledger entry, one row per booking."""
    t = Tables(spark, root)
    return joins.booking_with_payment(t.bookings, t.users, t.cars, t.payments)


def successful_payments(spark: SparkSession, root: str) -> DataFrame:
    """Paid bookings with customer, car and every success entry (or one row of nulls)."""
    t = Tables(spark, root)
    return joins.successful_payments(t.bookings, t.users, t.cars, t.payments)


def gateway_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Gateway-method bookings with customer, car and every log row for their code."""
    t = Tables(spark, root)
    return joins.gateway_transactions(t.bookings, t.users, t.cars, t.gateway_logs)


def gateway_report(
    spark: SparkSession, root: str,
    start: dt.date = dt.date(2024, 6, 1), end: dt.date = dt.date(2024, 6, 30),
) -> DataFrame:
    """The gateway transaction rows of bookings booked between two dates, ends included."""
    t = Tables(spark, root)
    return joins.gateway_report(t.bookings, t.users, t.cars, t.gateway_logs, start, end)


def gateway_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored payment state beside every logged gateway status, with mismatch flags."""
    t = Tables(spark, root)
    return joins.gateway_reconciliation(t.bookings, t.gateway_logs)


def chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages with sender and receiver name and photo."""
    t = Tables(spark, root)
    return joins.chat_messages(t.messages, t.users)


def payment_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts for paid bookings with car and customer details."""
    t = Tables(spark, root)
    return joins.payment_receipts(t.bookings, t.users, t.cars)


def lookup_bookings_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Every code the gateway has sent, resolved to its booking with a found flag."""
    t = Tables(spark, root)
    return joins.lookup_bookings_by_code(t.gateway_logs, t.bookings)


def account_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per user: may sign in (status active) and is an administrator (role alone)."""
    return joins.account_eligibility(Tables(spark, root).users)


def payment_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token, payment status, total and gateway transaction id per booking code."""
    return joins.payment_tokens(Tables(spark, root).bookings)


# --- searches and lists -------------------------------------------------------

def catalog_search(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    """Customer catalogue ranked cheapest first."""
    return search.catalog_search(Tables(spark, root).cars, **(filters or {}))


def catalog_page(spark: SparkSession, root: str, page: int = 1, filters: dict | None = None) -> DataFrame:
    """One catalogue page with match count, page count and the car types on offer."""
    return search.catalog_page(Tables(spark, root).cars, page, **(filters or {}))


def catalog_sorted(spark: SparkSession, root: str, sort: str = "popular") -> DataFrame:
    """Available cars in one of four orders; popular counts paid bookings per car."""
    t = Tables(spark, root)
    return search.catalog_sorted(t.cars, t.bookings, sort)


def fleet_search(spark: SparkSession, root: str, status: str | None = None, text: str | None = None) -> DataFrame:
    """All cars filtered by status and text, newest first."""
    return search.fleet_search(Tables(spark, root).cars, status, text)


def user_search(spark: SparkSession, root: str, role: str | None = None, status: str | None = "active",
                text: str | None = None) -> DataFrame:
    """Users filtered by role, status (active unless 'all') and text, newest first."""
    return search.user_search(Tables(spark, root).users, role, status, text)


def booking_search(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    """Administrators' booking list, newest first."""
    t = Tables(spark, root)
    return search.booking_search(t.bookings, t.users, t.cars, **(filters or {}))


def booking_search_page(spark: SparkSession, root: str, page: int = 1, filters: dict | None = None) -> DataFrame:
    """One page of the administrators' booking list with match and page counts."""
    t = Tables(spark, root)
    return search.booking_search_page(t.bookings, t.users, t.cars, page, **(filters or {}))


def customer_bookings(spark: SparkSession, root: str, user_id: int | None = None,
                      payment_status: str | None = None) -> DataFrame:
    """Booking history per customer with car details, newest first within each user."""
    t = Tables(spark, root)
    return search.customer_bookings(t.bookings, t.cars, user_id, payment_status)


def similar_cars(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """For each car, the k lowest-id other available cars of its type."""
    return search.similar_cars(Tables(spark, root).cars, k)


def car_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per request with a valid range: whether no blocking booking shares a day with it."""
    t = Tables(spark, root)
    return availability.car_availability(t.booking_requests, t.bookings)


# --- billing --------------------------------------------------------------------

def price_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Days and total at the car's current daily rate per request with a known car."""
    t = Tables(spark, root)
    return billing.price_quotes(t.booking_requests, t.cars)


def invoice_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount block of each paid booking's invoice."""
    return billing.invoice_amounts(Tables(spark, root).bookings)


def booking_statements(spark: SparkSession, root: str) -> DataFrame:
    """Customer statement rows with payment labels and a payable flag."""
    return billing.booking_statements(Tables(spark, root).bookings)


def checkout_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Checkout request body of every unpaid booking that has no token yet."""
    t = Tables(spark, root)
    return billing.checkout_payloads(t.bookings, t.users, t.cars)


def invoice_run(spark: SparkSession, root: str, as_of: dt.date = NIGHTLY_AS_OF.date()) -> DataFrame:
    """Invoice lines of every paid booking whose user and car exist."""
    t = Tables(spark, root)
    return billing.invoice_run(t.bookings, t.users, t.cars, as_of)


# --- data quality -------------------------------------------------------------------

def cleanse_signups(spark: SparkSession, root: str) -> DataFrame:
    """Trims name, email and phone; keeps the first 16 digits of the national id."""
    return quality.cleanse_signups(Tables(spark, root).signups)


def validate_users(spark: SparkSession, root: str, as_of: dt.date = NIGHTLY_AS_OF.date()) -> DataFrame:
    """One row per (seq, rule) a cleansed sign-up breaks."""
    return quality.validate_users(Tables(spark, root).signups, as_of)


def validate_cars(spark: SparkSession, root: str, as_of: dt.date = NIGHTLY_AS_OF.date()) -> DataFrame:
    """One row per (car id, rule) of the car form that the car breaks."""
    return quality.validate_cars(Tables(spark, root).cars, as_of)


def validate_booking_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per (seq, rule) with severity; early starts are warnings, the rest errors."""
    t = Tables(spark, root)
    return quality.validate_booking_requests(t.booking_requests, t.cars)


def duplicate_identities(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed candidates whose email (ignoring case) or national id is already registered."""
    t = Tables(spark, root)
    return quality.duplicate_identities(t.signups, t.users)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table_name, id, rule) broken by a stored row."""
    t = Tables(spark, root)
    return quality.constraint_audit({n: t[n] for n in ("users", "cars", "bookings", "payments", "reviews", "gateway_logs")})


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table_name, id, column_name) whose non-null reference has no target."""
    t = Tables(spark, root)
    return quality.foreign_key_audit({n: t[n] for n in ("users", "cars", "bookings", "payments", "messages", "reviews")})


# --- payment notifications ---------------------------------------------------------

def _events(t: Tables) -> DataFrame:
    """The feed's events without their raw bodies, repeated deliveries included, for results that repeats don't change."""
    return notifications.parse_notifications(t.notifications, dedupe=False).drop("payload")


def ingest_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the usable notifications, without the raw body."""
    return notifications.ingest_notifications(Tables(spark, root).notifications)


def apply_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Per booking with an applied event: the folded payment state by the webhook rules."""
    t = Tables(spark, root)
    return payments.apply_notifications(_events(t), t.bookings)


def replay_gateway_log(spark: SparkSession, root: str) -> DataFrame:
    """Per booking with an applied log row: the state folded in log-id order, times = log time."""
    t = Tables(spark, root)
    return payments.replay_gateway_log(t.gateway_logs, t.bookings)


def apply_gateway_updates(spark: SparkSession, root: str) -> DataFrame:
    """Per booking with a matched event: the state folded by the procedure's rules."""
    t = Tables(spark, root)
    return payments.apply_gateway_updates(_events(t), t.bookings)


def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Entries owed for OK notifications: booking total, method gateway, status success."""
    t = Tables(spark, root)
    return payments.payment_ledger(_events(t), t.bookings, t.payments)


def car_status_from_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per car: rented or available from the last OK or BAD notification over its bookings."""
    t = Tables(spark, root)
    return payments.car_status_from_payments(_events(t), t.bookings, t.cars)


def payment_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Payment status per distinct order_id sent, or 'not_found'."""
    t = Tables(spark, root)
    return payments.payment_status_lookup(_events(t), t.bookings)


def force_payment_status(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Per booking with an applied forced payment status: id, payment_status, status, paid_at."""
    t = Tables(spark, root)
    return payments.force_payment_status(t.booking_changes, t.bookings, as_of)


def override_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Per booking with an override: the last override's status and payment status; paid_at kept."""
    t = Tables(spark, root)
    return payments.override_statuses(t.booking_changes, t.bookings)


def apply_booking_changes(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Per booking changed by administrators: its final state, its car's status and whether a ledger entry was owed."""
    t = Tables(spark, root)
    return booking_changes.apply_booking_changes(t.booking_changes, t.bookings, t.cars, t.payments, as_of).changed


# --- nightly close ----------------------------------------------------------------------

def complete_finished_bookings(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Confirmed bookings that ended before today, marked completed."""
    return nightly.complete_finished_bookings(Tables(spark, root).bookings, as_of)


def expire_unpaid_bookings(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Bookings pending payment for more than 24 hours, expired and cancelled."""
    return nightly.expire_unpaid_bookings(Tables(spark, root).bookings, as_of)


def fail_stale_pending(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Pending payments with a failure log older than an hour, failed and cancelled."""
    t = Tables(spark, root)
    return nightly.fail_stale_pending(t.bookings, t.gateway_logs, as_of)


def release_returned_cars(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Cars with a completed booking that ended before today, freed."""
    t = Tables(spark, root)
    return nightly.release_returned_cars(t.cars, t.bookings, as_of)


def release_expired_cars(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Cars with an expired, cancelled booking, freed."""
    t = Tables(spark, root)
    return nightly.release_expired_cars(t.cars, t.bookings, as_of)


def purge_gateway_logs(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Log rows inside the 30-day retention window; rows without a time are kept."""
    return nightly.purge_gateway_logs(Tables(spark, root).gateway_logs, as_of)


def nightly_close(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Bookings changed by the nightly close, with their final statuses."""
    t = Tables(spark, root)
    return nightly.nightly_close(t.bookings, t.cars, t.gateway_logs, as_of).changes


# --- table changes --------------------------------------------------------------------------

def create_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Prices and accepts booking requests; per car only the lowest valid seq wins."""
    t = Tables(spark, root)
    return changes.create_bookings(t.booking_requests, t.cars, t.bookings).accepted


def hold_cars(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Cars of the accepted booking requests, marked rented."""
    t = Tables(spark, root)
    accepted = changes.create_bookings(t.booking_requests, t.cars, t.bookings).accepted
    return changes.hold_cars(accepted, t.cars, as_of)


def append_rows(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """The bookings snapshot after appending the accepted booking requests."""
    t = Tables(spark, root)
    accepted = changes.create_bookings(t.booking_requests, t.cars, t.bookings).accepted
    return changes.append_rows("bookings", t.bookings, accepted.drop("seq"), as_of)


def register_users(spark: SparkSession, root: str, as_of: dt.date = NIGHTLY_AS_OF.date()) -> DataFrame:
    """Valid sign-ups whose email (ignoring case) and national id are unused, earliest first."""
    t = Tables(spark, root)
    return changes.register_users(t.signups, t.users, as_of).accepted


def set_booking_status(spark: SparkSession, root: str) -> DataFrame:
    """Per booking with status changes: previous status, the last change's status and car_freed."""
    t = Tables(spark, root)
    return changes.set_booking_status(t.booking_changes, t.bookings)


def release_cars(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Cars freed because one of their bookings stepped from non-terminal to terminal."""
    t = Tables(spark, root)
    return changes.release_cars(t.booking_changes, t.bookings, t.cars, as_of)


def stamp_updates(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """The bookings snapshot after the nightly close, stamped where values changed."""
    t = Tables(spark, root)
    closed = nightly.nightly_close(t.bookings, t.cars, t.gateway_logs, as_of).bookings
    return changes.stamp_updates(t.bookings, closed, as_of)


def apply_account_changes(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """User accounts with an accepted edit, toggle or sign-in, as they are after all changes."""
    t = Tables(spark, root)
    return account_changes.apply_account_changes(t.account_changes, t.users, as_of).changed


def apply_fleet_changes(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Cars added or edited by a batch of changes and still in the fleet after it."""
    t = Tables(spark, root)
    tables = {n: t[n] for n in ("cars", "bookings", "payments", "reviews")}
    return fleet_changes.apply_fleet_changes(t.car_changes, tables, as_of).changed


def add_cars(spark: SparkSession, root: str) -> DataFrame:
    """Decision on every new car of a batch: accepted, or refused for its plate."""
    t = Tables(spark, root)
    return changes.add_cars(t.cars, t.car_changes.where("action = 'add'"))


def update_cars(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Cars after their edits, without regard to other kinds of change."""
    t = Tables(spark, root)
    return changes.update_cars(t.cars, t.car_changes.where("action = 'edit'"), as_of)


# --- loading, export and SQL --------------------------------------------------------------

def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, loaded and quarantined per shop table (the load itself is ``sources.load``)."""
    return load.load_summary(load.read_shop_tables(spark, root))


def export_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: kind ('user' or 'booking'), key and the JSON text."""
    t = Tables(spark, root)
    return export.export_documents(t.users, t.bookings, t.cars, t.payments)


def sql_reports(spark: SparkSession, root: str, year: int = 2024, month: int = 7) -> DataFrame:
    """Registers the SQL surface and runs the monthly revenue procedure through it."""
    t = Tables(spark, root)
    sql.register_sql_reports(spark, {n: t[n] for n in
                                     ("users", "cars", "bookings", "payments", "messages", "gateway_logs")})
    return spark.sql(f"SELECT * FROM monthly_revenue_report({int(year)}, {int(month)}) ORDER BY day")


def apply_payment_notifications(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Payment state of every booking the webhook run touched."""
    t = Tables(spark, root)
    return webhook.webhook_run(t.notifications, t.bookings, t.payments, t.cars, t.gateway_logs, as_of).touched


# --- streaming ---------------------------------------------------------------------------------
# Each job streams the feed stored under ``root`` to the end (availableNow) into a new
# scratch folder under the session's shared folder and returns what the stream wrote.

FEED_FILE = "notifications.parquet"


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = storage.scratch_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_gateway_log(spark: SparkSession, root: str) -> DataFrame:
    """Streams the feed into typed events, rejects and log rows; returns the stored events."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, "stream-gateway-log")
    gateway_log.stream_gateway_log(feed.read_feed(spark, root, FEED_FILE), t.bookings, t.gateway_logs, out, ck)
    return gateway_log.stored_events(spark, out)


def stream_payment_state(spark: SparkSession, root: str) -> DataFrame:
    """Streams the feed into per-booking payment state; returns the current state."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, "stream-payment-state")
    payment_state.stream_payment_state(feed.read_feed(spark, root, FEED_FILE), t.bookings, out, ck)
    return payment_state.current_state(spark, out, t.bookings)


def stream_payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Streams the feed into ledger entries; returns the entries appended."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, "stream-payment-ledger")
    ledger.stream_payment_ledger(feed.read_feed(spark, root, FEED_FILE), t.bookings, t.payments, out, ck)
    return ledger.appended_entries(spark, out)


def stream_payment_expiry(spark: SparkSession, root: str, delay: str = "1 hour") -> DataFrame:
    """Streams bookings and the feed through expiry timers; returns the expired bookings."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, "stream-payment-expiry")
    bookings_stream = feed.read_stream(spark, root, t.bookings.schema, "bookings.parquet")
    expiry.stream_payment_expiry(bookings_stream, feed.read_feed(spark, root, FEED_FILE), out, ck, delay)
    return spark.read.parquet(out)


# --- fleet planning ------------------------------------------------------------------------------

def fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per car and calendar month: days held by paid, not cancelled bookings, and their share."""
    t = Tables(spark, root)
    return reports.fleet_utilisation(t.bookings, t.cars)


def revenue_by_car_type(spark: SparkSession, root: str) -> DataFrame:
    """Per booking month and car type: bookings, paid bookings and paid revenue."""
    t = Tables(spark, root)
    return reports.revenue_by_car_type(t.bookings, t.cars)


def payment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per booking date over paid bookings: count, mean, median and 90th percentile of minutes to payment."""
    return reports.payment_latency(Tables(spark, root).bookings)


def gateway_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date: usable notifications by status group and how many name a now-paid booking."""
    t = Tables(spark, root)
    return reports.gateway_funnel(_events(t).dropDuplicates(["seq"]), t.bookings)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month of account creation: customers with a paid booking, and how many booked again soon."""
    t = Tables(spark, root)
    return reports.repeat_customers(t.users, t.bookings)


def car_type_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per car type and week: booking requests, refused ones and available cars."""
    t = Tables(spark, root)
    return demand.car_type_demand(t.booking_requests, t.cars, t.car_status_log)


def fleet_need(spark: SparkSession, root: str) -> DataFrame:
    """Per car type and month: the most cars out on one day against the cars owned."""
    t = Tables(spark, root)
    return demand.fleet_need(t.bookings, t.cars)


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Paid bookings whose car is taken by one that was paid earlier."""
    return overlaps.double_bookings(Tables(spark, root).bookings)


# --- customers and accounts -------------------------------------------------------------------------

def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Users and sign-ups that share an email, national id or phone, directly or in a chain."""
    t = Tables(spark, root)
    return links.linked_accounts(t.users, t.signups)


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and mean of every car."""
    t = Tables(spark, root)
    return reports.review_summary(t.cars, t.reviews, t.bookings)


def earned_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month: revenue booked, revenue earned, and the balance still to be earned."""
    return accounting.earned_revenue(Tables(spark, root).bookings)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose paid total disagrees with the payment ledger."""
    t = Tables(spark, root)
    return accounting.ledger_reconciliation(t.bookings, t.payments)


def settle_late_payments(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Bookings the gateway was paid for too late, each confirmed or to be refunded."""
    t = Tables(spark, root)
    return late_payments.settle_late_payments(t.bookings, t.gateway_logs, t.cars, t.payments, as_of).decisions
