"""Table changes as snapshot transforms: inserts, edits, cascaded deletes, holds.

Parquet tables are not updated in place; each job derives the changed rows or
the next snapshot.  New ids continue after the table's largest id in the
order of the batch's ``seq``, which is deterministic and needs no global
window.  Per-key folds use aggregates, never a window over a hot key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.dates import parse_ymd
from fleetlake.functions.status import is_terminal
from fleetlake.operators.billing import booking_code
from fleetlake.operators.payments import apply_folded, fold_writes
from fleetlake.operators.quality import MAX_RENTAL_DAYS, cleansed_candidates, user_rule_array
from fleetlake.schemas import MONEY, TABLES, TS
from fleetlake.sources.storage import cut_lineage, stored

# Values a new row takes when the batch leaves the column out.
DEFAULTS = {
    "users": {"role": "customer", "status": "active"},
    "cars": {"transmission": "automatic", "status": "available"},
    "bookings": {"status": "pending", "payment_method": "gateway", "payment_status": "pending"},
    "payments": {"status": "pending"},
    "messages": {"is_read": False},
    "reviews": {},
    "gateway_logs": {},
}


def _ts(value) -> Column:
    return F.lit(value).cast(TS)


def new_ids(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Adds ``id`` = the table's largest id + the row's ``seq`` (unique per batch, so ids are too)."""
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0)))
    return rows.withColumn("id", base.scalar() + F.col("seq"))


def append_rows(table: str, existing: DataFrame, rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The next snapshot of ``table``: ``existing`` plus ``rows`` with defaults, ids and times.

    ``rows`` carries a ``seq`` column and any subset of the table's columns.
    Omitted columns take their default, or null, while nulls in the batch stay
    null; ids continue after the largest existing id; created_at and updated_at
    default to ``as_of``.
    """
    schema = TABLES[table]
    defaults = {**DEFAULTS.get(table, {}), "created_at": as_of, "updated_at": as_of}
    with_ids = rows if "id" in rows.columns else new_ids(rows, existing)
    cols = []
    for field in schema.fields:
        name = field.name
        if name in with_ids.columns:
            value = F.col(name)
        elif name in defaults:
            value = F.lit(defaults[name])
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(name))
    return existing.select(*schema.fieldNames()).unionByName(with_ids.select(*cols))


# --- users --------------------------------------------------------------------------

@dataclass
class Registration:
    accepted: DataFrame
    rejected: DataFrame


def register_users(signups: DataFrame, users: DataFrame, as_of: dt.date) -> Registration:
    """Valid sign-ups whose email (ignoring case) and national id are unused, earliest first.

    Acceptance is sequential in seq order, so a candidate only loses to an
    earlier *accepted* one.  Rounds reproduce that without a global sort:
    accept candidates that are first on both keys among those left, drop
    those that collide with them, repeat until none are left.  Each round
    is checkpointed so the plan does not grow with the number of rounds.
    """
    cand = cleansed_candidates(signups).withColumn("_rules", user_rule_array(as_of))
    cand = cand.withColumn("_email", F.lower("email"))
    invalid = cand.where(F.size("_rules") > 0).select("seq", F.lit("invalid").alias("reason"))
    valid = cand.where(F.size("_rules") == 0).drop("_rules")

    taken_e = users.select(F.lower("email").alias("_email")).distinct().withColumn("_te", F.lit(True))
    taken_n = users.select(F.col("national_id")).distinct().withColumn("_tn", F.lit(True))
    flagged = valid.join(taken_e, "_email", "left").join(taken_n, "national_id", "left")
    taken = flagged.where(F.col("_te") | F.col("_tn")).select(
        "seq", F.when(F.col("_te"), "email_taken").otherwise("national_id_taken").alias("reason")
    )
    remaining = cut_lineage(flagged.where(F.col("_te").isNull() & F.col("_tn").isNull()).drop("_te", "_tn"))

    accepted_parts: list[DataFrame] = []
    collided_parts: list[DataFrame] = []
    while not remaining.isEmpty():
        first_e = remaining.groupBy("_email").agg(F.min("seq").alias("seq"))
        first_n = remaining.groupBy("national_id").agg(F.min("seq").alias("seq"))
        firsts = cut_lineage(
            remaining.join(first_e.select("seq"), "seq", "left_semi").join(first_n.select("seq"), "seq", "left_semi")
        )
        accepted_parts.append(firsts)
        keys_e = firsts.select("_email")
        keys_n = firsts.select("national_id")
        rest = remaining.join(firsts.select("seq"), "seq", "left_anti")
        collided = rest.join(keys_e, "_email", "left_semi").unionByName(rest.join(keys_n, "national_id", "left_semi"))
        collided_parts.append(collided.select("seq", F.lit("duplicate_in_batch").alias("reason")).distinct())
        remaining = cut_lineage(rest.join(keys_e, "_email", "left_anti").join(keys_n, "national_id", "left_anti"))

    spark = signups.sparkSession
    empty = spark.createDataFrame([], "seq bigint, reason string")
    accepted = (
        reduce(DataFrame.unionByName, accepted_parts) if accepted_parts else remaining
    ).select(
        "seq", "name", "email", "national_id", "phone", "address", "birth_date",
        F.lit("customer").alias("role"), F.lit("active").alias("status"),
    )
    rejected = reduce(DataFrame.unionByName, [invalid, taken, *collided_parts], empty)
    return Registration(accepted=accepted, rejected=rejected)


def new_users(accepted: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Accepted registrations as user rows with fresh ids and created_at = as_of."""
    stamp = dt.datetime.combine(as_of, dt.time())
    return append_rows("users", users, accepted, stamp).join(users.select("id"), "id", "left_anti")


# Columns each kind of user edit writes; photo is written only when given.
PROFILE_FIELDS = ["name", "phone", "address", "birth_date"]
ADMIN_FIELDS = ["name", "email", "national_id", "phone", "address", "birth_date", "role", "status"]


def update_users(users: DataFrame, edits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Edited users after their edits; the last edit per column wins, nulls overwrite.

    ``edits`` has seq, user_id, kind ('profile' or 'admin') and the edited
    fields; a missing field column counts as null.
    """
    for c in set(ADMIN_FIELDS + ["photo"]) - set(edits.columns):
        edits = edits.withColumn(c, F.lit(None).cast(TABLES["users"][c].dataType))
    admin = F.col("kind") == "admin"
    writes = {c: ((F.col("kind") == "profile") | admin if c in PROFILE_FIELDS else admin, F.col(c)) for c in ADMIN_FIELDS}
    writes["photo"] = (F.col("photo").isNotNull(), F.col("photo"))
    folded = fold_writes(edits, "user_id", "seq", writes).withColumnRenamed("user_id", "id")
    out = apply_folded(users, folded, "id", list(writes))
    return out.withColumn("updated_at", _ts(as_of)).select(*users.columns)


def toggle_user_status(users: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user with toggle requests: active flips to inactive, anything else to active, once per request.

    After n >= 1 toggles the status depends only on the parity of n, so a count
    per user replaces replaying the requests.
    """
    counts = requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed("user_id", "id")
    j = users.select("id", F.col("status").alias("previous_status")).join(counts, "id")
    was_active = F.coalesce(F.col("previous_status") == "active", F.lit(False))
    once = F.when(was_active, "inactive").otherwise("active")
    twice = F.when(was_active, "active").otherwise("inactive")
    return j.select(
        "id", "previous_status", F.when(F.col("_n") % 2 == 1, once).otherwise(twice).alias("status"),
        _ts(as_of).alias("updated_at"),
    )


def record_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Active users with sign-ins: last_login = the later of the latest sign-in and the stored value."""
    latest = logins.groupBy("user_id").agg(F.max("login_at").alias("_t")).withColumnRenamed("user_id", "id")
    active = users.where(F.col("status") == "active").select("id", "last_login")
    return active.join(latest, "id").select(
        "id", F.greatest(F.col("_t"), F.col("last_login")).alias("last_login")
    )


# --- cars -------------------------------------------------------------------------------

def plate_key(plate: Column) -> Column:
    """Plates compare ignoring case and white space."""
    return F.lower(F.regexp_replace(plate, r"\s+", ""))


def add_cars(cars: DataFrame, new_cars: DataFrame) -> DataFrame:
    """Decision per submitted car: accepted, or refused for a registered or repeated plate.

    ``new_cars`` has seq and car columns.  Returns seq, plate, accepted and reason.
    """
    registered = cars.select(plate_key(F.col("plate")).alias("_p")).distinct().withColumn("_reg", F.lit(True))
    firsts = new_cars.groupBy(plate_key(F.col("plate")).alias("_p")).agg(F.min("seq").alias("_first"))
    j = new_cars.withColumn("_p", plate_key(F.col("plate"))).join(registered, "_p", "left").join(firsts, "_p", "left")
    reason = F.when(F.col("plate").isNull(), "missing_plate").when(F.col("_reg"), "plate_registered").when(
        F.col("seq") != F.col("_first"), "plate_repeated"
    )
    return j.select("seq", "plate", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_cars(cars: DataFrame, new_cars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The next cars snapshot with the accepted submissions inserted as available."""
    decisions = add_cars(cars, new_cars).where("accepted").select("seq")
    rows = new_cars.join(decisions, "seq", "left_semi").drop("status").withColumn("status", F.lit("available"))
    return append_rows("cars", cars, rows, as_of)


CAR_EDIT_FIELDS = ["brand", "model", "model_year", "plate", "car_type", "transmission", "seats", "daily_rate",
                   "description", "status"]


def update_cars(cars: DataFrame, edits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Edited cars: the last edit writes ten fields, and the image only when one is given."""
    for c in set(CAR_EDIT_FIELDS + ["image"]) - set(edits.columns):
        edits = edits.withColumn(c, F.lit(None).cast(TABLES["cars"][c].dataType))
    writes = {c: (F.lit(True), F.col(c)) for c in CAR_EDIT_FIELDS}
    writes["image"] = (F.col("image").isNotNull() & (F.col("image") != ""), F.col("image"))
    folded = fold_writes(edits, "car_id", "seq", writes).withColumnRenamed("car_id", "id")
    out = apply_folded(cars, folded, "id", list(writes))
    return out.withColumn("updated_at", _ts(as_of)).select(*cars.columns)


# --- cascaded deletes ---------------------------------------------------------------------

@dataclass
class Deletion:
    kept: dict[str, DataFrame]
    removed: DataFrame


def _cascade(tables: dict[str, DataFrame], plan: list[tuple[str, list[tuple[str, DataFrame]]]]) -> Deletion:
    kept, counts = {}, []
    spark = next(iter(tables.values())).sparkSession
    for name, refs in plan:
        df = tables[name]
        removed = None
        for column, ids in refs:
            hit = df.join(ids.select(F.col("id").alias(column)).distinct(), column, "left_semi")
            removed = hit if removed is None else removed.unionByName(hit)
        removed = removed.select("id").distinct()
        kept[name] = df.join(removed, "id", "left_anti")
        counts.append(removed.agg(F.count(F.lit(1)).cast("long").alias("rows_removed"))
                      .select(F.lit(name).alias("table_name"), "rows_removed"))
    return Deletion(kept=kept, removed=reduce(DataFrame.unionByName, counts, spark.createDataFrame(
        [], "table_name string, rows_removed bigint")))


def delete_users(tables: dict[str, DataFrame], ids: DataFrame) -> Deletion:
    """Removes users and cascades to bookings, their payments and reviews, reviews and messages.

    ``ids`` has an ``id`` column; unknown ids and repeats change nothing.
    """
    users = tables["users"].join(ids.select("id").distinct(), "id", "left_semi").select("id")
    bookings = tables["bookings"].join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id")
    return _cascade(tables, [
        ("users", [("id", users)]),
        ("bookings", [("id", bookings)]),
        ("payments", [("booking_id", bookings)]),
        ("reviews", [("booking_id", bookings), ("user_id", users)]),
        ("messages", [("sender_id", users), ("receiver_id", users)]),
    ])


def delete_cars(tables: dict[str, DataFrame], ids: DataFrame) -> Deletion:
    """Removes cars and cascades to bookings, their payments and reviews, and the cars' reviews."""
    cars = tables["cars"].join(ids.select("id").distinct(), "id", "left_semi").select("id")
    bookings = tables["bookings"].join(cars.select(F.col("id").alias("car_id")), "car_id", "left_semi").select("id")
    return _cascade(tables, [
        ("cars", [("id", cars)]),
        ("bookings", [("id", bookings)]),
        ("payments", [("booking_id", bookings)]),
        ("reviews", [("booking_id", bookings), ("car_id", cars)]),
    ])


# --- bookings ---------------------------------------------------------------------------------

@dataclass
class NewBookings:
    accepted: DataFrame
    rejected: DataFrame


def _free_codes(rows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Gives every new booking a code that no other one has, ignoring case.

    The code comes from the id. Where a stored booking of that day has it, or another
    new one with a smaller id, the next suffix is tried.
    """
    stored_codes = bookings.select(F.lower("code").alias("_code")).distinct().withColumn("_taken", F.lit(True))
    rows = stored(rows.withColumn("_try", F.lit(0).cast("long")), "codes")
    while True:
        coded = rows.withColumn("code", booking_code(F.col("booked_at"), F.col("id") + F.col("_try"))).withColumn("_code", F.lower("code"))
        first = coded.groupBy("_code").agg(F.min("id").alias("_first"))
        checked = coded.join(stored_codes, "_code", "left").join(first, "_code").withColumn(
            "_taken", F.coalesce("_taken", F.col("id") != F.col("_first")))
        if checked.where("_taken").isEmpty():
            return coded.drop("_code", "_try")
        rows = stored(checked.withColumn("_try", F.col("_try") + F.col("_taken").cast("long")).select(*rows.columns), "codes")


def create_bookings(requests: DataFrame, cars: DataFrame, bookings: DataFrame) -> NewBookings:
    """Prices and accepts booking requests; per car only the lowest valid seq wins."""
    r = requests.select(
        "seq", "user_id", "car_id", "pickup", "notes", "requested_at",
        parse_ymd(F.col("start_date")).alias("start_date"), parse_ymd(F.col("end_date")).alias("end_date"),
    ).join(cars.select(F.col("id").alias("car_id"), F.col("status").alias("_car_status"), "daily_rate",
                       F.lit(True).alias("_car")), "car_id", "left")
    days = (F.datediff("end_date", "start_date") + 1).cast("int")
    total = (F.col("daily_rate") * days).try_cast(MONEY)
    r = r.withColumn("days", days).withColumn("total", total)
    reason = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), "bad_date")
        .when((F.col("days") < 1) | (F.col("days") > MAX_RENTAL_DAYS), "bad_length")
        .when(F.col("_car").isNull(), "unknown_car")
        .when(~F.coalesce(F.col("_car_status") == "available", F.lit(False)), "car_unavailable")
        .when(F.col("total").isNull(), "total_overflow")
    )
    r = r.withColumn("reason", reason)
    valid = r.where(F.col("reason").isNull())
    first = valid.groupBy("car_id").agg(F.min("seq").alias("seq")).select("seq")
    winners = valid.join(first, "seq", "left_semi")
    losers = valid.join(first, "seq", "left_anti").select("seq", F.lit("car_taken").alias("reason"))
    rejected = r.where(F.col("reason").isNotNull()).select("seq", "reason").unionByName(losers)
    base = bookings.agg(F.coalesce(F.max("id"), F.lit(0)))
    winners = winners.withColumns({"id": base.scalar() + F.col("seq"), "booked_at": F.col("requested_at")})
    accepted = _free_codes(winners, bookings).select(
        "seq", "id", "code", "user_id", "car_id",
        "start_date", "end_date", "days", "total", "booked_at",
        F.lit("pending").alias("status"), F.lit("pending").alias("payment_status"), "pickup", "notes",
    )
    return NewBookings(accepted=accepted, rejected=rejected)


CREATE_BOOKINGS_SQL = """
WITH r AS (
  SELECT q.*, c.id AS cid, c.status AS car_status, c.daily_rate,
         CASE WHEN regexp_full_match(q.start_date, '\\d{4}-\\d{1,2}-\\d{1,2}')
              THEN CAST(try_strptime(q.start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(q.end_date, '\\d{4}-\\d{1,2}-\\d{1,2}')
              THEN CAST(try_strptime(q.end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM booking_requests q LEFT JOIN cars c ON c.id = q.car_id),
v AS (
  SELECT *, CAST(e - s + 1 AS INTEGER) AS days FROM r
  WHERE s IS NOT NULL AND e IS NOT NULL AND e - s + 1 BETWEEN 1 AND 30 AND car_status = 'available'
    AND TRY_CAST(daily_rate * (e - s + 1) AS DECIMAL(10,2)) IS NOT NULL),
w AS (SELECT *, (SELECT MAX(id) FROM bookings) + seq AS id FROM v
      WHERE seq = (SELECT MIN(v2.seq) FROM v v2 WHERE v2.car_id = v.car_id))
SELECT seq, id,
       'RENT-' || strftime(requested_at, '%Y%m%d') || '-' || lpad(upper(hex(id % 16777216)), 6, '0') AS code,
       user_id, car_id, s AS start_date, e AS end_date, days,
       CAST(daily_rate * days AS DECIMAL(10,2)) AS total, requested_at AS booked_at,
       'pending' AS status, 'pending' AS payment_status, pickup, notes
FROM w
"""


def hold_cars(new_bookings: DataFrame, cars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cars of new pending or confirmed bookings become rented; every targeted car is stamped."""
    held = new_bookings.where(F.col("status").isin("pending", "confirmed")).select("car_id").distinct()
    return cars.select(F.col("id").alias("car_id"), F.col("status").alias("previous_status")).join(
        held, "car_id"
    ).select("car_id", "previous_status", F.lit("rented").alias("status"), _ts(as_of).alias("updated_at"))


def steps_to_terminal(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking with changes: whether the status sequence ever steps from non-terminal to terminal.

    The sequence is the stored status followed by the changes in seq order.
    Such a step exists exactly when some non-terminal value comes before some
    terminal value, so comparing the first non-terminal position with the last
    terminal position decides it -- two aggregates, no ordering per booking.
    """
    stored = bookings.select(F.col("id").alias("booking_id"), F.lit(None).cast("long").alias("seq"), "status")
    seq_pos = F.coalesce(F.col("seq"), F.lit(-(2 ** 62)))
    keyed = changes.select("booking_id", "seq", "status").unionByName(
        stored.join(changes.select("booking_id").distinct(), "booking_id", "left_semi")
    )
    agg = keyed.groupBy("booking_id").agg(
        F.min(F.when(~is_terminal(F.col("status")), seq_pos)).alias("_first_open"),
        F.max(F.when(is_terminal(F.col("status")), seq_pos)).alias("_last_terminal"),
    )
    return agg.select(
        "booking_id",
        F.coalesce(F.col("_first_open") < F.col("_last_terminal"), F.lit(False)).alias("car_freed"),
    )


def set_booking_status(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking with status changes: previous status, the last change's status and car_freed."""
    c = changes.where(F.col("action") == "status").join(
        bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi"
    )
    last = c.groupBy("booking_id").agg(F.max_by(F.col("status"), F.col("seq")).alias("status"))
    freed = steps_to_terminal(c, bookings)
    return bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("previous_status")).join(
        last, "booking_id"
    ).join(freed, "booking_id").select(F.col("booking_id").alias("id"), "previous_status", "status", "car_freed")


SET_BOOKING_STATUS_SQL = """
WITH c AS (SELECT * FROM booking_changes WHERE action = 'status' AND booking_id IN (SELECT id FROM bookings)),
s AS (SELECT booking_id, seq, status FROM c
      UNION ALL SELECT id, NULL, status FROM bookings WHERE id IN (SELECT booking_id FROM c)),
o AS (SELECT *, LAG(status) OVER (PARTITION BY booking_id ORDER BY seq NULLS FIRST) AS prev FROM s)
SELECT b.id, b.status AS previous_status,
       (SELECT c.status FROM c WHERE c.booking_id = b.id ORDER BY c.seq DESC LIMIT 1) AS status,
       EXISTS (SELECT 1 FROM o WHERE o.booking_id = b.id AND o.seq IS NOT NULL
               AND (o.prev IS NULL OR o.prev NOT IN ('cancelled', 'completed'))
               AND o.status IN ('cancelled', 'completed')) AS car_freed
FROM bookings b WHERE b.id IN (SELECT booking_id FROM c)
"""


def release_cars(changes: DataFrame, bookings: DataFrame, cars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cars freed because one of their bookings stepped from non-terminal to terminal."""
    c = changes.where(F.col("status").isNotNull()).join(
        bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi"
    )
    freed = steps_to_terminal(c, bookings).where("car_freed").join(
        bookings.select(F.col("id").alias("booking_id"), "car_id"), "booking_id"
    ).select("car_id").distinct()
    return cars.select(F.col("id").alias("car_id"), F.col("status").alias("previous_status")).join(
        freed, "car_id"
    ).select("car_id", "previous_status", F.lit("available").alias("status"), _ts(as_of).alias("updated_at"))


RELEASE_CARS_SQL = """
WITH c AS (SELECT * FROM booking_changes WHERE status IS NOT NULL AND booking_id IN (SELECT id FROM bookings)),
s AS (SELECT booking_id, seq, status FROM c
      UNION ALL SELECT id, NULL, status FROM bookings WHERE id IN (SELECT booking_id FROM c)),
o AS (SELECT *, LAG(status) OVER (PARTITION BY booking_id ORDER BY seq NULLS FIRST) AS prev FROM s),
f AS (SELECT DISTINCT b.car_id FROM o JOIN bookings b ON b.id = o.booking_id
      WHERE o.seq IS NOT NULL AND (o.prev IS NULL OR o.prev NOT IN ('cancelled', 'completed'))
        AND o.status IN ('cancelled', 'completed'))
SELECT cars.id AS car_id, cars.status AS previous_status, 'available' AS status,
       TIMESTAMP '{as_of}' AS updated_at
FROM cars JOIN f ON f.car_id = cars.id
"""


def attach_tokens(bookings: DataFrame, tokens: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings that are unpaid and have no token, with the gateway's token stored.

    ``tokens`` has code and token; the last token per code wins.  Returns the changed rows.
    """
    t = tokens.groupBy("code").agg(F.max_by("token", F.col("seq")).alias("_token")) if "seq" in tokens.columns \
        else tokens.select("code", F.col("token").alias("_token")).dropDuplicates(["code"])
    open_ = bookings.where(
        F.coalesce(F.col("payment_status") != "paid", F.lit(True))
        & (F.col("gateway_token").isNull() | (F.col("gateway_token") == ""))
    )
    return open_.join(t, "code").withColumn("gateway_token", F.col("_token")).withColumn(
        "updated_at", _ts(as_of)
    ).drop("_token")


def stamp_updates(old: DataFrame, new: DataFrame, as_of: dt.datetime, targeted: DataFrame | None = None) -> DataFrame:
    """``new`` with updated_at = as_of on rows whose values differ from ``old`` (null-safe).

    Rows whose id appears in ``targeted`` are stamped even when unchanged, as
    an update of a car always stamps it.  Inserted rows are stamped too.
    """
    value_cols = [c for c in new.columns if c not in ("id", "updated_at")]
    o = old.select("id", F.struct(*value_cols).alias("_old"))
    j = new.join(o, "id", "left").withColumn("_now", F.struct(*value_cols))
    changed = F.col("_old").isNull() | ~F.col("_now").eqNullSafe(F.col("_old"))
    if targeted is not None:
        j = j.join(targeted.select("id").distinct().withColumn("_t", F.lit(True)), "id", "left")
        changed = changed | F.coalesce(F.col("_t"), F.lit(False))
    return j.withColumn("updated_at", F.when(changed, _ts(as_of)).otherwise(F.col("updated_at"))).select(*new.columns)
