"""Catalogue, fleet, user and booking lists with filters, positions and pages.

A missing or ``'all'`` argument drops its filter.  Text search is a substring
test ignoring case (``ilike``), ORed over the listed columns.  Positions are
1-based ranks over the whole filtered list, computed with ``number_rows`` so no
single task receives the whole list; a page keeps positions
``size * (page - 1) + 1 .. size * page``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import contains_any, dropped, equals_arg
from fleetlake.operators.ranking import number_rows, top_k, top_per_group

PAGE_SIZE = 10


def page_count(total: Column, size: int = PAGE_SIZE) -> Column:
    """``ceil(total / size)`` in integer arithmetic."""
    return ((total + F.lit(size - 1)) / F.lit(size)).cast("long")


def paginate(df: DataFrame, order: list[Column], page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One 1-based page with each row's ``position``, and the number of all rows and pages.

    Tasks keep at most ``page * size`` rows each, and all rows are counted apart, so
    nothing is sorted or stored for the pages that aren't asked for.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return top_k(df, order, size * page, "position").where(F.col("position") > size * (page - 1)).withColumns(
        {"total_matches": total, "total_pages": page_count(total, size)})


# --- customer catalogue -------------------------------------------------------

def catalog_filter(
    cars: DataFrame,
    car_type: str | None = None,
    min_rate=None,
    max_rate=None,
    transmission: str | None = None,
    min_seats: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """Available cars passing every given catalogue filter."""
    cond = (F.col("status") == "available") & equals_arg(F.col("car_type"), car_type)
    cond = cond & equals_arg(F.col("transmission"), transmission)
    if not dropped(min_rate):
        cond = cond & F.coalesce(F.col("daily_rate") >= F.lit(min_rate), F.lit(False))
    if not dropped(max_rate):
        cond = cond & F.coalesce(F.col("daily_rate") <= F.lit(max_rate), F.lit(False))
    if not dropped(min_seats):
        cond = cond & F.coalesce(F.col("seats") >= F.lit(min_seats), F.lit(False))
    cond = cond & contains_any([F.col("brand"), F.col("model"), F.col("plate")], search)
    return cars.where(cond)


def _cheapest() -> list[Column]:
    return [F.col("daily_rate").asc_nulls_last(), F.col("id").asc()]


def catalog_search(cars: DataFrame, **filters) -> DataFrame:
    """Customer catalogue ranked cheapest first."""
    matches = catalog_filter(cars, **filters).select(
        "id", "brand", "model", "plate", "car_type", "transmission", "seats", "daily_rate"
    )
    return number_rows(matches, [], _cheapest(), "position")


def catalog_page(cars: DataFrame, page: int, size: int = PAGE_SIZE, **filters) -> DataFrame:
    """One catalogue page with match count, page count and the car types on offer."""
    matches = catalog_filter(cars, **filters).select("id", "brand", "model", "daily_rate")
    types = cars.where((F.col("status") == "available") & F.col("car_type").isNotNull()).agg(
        F.array_sort(F.collect_set("car_type"))
    )
    return paginate(matches, _cheapest(), page, size).select(
        "id", "brand", "model", "daily_rate", "position", "total_matches", "total_pages",
        types.scalar().alias("car_types"),
    )


def catalog_sorted(cars: DataFrame, bookings: DataFrame, sort: str = "price_asc") -> DataFrame:
    """Available cars in one of four orders; popular counts paid bookings per car."""
    paid = bookings.where(F.col("payment_status") == "paid").groupBy("car_id").agg(
        F.count(F.lit(1)).alias("paid_bookings")
    )
    avail = cars.where(F.col("status") == "available").select(
        "id", "brand", "model", "daily_rate", "created_at"
    ).join(paid.withColumnRenamed("car_id", "id"), "id", "left").withColumn(
        "paid_bookings", F.coalesce("paid_bookings", F.lit(0)).cast("long")
    )
    orders = {
        "price_asc": F.col("daily_rate").asc_nulls_last(),
        "price_desc": F.col("daily_rate").desc_nulls_last(),
        "newest": F.col("created_at").desc_nulls_last(),
        "popular": F.col("paid_bookings").desc_nulls_last(),
    }
    if sort not in orders:
        raise ValueError(f"unknown sort {sort!r}; expected one of {sorted(orders)}")
    return number_rows(avail, [], [orders[sort], F.col("id").asc()], "position")


# --- administrators' lists ----------------------------------------------------

def _newest_created() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def fleet_search(cars: DataFrame, status: str | None = None, search: str | None = None) -> DataFrame:
    """All cars filtered by status and text, newest first."""
    cond = equals_arg(F.col("status"), status) & contains_any(
        [F.col("brand"), F.col("model"), F.col("plate")], search
    )
    matches = cars.where(cond).select("id", "brand", "model", "plate", "status", "daily_rate", "created_at")
    return number_rows(matches, [], _newest_created(), "position")


def user_search(users: DataFrame, role: str | None = None, status: str | None = "active",
                search: str | None = None) -> DataFrame:
    """Users filtered by role, status (active unless 'all') and text, newest first."""
    cond = equals_arg(F.col("role"), role) & equals_arg(F.col("status"), status)
    cond = cond & contains_any(
        [F.col("name"), F.col("email"), F.col("national_id"), F.col("phone")], search
    )
    matches = users.where(cond).select(
        "id", "name", "email", "national_id", "phone", "role", "status", "created_at", "last_login", "photo"
    )
    return number_rows(matches, [], _newest_created(), "position")


def booking_filter(
    bookings: DataFrame, users: DataFrame, cars: DataFrame,
    status: str | None = None, payment_status: str | None = None,
    start: dt.date | None = None, end: dt.date | None = None, search: str | None = None,
) -> DataFrame:
    """Bookings with customer and car passing the administrators' filters."""
    b = bookings.where(equals_arg(F.col("status"), status) & equals_arg(F.col("payment_status"), payment_status))
    if start is not None:
        b = b.where(F.col("booked_at") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        b = b.where(
            F.col("booked_at") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
        )
    joined = b.select(
        "id", "code", "user_id", "car_id", "booked_at", "total", "status", "payment_status"
    ).join(
        users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"), "email"), "user_id"
    ).join(cars.select(F.col("id").alias("car_id"), "brand", "model"), "car_id")
    return joined.where(
        contains_any([F.col("customer_name"), F.col("email"), F.col("brand"), F.col("model"), F.col("code")], search)
    )


def _newest_booked() -> list[Column]:
    return [F.col("booked_at").desc_nulls_last(), F.col("id").asc()]


def booking_search(bookings: DataFrame, users: DataFrame, cars: DataFrame, **filters) -> DataFrame:
    """Administrators' booking list, newest first."""
    matches = booking_filter(bookings, users, cars, **filters).select(
        "id", "code", "customer_name", "email", "brand", "model", "booked_at", "total", "status", "payment_status"
    )
    return number_rows(matches, [], _newest_booked(), "position")


def booking_search_page(bookings: DataFrame, users: DataFrame, cars: DataFrame, page: int,
                        size: int = PAGE_SIZE, **filters) -> DataFrame:
    """One page of the administrators' booking list with match and page counts."""
    matches = booking_filter(bookings, users, cars, **filters).select("id", "code", "booked_at")
    return paginate(matches, _newest_booked(), page, size).select("id", "code", "position", "total_matches", "total_pages")


def customer_bookings(bookings: DataFrame, cars: DataFrame, user_id: int | None = None,
                      payment_status: str | None = None) -> DataFrame:
    """Booking history per customer with car details, newest first within each user."""
    b = bookings.where(equals_arg(F.col("payment_status"), payment_status))
    if user_id is not None:
        b = b.where(F.col("user_id") == F.lit(user_id))
    joined = b.select(
        "id", "user_id", "car_id", "code", "start_date", "end_date", "total", "status", "payment_status", "booked_at"
    ).join(cars.select(F.col("id").alias("car_id"), "brand", "model", "image"), "car_id")
    ranked = number_rows(joined, ["user_id"], _newest_booked(), "position")
    return ranked.select(
        "id", "user_id", "code", "brand", "model", "image", "start_date", "end_date", "total", "status",
        "payment_status", "position",
    )


# --- related cars -------------------------------------------------------------

def similar_cars(cars: DataFrame, k: int = 4) -> DataFrame:
    """For each car, the k lowest-id other available cars of its type.

    Only the k + 1 lowest available ids per type can be anyone's answer, so the
    candidate list has at most ``(k + 1) * types`` rows; each car then joins
    with the candidates of its type only, never with the whole type.
    """
    candidates = top_per_group(
        cars.where((F.col("status") == "available") & F.col("car_type").isNotNull()).select(
            "car_type", F.col("id").alias("similar_id")
        ),
        ["car_type"], [F.col("similar_id").asc()], k + 1, "_cand",
    ).drop("_cand")
    pairs = cars.where(F.col("car_type").isNotNull()).select(F.col("id").alias("car_id"), "car_type").join(
        candidates, "car_type"
    ).where(F.col("car_id") != F.col("similar_id"))
    return top_per_group(pairs, ["car_id"], [F.col("similar_id").asc()], k, "rank").select(
        "car_id", "similar_id", F.col("rank").cast("int")
    )

# --- SQL statements of the results above, used as independent checks ---
CATALOG_WHERE = """
status = 'available' AND car_type = 'suv' AND daily_rate BETWEEN 300000 AND 1000000
AND seats >= 5 AND (brand ILIKE '%ra%' OR model ILIKE '%ra%' OR plate ILIKE '%ra%')
"""

CATALOG_SEARCH_SQL = f"""
SELECT id, brand, model, plate, car_type, transmission, seats, daily_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY daily_rate, id) AS INTEGER) AS position
FROM cars WHERE {CATALOG_WHERE}
"""

CATALOG_PAGE_SQL = f"""
WITH m AS (
  SELECT id, brand, model, daily_rate,
         CAST(ROW_NUMBER() OVER (ORDER BY daily_rate, id) AS INTEGER) AS position,
         COUNT(*) OVER () AS total_matches
  FROM cars WHERE {CATALOG_WHERE})
SELECT id, brand, model, daily_rate, position, total_matches,
       CAST(CEIL(total_matches / 10.0) AS BIGINT) AS total_pages,
       (SELECT list_sort(list(DISTINCT car_type)) FROM cars
         WHERE status = 'available' AND car_type IS NOT NULL) AS car_types
FROM m WHERE position BETWEEN 11 AND 20
"""

CATALOG_SORTED_POPULAR_SQL = """
SELECT c.id, c.brand, c.model, c.daily_rate, c.created_at,
       (SELECT COUNT(*) FROM bookings b WHERE b.car_id = c.id AND b.payment_status = 'paid') AS paid_bookings,
       CAST(ROW_NUMBER() OVER (ORDER BY (SELECT COUNT(*) FROM bookings b
            WHERE b.car_id = c.id AND b.payment_status = 'paid') DESC, c.id) AS INTEGER) AS position
FROM cars c WHERE c.status = 'available'
"""

FLEET_SEARCH_SQL = """
SELECT id, brand, model, plate, status, daily_rate, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position
FROM cars
WHERE status = 'maintenance' AND (brand ILIKE '%b 1%' OR model ILIKE '%b 1%' OR plate ILIKE '%b 1%')
"""

USER_SEARCH_SQL = """
SELECT id, name, email, national_id, phone, role, status, created_at, last_login, photo,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position
FROM users
WHERE role = 'customer' AND status = 'active'
  AND (name ILIKE '%sa%' OR email ILIKE '%sa%' OR national_id ILIKE '%sa%' OR phone ILIKE '%sa%')
"""

BOOKING_MATCHES = """
SELECT b.id, b.code, u.name AS customer_name, u.email, c.brand, c.model, b.booked_at, b.total,
       b.status, b.payment_status
FROM bookings b JOIN users u ON u.id = b.user_id JOIN cars c ON c.id = b.car_id
WHERE b.payment_status = 'paid'
  AND CAST(b.booked_at AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND (u.name ILIKE '%ka%' OR u.email ILIKE '%ka%' OR c.brand ILIKE '%ka%'
       OR c.model ILIKE '%ka%' OR b.code ILIKE '%ka%')
"""

BOOKING_SEARCH_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY booked_at DESC NULLS LAST, id) AS INTEGER) AS position
FROM ({BOOKING_MATCHES})
"""

BOOKING_SEARCH_PAGE_SQL = f"""
SELECT id, code, position, total_matches, CAST(CEIL(total_matches / 10.0) AS BIGINT) AS total_pages
FROM (SELECT id, code,
             CAST(ROW_NUMBER() OVER (ORDER BY booked_at DESC NULLS LAST, id) AS INTEGER) AS position,
             COUNT(*) OVER () AS total_matches
      FROM ({BOOKING_MATCHES}))
WHERE position BETWEEN 21 AND 30
"""

CUSTOMER_BOOKINGS_SQL = """
SELECT b.id, b.user_id, b.code, c.brand, c.model, c.image, b.start_date, b.end_date, b.total,
       b.status, b.payment_status,
       CAST(ROW_NUMBER() OVER (PARTITION BY b.user_id ORDER BY b.booked_at DESC NULLS LAST, b.id) AS INTEGER) AS position
FROM bookings b JOIN cars c ON c.id = b.car_id
WHERE b.payment_status = 'pending'
"""

SIMILAR_CARS_SQL = """
SELECT car_id, similar_id, rank FROM (
  SELECT a.id AS car_id, o.id AS similar_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY a.id ORDER BY o.id) AS INTEGER) AS rank
  FROM cars a JOIN cars o ON o.car_type = a.car_type AND o.status = 'available' AND o.id <> a.id)
WHERE rank <= 4
"""
