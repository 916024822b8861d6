"""Jobs paired with the SQL that states their result, checked over DuckDB."""

import datetime as dt

CATALOG = dict(car_type="suv", min_rate=300000, max_rate=1000000, min_seats=5, search="ra")
BOOKINGS = dict(payment_status="paid", start=dt.date(2024, 3, 1), end=dt.date(2024, 3, 31), search="ka")

from fleetlake.operators import search

from fleetlake.operators import payments


def _nightly(sql: str) -> str:
    return sql.replace("{today}", "2025-01-01").replace("{as_of}", "2025-01-01 00:05:00")

from fleetlake.operators import changes
