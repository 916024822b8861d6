"""Status vocabularies of bookings, payments and gateway notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gateway transaction statuses, grouped by what they do to a booking.
OK_STATUSES = ["settlement", "capture"]
WAIT_STATUSES = ["pending"]
BAD_STATUSES = ["deny", "cancel", "expire", "failure"]

# Booking statuses after which a booking no longer holds its car.
TERMINAL_STATUSES = ["cancelled", "completed"]


def is_ok(status: Column) -> Column:
    return status.isin(*OK_STATUSES)


def is_wait(status: Column) -> Column:
    return status.isin(*WAIT_STATUSES)


def is_bad(status: Column) -> Column:
    return status.isin(*BAD_STATUSES)


def is_terminal(status: Column) -> Column:
    """True for cancelled and completed; a null status counts as non-terminal."""
    return F.coalesce(status.isin(*TERMINAL_STATUSES), F.lit(False))


def same_code(a: Column, b: Column) -> Column:
    """Booking codes compare ignoring case; surrounding spaces still count."""
    return F.lower(a) == F.lower(b)
