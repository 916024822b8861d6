"""Date and time parsing for typed-in and gateway-sent values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.text import full_match


def parse_ymd(text: Column) -> Column:
    """A ``yyyy-M-d`` calendar date, else null (impossible dates included)."""
    return F.when(
        full_match(text, r"\d{4}-\d{1,2}-\d{1,2}"), F.try_to_date(text, "yyyy-M-d")
    )


_GATEWAY_TIME = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,9})?\z"


def parse_gateway_time(text: Column) -> Column:
    """``yyyy-M-d H:m:s`` with an optional fraction, rounded half up to the second.

    Returns a ``timestamp_ntz`` or null when the text does not parse.
    """
    parts = [F.regexp_extract(text, _GATEWAY_TIME, i) for i in range(1, 8)]
    matched = text.rlike(_GATEWAY_TIME)
    y, mo, d, h, mi, s, frac = parts
    base = F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int")
    )
    round_up = F.coalesce(F.concat(F.lit("0"), frac).cast("double") >= 0.5, F.lit(False))
    rounded = F.when(round_up, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    return F.when(matched, rounded)
