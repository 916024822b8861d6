"""Monthly revenue and the payment ledger, as the accounts need them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.status import OK_STATUSES
from fleetlake.schemas import TOTAL

#: Exact enough that shares of a total add up to it again.
_SHARE = "decimal(38,14)"


def _rupiah(amount: Column) -> Column:
    """Whole rupiah; the first rounding takes back what the shares of a total lost."""
    return F.round(F.round(amount, 6), 0).cast("double")


def earned_revenue(bookings: DataFrame) -> DataFrame:
    """Per month: revenue booked, revenue earned by the rental days in it, and the balance still to be earned.

    A rental earns its total in equal parts per day. Its first and last month get their
    days; for the months between, it raises the daily revenue from one month on and
    lowers it again, so a long rental costs no more than a short one. What is left
    are sums per month, which follow each other in one window.
    """
    paid = bookings.where((F.col("payment_status") == "paid") & F.col("booked_at").isNotNull())
    first, last = F.col("start_date"), F.greatest("start_date", "end_date")
    daily = (F.col("total").cast("decimal(24,14)") / (F.datediff(last, first) + 1)).cast(_SHARE)
    month, zero = lambda day: F.trunc(day, "month"), F.lit(0).cast(_SHARE)
    one = month(first) == month(last)

    def entry(at: Column, booked: Column = zero, earned: Column = zero, rate: Column = zero, rentals: int = 0) -> Column:
        return F.struct(at.alias("month"), booked.cast(_SHARE).alias("booked"), earned.cast(_SHARE).alias("earned"), rate.cast(_SHARE).alias("rate"),
                        F.lit(rentals).alias("rentals"))

    several = F.array(
        entry(month(first), earned=daily * (F.datediff(F.last_day(first), first) + 1)), entry(month(last), earned=daily * F.dayofmonth(last)),
        entry(F.add_months(month(first), 1), rate=daily, rentals=1), entry(month(last), rate=-daily, rentals=-1))
    entries = F.concat(F.array(entry(month("booked_at"), booked=F.col("total"))), F.when(one, F.array(entry(month(first), earned=F.col("total")))).otherwise(several))
    sums = paid.select(F.inline(entries)).groupBy("month").agg(
        *(F.sum(c).cast(_SHARE).alias(c) for c in ("booked", "earned", "rate")), F.sum("rentals").alias("rentals"),
        F.count_if((F.col("booked") != 0) | (F.col("earned") != 0)).alias("entries"))
    calendar = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    in_order = Window.orderBy("month")
    months = calendar.join(sums, "month", "left").fillna(0, ["booked", "earned", "rate", "rentals", "entries"])
    months = months.withColumns({c: F.sum(c).over(in_order).cast(t) for c, t in (("rate", _SHARE), ("rentals", "long"))})
    months = months.withColumn("earned", (F.col("earned") + F.col("rate") * F.dayofmonth(F.last_day("month"))).cast(_SHARE))
    balance = F.sum("booked").over(in_order) - F.sum("earned").over(in_order)
    return months.withColumn("balance", balance).where("entries > 0 or rentals > 0").select(
        "month", _rupiah(F.col("booked")).alias("booked_revenue"), _rupiah(F.col("earned")).alias("earned_revenue"), _rupiah(F.col("balance")).alias("unearned"))


def ledger_reconciliation(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings whose paid total differs from the money in the ledger, with the first problem that applies."""
    received = payments.where(F.col("status").isin("success", *OK_STATUSES)).groupBy("booking_id").agg(
        F.count("*").alias("entries"), F.sum("amount").cast(TOTAL).alias("received"))
    paid = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    known = bookings.select(F.col("id").alias("booking_id"), paid.alias("paid"), F.when(paid, F.col("total")).otherwise(0).cast(TOTAL).alias("expected"))
    rows = known.join(received, "booking_id", "full").withColumns({
        "entries": F.coalesce("entries", F.lit(0)), "received": F.coalesce("received", F.lit(0).cast(TOTAL)), "expected": F.coalesce("expected", F.lit(0).cast(TOTAL))})
    got = F.col("entries") > 0
    problem = (
        F.when(F.col("paid").isNull(), "unknown_booking").when(got & ~F.col("paid"), "not_paid").when(~got & F.col("paid"), "missing")
        .when(F.col("entries") > 1, "duplicate").when(got & (F.col("received") != F.col("expected")), "amount"))
    return rows.withColumn("problem", problem).where("problem is not null").select(
        "booking_id", "problem", "entries", "expected", "received", (F.col("received") - F.col("expected")).cast(TOTAL).alias("difference"))
