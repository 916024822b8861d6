"""Edits of user accounts and sign-ins, applied in the order made.

An edit is refused whole if it lacks a required field or takes an email or national
id that somebody else has at that moment (see ``claims``). A sign-in counts only if
the account is active at that moment. The status then is the one last set by an
edit, switched as often as the account was toggled since, so running counts per user
give it without a replay.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.changes import ADMIN_FIELDS, PROFILE_FIELDS
from fleetlake.operators.claims import refused_claims
from fleetlake.operators.payments import apply_folded, fold_writes
from fleetlake.operators.ranking import running
from fleetlake.schemas import TS
from fleetlake.sources.storage import stored

RESULT = ["id", "name", "email", "national_id", "phone", "address", "birth_date", "role", "status", "photo", "last_login", "updated_at"]


@dataclass
class AccountChanges:
    """``changed``: the accounts with an accepted change. ``users``: all of them. ``refused``: seq and reason."""

    changed: DataFrame
    users: DataFrame
    refused: DataFrame


def toggled(status: Column, times: Column) -> Column:
    """A status after some toggles: active becomes inactive, anything else, null too, becomes active."""
    active = F.coalesce(status == "active", F.lit(False))
    return F.when(times == 0, status).when(active == (times % 2 == 0), "active").otherwise("inactive")


def _holdings(email: str, national_id: str) -> Column:
    return F.array_compact(F.array(F.concat(F.lit("email "), F.lower(email)), F.concat(F.lit("id "), F.col(national_id))))


def _checked(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Every change with its reason for refusal, as far as that doesn't depend on the account's status."""
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    action = F.col("action")
    missing = F.col("name").isNull() | ((action == "edit") & (F.col("email").isNull() | F.col("national_id").isNull()))
    reason = (
        F.when(F.col("known").isNull(), "unknown_user")
        .when(~F.coalesce(action.isin("profile", "edit", "toggle", "login"), F.lit(False)), "unknown_action")
        .when(action.isin("profile", "edit") & missing, "missing_field")
    )
    rows = stored(changes.join(known, "user_id", "left").withColumn("reason", reason).drop("known"), "account-changes")
    holder = lambda c: F.col(c).cast("string").alias("holder")
    taken = refused_claims(
        rows.where("action = 'edit' and reason is null").select("seq", holder("user_id"), _holdings("email", "national_id").alias("values")),
        users.select(holder("id"), _holdings("email", "national_id").alias("values")))
    by_email = F.exists("taken", lambda v: v.startswith("email "))
    taken = taken.select("seq", F.when(by_email, "email_taken").otherwise("national_id_taken").alias("taken"))
    return rows.join(taken, "seq", "left").withColumn("reason", F.coalesce("reason", "taken")).drop("taken")


def apply_account_changes(changes: DataFrame, users: DataFrame, as_of: dt.datetime) -> AccountChanges:
    """Applies profile edits, administrators' edits, status toggles and sign-ins to ``users``.

    Nulls in an edit overwrite, except for the photo, which is kept if none is given.
    A sign-in raises last_login and never lowers it.
    """
    checked = _checked(changes, users)
    edit, toggle, login = (F.col("action") == a for a in ("edit", "toggle", "login"))
    passed = running(checked.where("reason is null"), ["user_id"], ["seq"], sums={"toggles": toggle.cast("int")})
    set_to = F.struct("status", "toggles")
    passed = running(passed, ["user_id"], ["seq"], lasts={"last_set": F.when(edit, set_to)})
    own = users.select(F.col("id").alias("user_id"), F.struct(F.col("status"), F.lit(0).cast("long").alias("toggles")).alias("own"))
    passed = passed.join(own, "user_id").withColumn("last_set", F.coalesce("last_set", "own"))
    status = toggled(F.col("last_set.status"), F.col("toggles") - F.col("last_set.toggles"))
    idle = login & ~F.coalesce(status == "active", F.lit(False))
    passed = stored(passed.withColumn("reason", F.when(idle, "not_active")), "account-changes")

    done = passed.where("reason is null")
    wrote = edit | (F.col("action") == "profile")
    writes = {c: (wrote if c in PROFILE_FIELDS else edit, F.col(c)) for c in ADMIN_FIELDS if c != "status"}
    writes["photo"] = ((F.col("action") == "profile") & (F.col("photo") != ""), F.col("photo"))
    folded = fold_writes(done, "user_id", "seq", writes).withColumnRenamed("user_id", "id")
    states = done.groupBy(F.col("user_id").alias("id")).agg(
        F.max_by(set_to, F.when(edit, F.col("seq"))).alias("last_set"), F.count_if(toggle).alias("toggles"),
        F.max(F.when(login, F.col("changed_at"))).alias("login"))
    last_set = F.coalesce("last_set", F.struct(F.col("status"), F.lit(0).cast("long").alias("toggles")))
    changed = apply_folded(users, folded, "id", list(writes)).join(states, "id").withColumns({
        "status": toggled(last_set["status"], F.col("toggles") - last_set["toggles"]),
        "last_login": F.greatest("last_login", "login"), "updated_at": F.lit(as_of).cast(TS),
    })
    changed = stored(changed.select(*users.columns), "users")
    return AccountChanges(
        changed=changed.select(*RESULT),
        users=users.join(changed.select("id"), "id", "left_anti").unionByName(changed),
        refused=checked.where("reason is not null").select("seq", "reason").union(passed.where("reason is not null").select("seq", "reason")),
    )
