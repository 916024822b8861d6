"""Groups of records that belong together through shared values, directly or in a chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import digits_only, strip_blank
from fleetlake.operators.quality import NATIONAL_ID_DIGITS
from fleetlake.sources import storage


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())


def _hooked(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hangs every neighbour of a node on the smallest value next to that node.

    ``edges`` has node > root. Neighbours on one side only are moved: the larger
    ones with all neighbours' minimum, or the smaller ones with their own.
    """
    both = edges if smaller_only else edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = storage.stored(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "links")
    moved = both.join(least, "node")
    if smaller_only:
        moved = moved.select(F.col("root").alias("node"), F.col("least").alias("root")).unionAll(
            least.select("node", F.col("least").alias("root")))
    else:
        moved = moved.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node > root").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of one ordered type; nulls and loops are ignored.
    Returns node, root for every node that isn't itself the smallest of its
    component. Alternating hooking steps halve the distance to the root, so the
    number of passes grows with the logarithm of the longest chain. Every pass
    is a grouping and a join on nodes; a node with very many neighbours is
    reduced before the shuffle and split by Spark's skew handling, which needs
    the minima as a table of their own. Only a count
    and a checksum of each pass reach the driver.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    now = storage.stored(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = _state(now)
    while state[0]:
        now = storage.stored(_hooked(_hooked(now, False), True), "links")
        before, state = state, _state(now)
        if state == before:
            break
    return now


def _shared_values(email: str, national_id: str, phone: str) -> Column:
    """What links an account to others: email, the first 16 digits of the national id, and the phone without country code."""
    values = {
        "email ": F.lower(strip_blank(F.col(email))), "id ": digits_only(F.col(national_id), NATIONAL_ID_DIGITS),
        "phone ": F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^62", "0"),
    }
    return F.array_compact(F.array(*(F.when(v != "", F.concat(F.lit(kind), v)) for kind, v in values.items())))


def linked_accounts(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Users and sign-ups that share an email, national id or phone with others, in groups.

    Every record is linked to the first one with the same value, not to all of them,
    so a phone number that very many share costs no more than others. A group is named
    after its first record, users before sign-ups. ``banned`` tells whether one of its
    users is.
    """
    record = lambda kind, key: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id")).alias("node")
    values = F.explode(_shared_values("email", "national_id", "phone")).alias("value")
    shared = users.select(record(0, "id"), values).union(signups.select(record(1, "seq"), values))
    first = shared.groupBy("value").agg(F.min("node").alias("root"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = components(shared.join(first, "value").select("node", "root"))
    members = storage.stored(found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()), "linked-accounts")
    banned = users.where("status = 'banned'").select(record(0, "id"), F.lit(True).alias("is_banned"))
    groups = members.join(banned, "node", "left").groupBy("root").agg(
        F.count("*").alias("group_size"), F.coalesce(F.bool_or("is_banned"), F.lit(False)).alias("banned"))
    source = lambda c: F.when(F.col(f"{c}.kind") == 0, "user").otherwise("signup")
    return members.join(groups, "root").select(
        source("node").alias("source"), F.col("node.id").alias("record_id"), F.concat_ws(":", source("root"), F.col("root.id")).alias("group_id"),
        "group_size", "banned")
