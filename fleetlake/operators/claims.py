"""Who may take a value that only one holder can have at a time.

Accounts hold an email and a national id, cars a plate. A change that takes a value
is refused whole if another one holds it at that moment; a change that goes through
also gives up what its holder had before. So whether one change is refused may
depend on an earlier one of somebody else, and so on.

Decisions are made for all changes at once and then checked against each other:
from the changes let through so far follows who held what at every moment, and from
that which changes must be refused. A decision is right as soon as those it depends
on are, so the passes end after as many as the longest such chain has links, mostly
a few. Values that nobody else wants take no part in this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.ranking import running
from fleetlake.sources.storage import stored


def _contested(claims: DataFrame, held: DataFrame) -> DataFrame:
    """Holders that want or have a value which another one wants or has."""
    wants = claims.select("holder", F.explode("values").alias("value")).union(held.select("holder", F.explode("values")))
    rivals = wants.groupBy("value").agg(F.min("holder").alias("a"), F.max("holder").alias("b")).where("a != b").select("value")
    return wants.join(rivals, "value", "left_semi").select("holder").distinct()


def refused_claims(claims: DataFrame, held: DataFrame) -> DataFrame:
    """Claims refused because another holder has one of their values: seq and those values, ``taken``.

    ``claims`` has a unique seq that isn't negative, holder and values, an array of
    what the holder has from then on; an empty one gives everything up. ``held`` has
    the holder and values at the start. Arrays hold no nulls and no value twice.
    """
    contested = _contested(claims, held)
    none = F.array().cast("array<string>")
    rows = claims.select("seq", "holder", "values").union(held.select(F.lit(-1).cast("long"), "holder", "values"))
    # The first guess: what others have at the start stays taken.
    owners = held.select("holder", F.explode("values").alias("value")).groupBy("value").agg(F.min("holder").alias("a"), F.max("holder").alias("b"))
    taken = claims.select("seq", "holder", F.explode("values").alias("value")).join(owners, "value").where("holder != a or holder != b")
    taken = taken.groupBy("seq").agg(F.sort_array(F.collect_set("value")).alias("taken"))
    rows = stored(rows.join(contested, "holder", "left_semi").join(taken, "seq", "left").withColumn("taken", F.coalesce("taken", none)), "claims")
    while True:
        through = F.when(F.size("taken") == 0, F.col("values"))
        moments = running(rows, ["holder"], ["seq"], lasts={"had": through}).withColumn("had", F.coalesce("had", none))
        goes = F.size("taken") == 0
        event = lambda values, kind, more, own: F.transform(
            values, lambda v: F.struct(v.alias("value"), F.lit(kind).alias("kind"), F.lit(more).alias("more"), own(v).alias("own")))
        events = moments.select("seq", F.explode(F.concat(
            event(F.col("values"), 0, 0, lambda v: F.array_contains("had", v).cast("int")),
            event(F.when(goes, F.col("had")).otherwise(none), 1, -1, lambda v: F.lit(0)),
            event(F.when(goes, F.col("values")).otherwise(none), 2, 1, lambda v: F.lit(0)))).alias("e")).select("seq", "e.*")
        # At the start all values are held at once, by several holders if the data are so.
        start = events.where("seq < 0").groupBy("value").agg(F.sum("more").alias("more")).select(
            F.lit(-1).cast("long").alias("seq"), "value", F.lit(2).alias("kind"), "more", F.lit(0).alias("own"))
        held_then = running(start.unionByName(events.where("seq >= 0")), ["value"], ["seq", "kind"], sums={"holders": F.col("more")})
        taken = held_then.where("kind = 0 and holders > own").groupBy("seq").agg(F.sort_array(F.collect_set("value")).alias("now"))
        rows = stored(rows.join(taken, "seq", "left").select(
            "seq", "holder", "values", F.coalesce("now", none).alias("taken"), F.col("taken").alias("before")), "claims")
        if rows.where("taken != before").isEmpty():
            return rows.where("size(taken) > 0").select("seq", "taken")
        rows = rows.drop("before")
