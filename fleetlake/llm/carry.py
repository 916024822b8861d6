"""Lets operators take tables with any further columns, whatever their names.

An operator works on a few columns of its own. The others travel in one struct
column, where their names can't clash with those the operator adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def packed(df: DataFrame, **own: str) -> DataFrame:
    """The columns named in ``own`` cast to their given types, and all others in the struct ``row``."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in own]
    columns = [F.col(f"`{c}`").cast(kind).alias(c) for c, kind in own.items()]
    return df.select(F.struct(*(others or [F.lit(None).cast("int").alias("none")])).alias(ROW), *columns)


def unpacked(columns: list[str], **changed: Column) -> list[Column]:
    """Select list that restores ``columns``, those in ``changed`` from the given expressions."""
    return [changed[c].alias(c) if c in changed else F.col(f"{ROW}.`{c}`").alias(c) for c in columns]
