"""Typed load of the seven shop tables into a clean snapshot and a quarantine.

A row is quarantined when a required column is null or when its id occurs
more than once in its table (every copy goes).  Everything else loads
unchanged.  Duplicate ids are found with a partial aggregate per id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import REQUIRED, SHOP_TABLES
from fleetlake.sources.storage import write_snapshot
from fleetlake.sources.tables import read_table


def _reasons(name: str, df: DataFrame) -> DataFrame:
    repeated = df.groupBy("id").count().where(F.col("count") > 1).select("id", F.lit(True).alias("_dup"))
    flagged = df.join(repeated, "id", "left")
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in REQUIRED[name]]
    reason = F.coalesce(*missing, F.when(F.col("_dup"), F.lit("duplicate_id")))
    return flagged.withColumn("_reason", reason).drop("_dup")


@dataclass
class LoadedTable:
    clean: DataFrame
    quarantine: DataFrame


def split_table(name: str, df: DataFrame) -> LoadedTable:
    r = _reasons(name, df)
    clean = r.where(F.col("_reason").isNull()).drop("_reason").select(*df.columns)
    quarantine = r.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), "id", F.col("_reason").alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("row"),
    )
    return LoadedTable(clean, quarantine)


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows read, loaded and quarantined."""
    parts = []
    for name in SHOP_TABLES:
        r = _reasons(name, tables[name])
        parts.append(r.agg(
            F.count(F.lit(1)).cast("long").alias("rows_read"),
            F.count_if(F.col("_reason").isNull()).cast("long").alias("rows_loaded"),
            F.count_if(F.col("_reason").isNotNull()).cast("long").alias("rows_quarantined"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined"))
    return reduce(DataFrame.unionByName, parts)


LOAD_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
    f"COUNT(*) FILTER (WHERE NOT bad) AS rows_loaded, COUNT(*) FILTER (WHERE bad) AS rows_quarantined "
    f"FROM (SELECT ({' OR '.join(f'{c} IS NULL' for c in REQUIRED[name])} "
    f"OR id IN (SELECT id FROM {name} GROUP BY id HAVING COUNT(*) > 1)) AS bad FROM {name})"
    for name in SHOP_TABLES
)


def read_shop_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in SHOP_TABLES}


def load_tables(spark: SparkSession, source_root: str, target_root: str) -> tuple[str, DataFrame]:
    """Writes the clean snapshot (one dataset per table plus ``quarantine``) and publishes it.

    Returns the snapshot folder and the summary.  The same input gives the same
    snapshot contents.
    """
    tables = read_shop_tables(spark, source_root)
    out, quarantines = {}, []
    for name in SHOP_TABLES:
        part = split_table(name, tables[name])
        out[name] = part.clean
        quarantines.append(part.quarantine)
    out["quarantine"] = reduce(DataFrame.unionByName, quarantines)
    folder = write_snapshot(out, target_root)
    return folder, load_summary(tables)
