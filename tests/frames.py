"""Small shop-table frames built inside tests; omitted columns are null."""

from fleetlake.schemas import TABLES


def frame(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
