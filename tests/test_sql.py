"""The SQL surface gives the same answers as the DataFrame jobs."""

import datetime as dt

from oracle import rows_of_spark
from fleetlake.plans import jobs, sql
from fleetlake.sources.tables import Tables


def _register(spark, root):
    t = Tables(spark, root)
    sql.register_sql_reports(spark, {n: t[n] for n in ("users", "cars", "bookings", "payments", "messages",
                                                      "gateway_logs")})
    return t


def test_views_and_tokens(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _register(spark, root)
    assert sorted(rows_of_spark(spark.sql("SELECT * FROM booking_details_view"))[1]) == sorted(
        rows_of_spark(jobs.booking_details(spark, root))[1])
    one = spark.sql("SELECT code FROM bookings LIMIT 1").first().code
    tok = spark.sql(f"SELECT * FROM payment_token_of('{one}')").collect()
    assert len(tok) == 1 and tok[0].code == one
    assert spark.sql("SELECT payment_status_of('no-such-code') AS s").first().s == "not_found"
