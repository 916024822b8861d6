"""The report views, stored functions and report procedures, callable from SQL.

``register_sql_reports`` puts the shop tables and the wide report views in
the session catalogue and defines SQL functions over them:

* scalar: ``booking_code_for(booked_at, id)``, ``user_total_spent(user_id)``,
  ``payment_status_of(code)``, ``car_is_free(car_id, start, end)``;
* table: ``daily_stats_on(date)`` (zeros for a date without bookings), ``monthly_revenue_report(year, month)``,
  ``payment_token_of(code)``, ``gateway_report_between(start, end)``.

All are SQL functions, so Catalyst inlines and optimizes them like any query;
a correlated call becomes a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import joins

VIEWS = {
    "booking_details_view": lambda t: joins.booking_details(t["bookings"], t["users"], t["cars"]),
    "successful_payments_view": lambda t: joins.successful_payments(t["bookings"], t["users"], t["cars"], t["payments"]),
    "gateway_transactions_view": lambda t: joins.gateway_transactions(t["bookings"], t["users"], t["cars"],
                                                                      t["gateway_logs"]),
    "gateway_report_view": lambda t: joins.gateway_report(t["bookings"], t["users"], t["cars"], t["gateway_logs"]),
    "chat_messages_view": lambda t: joins.chat_messages(t["messages"], t["users"]),
}

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION booking_code_for(booked_at TIMESTAMP_NTZ, id BIGINT)
       RETURNS STRING
       RETURN concat('RENT-', date_format(booked_at, 'yyyyMMdd'), '-', lpad(upper(hex(pmod(id, 16777216))), 6, '0'))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION user_total_spent(uid BIGINT)
       RETURNS DECIMAL(20,2)
       RETURN SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM bookings
              WHERE user_id = uid AND payment_status = 'paid'""",
    """CREATE OR REPLACE TEMPORARY FUNCTION payment_status_of(c STRING)
       RETURNS STRING
       RETURN SELECT coalesce(max(payment_status), 'not_found') FROM bookings WHERE lower(code) = lower(c)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION car_is_free(cid BIGINT, s DATE, e DATE)
       RETURNS BOOLEAN
       RETURN SELECT count(1) = 0 FROM bookings
              WHERE car_id = cid AND payment_status = 'paid' AND status IS NOT NULL
                AND status NOT IN ('cancelled', 'completed') AND start_date <= e AND end_date >= s""",
    """CREATE OR REPLACE TEMPORARY FUNCTION daily_stats_on(d DATE)
       RETURNS TABLE (total_orders BIGINT, total_customers BIGINT,
                      total_revenue DECIMAL(20,2), cars_rented BIGINT, pending_payments BIGINT,
                      failed_payments BIGINT)
       RETURN SELECT count(id), count(DISTINCT user_id),
                     CAST(coalesce(sum(CASE WHEN payment_status = 'paid' THEN total END), 0) AS DECIMAL(20,2)),
                     count(DISTINCT CASE WHEN payment_status = 'paid' THEN car_id END),
                     count_if(payment_status = 'pending'), count_if(payment_status = 'failed')
              FROM bookings WHERE to_date(booked_at) = d""",
    """CREATE OR REPLACE TEMPORARY FUNCTION monthly_revenue_report(y INT, m INT)
       RETURNS TABLE (day INT, order_count BIGINT, daily_revenue DECIMAL(20,2), successful_payments BIGINT,
                      pending_payments BIGINT, failed_payments BIGINT)
       RETURN SELECT dayofmonth(booked_at), count(1),
                     CAST(coalesce(sum(CASE WHEN payment_status = 'paid' THEN total END), 0) AS DECIMAL(20,2)),
                     count_if(payment_status = 'paid'), count_if(payment_status = 'pending'),
                     count_if(payment_status = 'failed')
              FROM bookings
              WHERE booked_at >= make_timestamp_ntz(y, m, 1, 0, 0, 0)
                AND booked_at < make_timestamp_ntz(y, m, 1, 0, 0, 0) + make_ym_interval(0, 1)
              GROUP BY dayofmonth(booked_at)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION payment_token_of(c STRING)
       RETURNS TABLE (code STRING, gateway_token STRING, payment_status STRING, total DECIMAL(10,2),
                      gateway_transaction_id STRING)
       RETURN SELECT code, gateway_token, payment_status, total, gateway_transaction_id FROM bookings
              WHERE code = c""",
    """CREATE OR REPLACE TEMPORARY FUNCTION gateway_report_between(s DATE, e DATE)
       RETURNS TABLE (code STRING, booked_at TIMESTAMP_NTZ, customer_name STRING, customer_email STRING, car_brand STRING,
                      car_model STRING, total DECIMAL(10,2), payment_status STRING, payment_type STRING, bank STRING,
                      gateway_transaction_id STRING, transaction_time TIMESTAMP_NTZ, settlement_time TIMESTAMP_NTZ,
                      log_status STRING, fraud_status STRING, notification_time TIMESTAMP_NTZ)
       RETURN SELECT * FROM gateway_report_view WHERE to_date(booked_at) BETWEEN s AND e""",
]


def register_sql_reports(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Registers tables, views and functions in the session; returns the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, build in VIEWS.items():
        build(tables).createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
    return [*tables, *VIEWS]
