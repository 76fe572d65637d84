"""Reference SQL (DuckDB) for the table toolkit jobs."""

TRIPS_SQL = "SELECT * FROM taxi_trips"

PAYMENTS_TWICE_SQL = "SELECT * FROM shop_payments UNION ALL SELECT * FROM shop_payments"

PAYMENTS_SQL = "SELECT * FROM shop_payments"

CUSTOMERS_SQL = "SELECT * FROM shop_customers"

ORDERS_SQL = "SELECT * FROM shop_orders"

FORECAST_SQL = "SELECT * FROM weather_forecast"

TRIPS_WITH_DATES_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM taxi_trips"""

TRIPS_WITH_PICKUP_DATE_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM taxi_trips"""

TRIPS_WIDENED_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       CAST(NULL AS INTEGER) AS pickup_zip, CAST(NULL AS INTEGER) AS dropoff_zip
FROM taxi_trips
UNION ALL SELECT * FROM taxi_trips"""
