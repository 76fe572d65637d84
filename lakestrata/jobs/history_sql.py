"""Reference SQL (DuckDB) for the jobs over versions, over views named after the raw tables."""

TRIPS_FROM_FEED_SQL = """
SELECT * EXCLUDE (voided, place) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS place FROM trip_feed)
WHERE place = 1 AND NOT voided"""

TRIP_VERSION_PERIODS_SQL = """
WITH messages AS (SELECT DISTINCT * FROM trip_feed),
marked AS (
    SELECT *, row(tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip) AS now,
           lag(now) OVER trip AS before, coalesce(lag(voided) OVER trip, true) AS closed
    FROM messages WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at)),
changes AS (
    SELECT *, lead(received_at) OVER (PARTITION BY trip_id ORDER BY received_at) AS valid_to
    FROM marked WHERE voided != closed OR (NOT voided AND now IS DISTINCT FROM before))
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       received_at AS valid_from, valid_to
FROM changes WHERE NOT voided"""

TRIPS_AS_REPORTED_SQL = """
WITH reports AS (SELECT DISTINCT received_at::DATE AS report_date FROM trip_feed),
known AS (
    SELECT report_date, trip_id, arg_max(voided, received_at) AS voided,
           arg_max(tpep_pickup_datetime, received_at)::DATE AS pickup_date,
           max_by(row(fare_amount), received_at) AS fare
    FROM reports JOIN trip_feed ON received_at::DATE <= report_date GROUP BY ALL)
SELECT report_date, pickup_date, count(*) AS trip_count, sum(fare[1]) AS total_fare_amount
FROM known WHERE NOT voided GROUP BY ALL"""

TRIPS_WITH_FORECAST_SQL = """
WITH here AS (
    SELECT DISTINCT forecast_date, issued_at, temperature_avg, precipitation_mm, condition_text
    FROM weather_forecast WHERE location_key = (SELECT min(location_key) FROM weather_forecast)),
trips AS (SELECT *, row_number() OVER () AS trip FROM taxi_trips)
SELECT * EXCLUDE (trip, forecast_date, place) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip ORDER BY issued_at DESC NULLS LAST) AS place
    FROM trips LEFT JOIN here
      ON forecast_date = tpep_pickup_datetime::DATE AND issued_at <= tpep_pickup_datetime)
WHERE place = 1"""

TRIP_WEATHER_DAILY_SQL = """
WITH here AS (
    SELECT forecast_date, temperature_avg, precipitation_mm, condition_text,
           row_number() OVER (PARTITION BY forecast_date ORDER BY issued_at DESC) AS place
    FROM weather_forecast WHERE location_key = (SELECT min(location_key) FROM weather_forecast))
SELECT d.*, temperature_avg, precipitation_mm, condition_text
FROM (SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_fare_amount
      FROM taxi_trips GROUP BY 1) d
LEFT JOIN here ON forecast_date = pickup_date AND place = 1"""

FORECAST_REVISION_BY_LEAD_SQL = """
WITH versions AS (
    SELECT DISTINCT location_key, forecast_date, issued_at, temperature_avg, precipitation_mm FROM weather_forecast),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY location_key, forecast_date ORDER BY issued_at DESC) AS place FROM versions)
SELECT (e.forecast_date - e.issued_at::DATE)::INT AS lead_days, count(*) AS versions,
       avg(abs(e.temperature_avg - l.temperature_avg)) AS mean_temperature_change,
       count(*) FILTER ((e.precipitation_mm > 0) != (l.precipitation_mm > 0)) AS rain_changed
FROM placed e JOIN placed l USING (location_key, forecast_date)
WHERE e.place > 1 AND l.place = 1 GROUP BY 1"""

FORECAST_VERSION_HISTORY_SQL = """
SELECT location_key, forecast_date, count(DISTINCT issued_at) AS versions,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at,
       max(temperature_min) - min(temperature_min) AS temperature_min_spread,
       max(temperature_max) - min(temperature_max) AS temperature_max_spread,
       max(temperature_avg) - min(temperature_avg) AS temperature_avg_spread
FROM weather_forecast GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', order_date) AS m FROM shop_orders WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(m) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m)::INT AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(*) AS active_customers
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, m"""

ACTIVE_CUSTOMERS_EXACT_SQL = """
SELECT d.order_date,
       count(DISTINCT user_id) FILTER (o.order_date > d.order_date - 7) AS customers_7d,
       count(DISTINCT user_id) FILTER (o.order_date > d.order_date - 30) AS customers_30d,
       count(DISTINCT user_id) AS customers_365d
FROM (SELECT DISTINCT order_date FROM shop_orders) d
JOIN shop_orders o ON o.order_date <= d.order_date AND o.order_date > d.order_date - 365
GROUP BY 1"""
