"""Reference SQL (DuckDB) for the trips jobs, over views named after the raw tables."""

TRIP_DAILY_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date,
       count(*) AS trip_count,
       sum(trip_distance) AS total_trip_distance,
       sum(fare_amount) AS total_fare_amount
FROM taxi_trips GROUP BY 1, 2"""

TRIP_COPY_SQL = "SELECT * FROM taxi_trips"

FORECAST_COPY_SQL = "SELECT * FROM weather_forecast"

FARE_DISTANCE_FIT_SQL = """
SELECT count(*) AS rows_used,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       regr_slope(fare_amount, trip_distance) AS slope,
       regr_r2(fare_amount, trip_distance) AS r2
FROM taxi_trips
WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 500"""

TRIP_DATES_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM taxi_trips"""

TRIP_ZONE_SHARE_SQL = """
WITH per_zone AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_zip,
           count(*) AS trips, sum(fare_amount) AS total_fare
    FROM taxi_trips GROUP BY 1, 2
)
SELECT pickup_date, pickup_zip, trips, total_fare,
       trips / sum(trips) OVER (PARTITION BY pickup_date) AS trip_share
FROM per_zone"""
