"""Schema and table names the jobs write, per environment.

The trips tables are named after the feeds that fill them.
"""

from __future__ import annotations

# Trips pipeline: (layer schema, table)
BRONZE_TRIPS = ("bronze_nyctaxi", "trips")
BRONZE_FORECAST = ("bronze_accuweather", "forecast_daily_calendar_metric")
SILVER_TRIP_SUMMARY = ("silver", "nyctaxi_aggregate")

# Shop pipeline
SEED_SCHEMA = "bronze_seeds"
STAGING_SCHEMA = "silver"
MART_SCHEMA = "gold"
QUALITY_SCHEMA = "quality"
