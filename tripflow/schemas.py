"""Explicit schemas for all datasets read from storage.

They avoid schema inference from file footers, widen 32-bit ids on read and keep empty tables readable.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TIME = TimestampNTZType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_string_column(schema: StructType, column: str) -> StructType:
    """Return a copy of ``schema`` with a string column appended."""
    return _build_schema(schema, **{column: _TEXT})


# Inputs
TRIP = _build_schema(
    tpep_pickup_datetime=_TIME,
    tpep_dropoff_datetime=_TIME,
    pulocationid=_LONG,
    dolocationid=_LONG,
    trip_distance=_DOUBLE,
    fare_amount=_DOUBLE,
)
RAW_TRIPS = _build_schema(_build_schema(source_file=_TEXT), TRIP)
WEATHER_PAYLOADS = _build_schema(payload_id=_LONG, fetched_at=_TIME, body=_TEXT)
ZONE_LOOKUP = _build_schema(
    locationid=_LONG, borough=_TEXT, zone=_TEXT, service_zone=_TEXT
)
ZONE_FILES = _build_schema(file_id=_LONG, body=_TEXT)
SCORE_REQUESTS = _build_schema(
    request_id=_LONG,
    pickup_date=_TEXT,
    pickup_hour=_LONG,
    location_id=_LONG,
    temperature=_DOUBLE,
    precipitation=_DOUBLE,
    weathercode=_DOUBLE,
)

# Stages
READING = _build_schema(
    temperature_2m=_DOUBLE, precipitation=_DOUBLE, weathercode=_LONG
)
INGESTED_TRIPS = _build_schema(TRIP, month=_TEXT)
CLEANED_TRIPS = _build_schema(
    INGESTED_TRIPS,
    trip_duration=_DOUBLE,
    pickup_hour=_LONG,
    time_category=_TEXT,
    trip_category=_TEXT,
)
ENRICHED_TRIPS = _build_schema(
    CLEANED_TRIPS, _build_schema(taxi_date=_TEXT, taxi_hour=_LONG), READING
)
HOURLY_WEATHER = _build_schema(
    _build_schema(datetime=_TIME), READING, weather_date=_TEXT, weather_hour=_LONG
)
TRIP_HOURS = _build_schema(
    pickup_date=_TEXT, pickup_hour=_LONG, month=_TEXT, trips=_LONG
)
ZONE_HOURS = _build_schema(TRIP_HOURS, READING, pulocationid=_LONG)

# Star schema
STAR = {
    "dim_time": _build_schema(
        time_id=_LONG, pickup_date=_TEXT, pickup_hour=_LONG, time_category=_TEXT
    ),
    "dim_location": _build_schema(
        location_id=_LONG, borough=_TEXT, zone_name=_TEXT, service_zone=_TEXT
    ),
    "fact_weather": _build_schema(
        pickup_date=_TEXT,
        pickup_hour=_LONG,
        temperature=_DOUBLE,
        precipitation=_DOUBLE,
        weathercode=_LONG,
    ),
    "fact_taxi_trip": _build_schema(
        tpep_pickup_datetime=_TIME,
        tpep_dropoff_datetime=_TIME,
        pickup_date=_TEXT,
        pickup_hour=_LONG,
        pulocationid=_LONG,
        dolocationid=_LONG,
        trip_distance=_DOUBLE,
        fare_amount=_DOUBLE,
        trip_duration=_DOUBLE,
        trip_category=_TEXT,
    ),
}

# Aggregates and incrementally maintained tables
ZONE_TOTALS = _build_schema(pulocationid=_LONG, total_trip=_LONG)
BOROUGH_TOTALS = _build_schema(borough=_TEXT, total_trip=_LONG)
DAILY_BOROUGH_TOTALS = _build_schema(_build_schema(pickup_date=_TEXT), BOROUGH_TOTALS)
ZONE_HOUR_COUNTS = _build_schema(
    pickup_date=_TEXT, pickup_hour=_LONG, location_id=_LONG, total_demand=_LONG
)
CURRENT_WEATHER = _build_schema(
    _build_schema(weather_date=_TEXT, weather_hour=_LONG),
    READING,
    payload_id=_LONG,
    fetched_at=_TIME,
    file_name=_TEXT,
    position=_LONG,
    weather_month=_TEXT,
)
EXPORTED_PREDICTIONS = _build_schema(ZONE_HOUR_COUNTS, predicted_demand=_TEXT)
ANSWERS = _build_schema(request_id=_LONG, day_of_week=_LONG, predicted_demand=_DOUBLE)

# Column names shared across operators
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP_COLUMNS = tuple(TRIP.names)
MEASURES = tuple(READING.names)
ROUTE = ("pulocationid", "dolocationid")
HOUR = ("pickup_date", "pickup_hour")
ZONE_HOUR = (*HOUR, "location_id")
WEATHER_HOUR = ("weather_date", "weather_hour")
