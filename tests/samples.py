"""Test data builders. All trips, readings, zones and requests are synthetic, including the malformed ones."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow import schemas
from tripflow.model.features import FEATURES
from tripflow.model.settings import ModelSettings
from tripflow.operators.cleaning import valid_trips
from tripflow.operators.weather import hourly_weather
from tripflow.sources.weather import parse_payloads, readings

NAN, INFINITY = float("nan"), float("inf")
SMALL_MODEL = ModelSettings(trees=4, max_depth=4)

TABLES = {
    "raw_trips": to_arrow_schema(schemas.RAW_TRIPS),
    "reissued_trips": to_arrow_schema(schemas.RAW_TRIPS),
    "weather_payloads": to_arrow_schema(schemas.WEATHER_PAYLOADS),
    "zone_lookup": to_arrow_schema(schemas.ZONE_LOOKUP),
    "zone_files": to_arrow_schema(schemas.ZONE_FILES),
    "score_requests": to_arrow_schema(schemas.SCORE_REQUESTS),
    "score_scenarios": pa.schema(
        dict.fromkeys(reversed(FEATURES), pa.float64())
        | {
            "day_of_week": pa.int64(),
            "pickup_date": pa.string(),
            "scenario_id": pa.int64(),
        }
    ),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip_file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def make_trip(
    pickup="2025-01-06 08:10",
    seconds=600,
    origin=1,
    destination=2,
    miles=2.0,
    fare=10.0,
    month="2025-01",
    **overrides,
) -> dict:
    """Build a raw trip row. The defaults produce a valid trip."""
    pickup_time = at(pickup) if isinstance(pickup, str) else pickup
    row = {
        "source_file": trip_file_name(month),
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "pulocationid": origin,
        "dolocationid": destination,
        "trip_distance": miles,
        "fare_amount": fare,
    }
    return row | overrides


def make_weather_body(*hourly_readings: tuple) -> str:
    """Build a weather API response body from ``(time, temperature, precipitation, code)`` readings."""
    field_names = ("time", *schemas.MEASURES)
    return json.dumps(
        {
            "elevation": 9.0,
            "hourly": {
                name: [reading[i] for reading in hourly_readings]
                for i, name in enumerate(field_names)
            },
        }
    )


def make_weather_payload(
    payload_id: int, fetched_at: str, *hourly_readings: tuple, **overrides
) -> dict:
    return {
        "payload_id": payload_id,
        "fetched_at": at(fetched_at),
        "body": make_weather_body(*hourly_readings),
    } | overrides


def make_zone(locationid, borough, name="Market", service_zone="Core") -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone": name,
        "service_zone": service_zone,
    }


def make_score_request(request_id: int, pickup_date="2025-01-06", **overrides) -> dict:
    defaults = {
        "pickup_hour": 8,
        "location_id": 1,
        "temperature": 4.0,
        "precipitation": 0.0,
        "weathercode": 1.0,
    }
    return {"request_id": request_id, "pickup_date": pickup_date} | defaults | overrides


def create_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, TABLES[table]), getattr(schemas, table.upper())
    )


def cleaned(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return valid_trips(create_input_df(spark, "raw_trips", rows))


def create_weather_df(spark: SparkSession, *hourly_readings: tuple) -> DataFrame:
    """Create an hourly weather DataFrame from the given readings."""
    payloads_df = create_input_df(
        spark,
        "weather_payloads",
        [make_weather_payload(1, "2025-07-01", *hourly_readings)],
    )
    return hourly_weather(readings(parse_payloads(payloads_df)))


def write_table(
    path: Path, table: str, rows: list[dict], without: tuple[str, ...] = ()
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, TABLES[table]).drop_columns(list(without)), path
    )
    return path


def land_trips(
    folder: Path, month: str, rows: list[dict], without: tuple[str, ...] = ()
) -> Path:
    """Write a raw monthly trip file. As in real deliveries, only the file name identifies the source file."""
    return write_table(
        folder / trip_file_name(month), "raw_trips", rows, ("source_file", *without)
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables; those not given are empty."""
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    raw_trips = _make_edge_case_trips(
        rng,
        ["2024-12", "2025-01", "2025-02", "2025-03", "2025-03_late", "2025-04"],
        600,
    )
    february_trips = [
        row for row in raw_trips if row["source_file"] == trip_file_name("2025-02")
    ]
    null_fare_trips = [
        row | {"fare_amount": None}
        for row in _make_edge_case_trips(rng, ["2025-04"], 10)
    ]
    return {
        "raw_trips": raw_trips,
        "reissued_trips": february_trips[::2]
        + null_fare_trips
        + _make_edge_case_trips(rng, ["2025-02", "2025-07", "2025-01 b"], 60),
        "weather_payloads": _make_edge_case_payloads(rng),
        "zone_lookup": [
            make_zone(1, "North"),
            make_zone(1, "North"),
            make_zone(2, "north ", 'The "Old", Quay'),
            make_zone(3, "N/A", "None", ""),
            make_zone(4, "North", "Line\nbreak \\"),
            make_zone(4, "Caf\u00e9"),
            make_zone(5, "Cafe\u0301", " NA", "N/a"),
            make_zone(77, "Unvisited"),
            make_zone(None, None, None, None),
        ],
        "zone_files": [
            {
                "file_id": 2,
                "body": "id,b,z,s\n1,North,Market,Core\n2,north ,Quay,Core\n3,NA,,\n5,South\n6,East\nx,y",
            },
            {"file_id": 1, "body": None},
        ],
        "score_requests": [
            make_score_request(
                2**40 + i,
                rng.choice(
                    [
                        "2025-01-06",
                        "2024-02-29",
                        "2025-02-29",
                        "2025-1-6",
                        " 2025-01-06",
                        "",
                        "soon",
                        None,
                    ]
                ),
                pickup_hour=rng.choice([0, 8, 24, None]),
                location_id=rng.choice([1, 2, 999, None]),
                temperature=rng.choice([-3.5, NAN, INFINITY, None]),
                weathercode=rng.choice([0.0, 61.0, NAN]),
            )
            for i in range(60)
        ],
        "score_scenarios": [
            {"scenario_id": 0},
            make_score_request(
                0, "2025-01-06", scenario_id=1, day_of_week=5, temperature=NAN
            ),
            make_score_request(
                0, "2025-01-06", scenario_id=2, day_of_week=None, location_id=999
            ),
            make_score_request(
                0, "soon", scenario_id=2**40, day_of_week=9, pickup_hour=24
            ),
        ],
    }


# Dates around the Unix epoch, a leap day, month and year boundaries, and both daylight saving transitions.
_EDGE_CASE_DAYS = """
    1969-12-31 2024-02-29 2024-11-03 2024-12-31 2025-01-01 2025-01-08 2025-01-31 2025-02-01 2025-03-02
    2025-03-09 2025-03-31 2025-04-01 2025-04-06 2025-04-08 2088-01-01
""".split()
_EDGE_CASE_HOURS = [0, 1, 2, 4, 5, 11, 12, 17, 18, 23]


def _make_edge_case_trips(
    rng: random.Random, months: list[str], count: int
) -> list[dict]:
    rows = []
    for _ in range(count):
        offset_seconds = rng.choice([0, 0.9, 1800, 3000, 3599.999999])
        row = make_trip(
            at(rng.choice(_EDGE_CASE_DAYS))
            + timedelta(hours=rng.choice(_EDGE_CASE_HOURS), seconds=offset_seconds),
            rng.choice(
                [
                    -60,
                    0,
                    0.2,
                    1,
                    600,
                    600,
                    600,
                    1800,
                    3600,
                    4801,
                    18_000,
                    18_000.5,
                    18_001,
                ]
            ),
            rng.choice([-1, 0, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 2**40]),
            rng.choice([0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9]),
            rng.choice(
                [-0.0, 0.01, 1.0, 1.0, 2.99, 3.0, 5.5, 9.99, 10.0, 250_000.0, NAN]
            ),
            rng.choice([0.0, 0.01, 7.5, 7.5, 12.0, 12.0, 30.25, 52.0, 860_000.0, NAN]),
            rng.choice(months),
        )
        if rng.random() < 0.08:
            row[rng.choice(schemas.TRIP_COLUMNS)] = None
        rows.append(row)
        while rng.random() < 0.25:
            sign = rng.choice([1, 1, -1])
            fare = row["fare_amount"] and sign * row["fare_amount"]
            rows.append(
                row
                | {
                    "fare_amount": fare,
                    "source_file": trip_file_name(rng.choice(months)),
                }
            )
    # Simulate data skew: duplicates of a single trip make up a third of all rows.
    return rows + [make_trip("2025-01-08 05:30", month=months[1 % len(months)])] * (
        len(rows) // 2
    )


def _make_edge_case_payloads(rng: random.Random) -> list[dict]:
    def make_reading() -> tuple:
        time = f"{rng.choice(_EDGE_CASE_DAYS[:-1])}T{rng.choice(_EDGE_CASE_HOURS):02d}:{rng.choice([0, 0, 30]):02d}"
        temperature = rng.choice([-2.5, 3, 3.0, 11.25, None])
        precipitation = rng.choice([0, -0.0, 0.4, None])
        return time, temperature, precipitation, rng.choice([0, 61, None])

    fetch_dates = ["2025-05-01", "2025-05-03", "2025-05-03", "2025-05-02"]
    valid_payloads = [
        make_weather_payload(payload_id, day, *(make_reading() for _ in range(50)))
        for payload_id, day in enumerate(fetch_dates)
    ]
    malformed_bodies = [
        None,
        "",
        "[]",
        '{"error": true}',
        valid_payloads[0]["body"][:-9],
        make_weather_body(("2025-01-01T05:00", "3", 0, 1)),
    ]
    return [
        *valid_payloads,
        make_weather_payload(9, "2025-06-01"),
        *(
            make_weather_payload(10 + i, "2025-06-01", body=body)
            for i, body in enumerate(malformed_bodies)
        ),
    ]
