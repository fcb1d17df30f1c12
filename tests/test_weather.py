"""Tests for parsing weather payloads, deduplicating readings by hour and joining them to trips."""

import json
import os

from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import (
    at,
    cleaned,
    create_input_df,
    make_weather_payload,
    make_trip,
    make_weather_body,
    create_weather_df,
)
from tripflow.operators import integrity
from tripflow.operators.weather import (
    to_weather_fact_schema,
    enrich_with_weather,
    hourly_weather,
    earliest_readings,
)
from tripflow.schemas import MEASURES
from tripflow.sources.weather import (
    parse_payloads,
    read_weather_files,
    readings,
    invalid_payloads,
)

FIVE, SIX = "2025-01-06T05:00", "2025-01-06T06:00"
VALID_BODY = make_weather_body((FIVE, 1.5, 0, 3))


def make_body_with_hourly(**overrides) -> str:
    return json.dumps({"hourly": json.loads(VALID_BODY)["hourly"] | overrides})


# Synthetic response bodies, keyed by expected status. Most are deliberately malformed.
BODIES = {
    "sound": [
        VALID_BODY,
        f"\n  {json.dumps(json.loads(VALID_BODY), indent=2)}\n",
        make_weather_body(),
        make_weather_body((FIVE, None, None, None)),
        make_weather_body((FIVE, -1e-7, 10**30, -1)),
        make_body_with_hourly(wind=["gusty", "calm"]),
    ],
    "unreadable": [
        None,
        "",
        "null",
        "<html>502</html>",
        VALID_BODY[:-1],
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        VALID_BODY + VALID_BODY,
        VALID_BODY + "}",
        VALID_BODY + "]",
        VALID_BODY + ",1]",
        VALID_BODY + ',"more":1',
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.5", "NaN"),
        VALID_BODY.replace("1.5", "01.5"),
    ],
    "incomplete": [
        "{}",
        '{"error": true, "reason": "limit reached"}',
        '{"hourly": null}',
        json.dumps({"hourly": [json.loads(VALID_BODY)["hourly"]]}),
        VALID_BODY.replace("hourly", "Hourly"),
        VALID_BODY.replace("weathercode", "WeatherCode"),
        make_body_with_hourly(precipitation=None),
        make_body_with_hourly(precipitation=0.5),
        make_body_with_hourly(time=FIVE),
        make_body_with_hourly(weathercode={"0": 3}),
    ],
    "ragged": [
        make_body_with_hourly(precipitation=[]),
        make_body_with_hourly(time=[FIVE, "later"]),
    ],
    "bad_value": [
        make_body_with_hourly(time=["2025-02-30T05:00"]),
        make_body_with_hourly(time=[None]),
        make_body_with_hourly(time=[1736139600]),
        make_body_with_hourly(time=[[FIVE]]),
        make_body_with_hourly(temperature_2m=["1.5"]),
        make_body_with_hourly(temperature_2m=["NaN"]),
        make_body_with_hourly(precipitation=[True]),
        make_body_with_hourly(precipitation=[[1]]),
        make_body_with_hourly(weathercode=[3.0]),
        make_body_with_hourly(weathercode=[""]),
        VALID_BODY.replace("1.5", '{"a": 1, "a": 2}'),
    ],
}


def parse_weather_readings(spark, payloads):
    return readings(
        parse_payloads(create_input_df(spark, "weather_payloads", payloads))
    )


def test_payload_gets_first_matching_status(spark):
    cases = [(body, status) for status, bodies in BODIES.items() for body in bodies]
    payloads = [
        make_weather_payload(payload_id, "2025-07-01", body=body)
        for payload_id, (body, _) in enumerate(cases)
    ]
    parsed = parse_payloads(create_input_df(spark, "weather_payloads", payloads))
    assert dict(parsed.select("body", "status").collect()) == dict(cases)
    assert_rows_equal(
        invalid_payloads(parsed).select("body", "status"),
        [case for case in cases if case[1] != "sound"],
    )
    assert readings(parsed).count() == 5


def test_single_invalid_value_rejects_entire_payload(spark):
    assert create_weather_df(spark, (FIVE, 1.0, 0, 1), (SIX, "warm", 0, 1)).isEmpty()


def test_readings_are_ordered_by_fetch_time_then_payload_then_position(spark):
    parsed_readings = parse_weather_readings(
        spark,
        [
            make_weather_payload(1, "2025-07-02", (FIVE, 1.0, 0, 1)),
            make_weather_payload(
                2, "2025-07-02", (FIVE, 2.0, 0, 2), ("2025-01-06T05:30", None, 0.5, 3)
            ),
            make_weather_payload(3, "2025-07-01", (FIVE, 4.0, 0, 4), (FIVE, 5.0, 0, 5)),
        ],
    )
    assert_rows_equal(
        hourly_weather(parsed_readings),
        [(at("2025-01-06 05:30"), None, 0.5, 3, "2025-01-06", 5)],
    )
    assert_rows_equal(
        earliest_readings(parsed_readings).select(*MEASURES), [(4.0, 0.0, 4)]
    )


def test_conflict_check_ignores_equal_numbers_and_flags_null_mismatch(spark):
    first = make_weather_payload(1, "2025-07-02", (FIVE, 3, 0.0, 1), (SIX, 3, 0, 1))
    second = make_weather_payload(
        2, "2025-07-01", (FIVE, 3.0, -0.0, 1), (SIX, 3, None, 1)
    )
    assert_rows_equal(
        integrity.weather_conflicts(parse_weather_readings(spark, [first, second])),
        [("2025-01-06", 6, 2, 2, 2, 1)],
    )


def test_most_recently_modified_json_file_takes_precedence(spark, tmp_path):
    for name, temperature, mtime in [
        ("a.json", 2.0, 2000),
        ("b.json", 1.0, 1000),
        ("c.txt", 3.0, 3000),
    ]:
        (tmp_path / name).write_text(
            json.dumps(
                json.loads(make_weather_body((FIVE, temperature, 0, 1))), indent=1
            )
        )
        os.utime(tmp_path / name, (mtime, mtime))
    weather = hourly_weather(
        readings(parse_payloads(read_weather_files(spark, str(tmp_path))))
    )
    assert_rows_equal(weather.select("temperature_2m"), [(2.0,)])


def test_file_name_timestamp_overrides_mtime_and_name_breaks_ties(spark, tmp_path):
    file_names = [f"{letter}-20250107T000000.json" for letter in "abcdefgh"] + [
        "z-20250106T235959.json"
    ]
    for index, name in enumerate(file_names):
        (tmp_path / name).write_text(make_weather_body((FIVE, index, 0, 1)))
        os.utime(tmp_path / name, (1000 + (index == 8), 1000 + (index == 8)))
    parsed_readings = readings(parse_payloads(read_weather_files(spark, str(tmp_path))))
    assert_rows_equal(
        hourly_weather(parsed_readings).select("temperature_2m"), [(7.0,)]
    )
    assert_rows_equal(
        earliest_readings(parsed_readings).select("fetched_at"),
        [(at("2025-01-06 23:59:59"),)],
    )


def test_weather_joins_only_on_exact_date_and_hour(spark):
    trips = cleaned(
        spark,
        [
            make_trip("2025-01-06 05:59:59.999"),
            make_trip("2025-01-06 06:00"),
            make_trip("2025-01-07 05:00"),
        ],
    )
    enriched = enrich_with_weather(
        trips, create_weather_df(spark, (FIVE, 1.5, None, 3))
    )
    assert_rows_equal(
        enriched.select("taxi_date", "taxi_hour", *MEASURES),
        [
            ("2025-01-06", 5, 1.5, None, 3),
            ("2025-01-06", 6, None, None, None),
            ("2025-01-07", 5, None, None, None),
        ],
    )


def test_shuffle_join_fallback_matches_broadcast_join(awkward):
    shuffled = enrich_with_weather(
        awkward.trips(), awkward.hourly_weather(), max_broadcast_bytes=0
    )
    assert_tables_equal(shuffled, awkward.enriched_trips())


def test_gap_spans_year_boundary_and_ends_at_hour_with_weather_or_no_trips(spark):
    hours = [
        "2024-12-31 23",
        "2025-01-01 00",
        "2025-01-01 00",
        "2025-01-01 01",
        "2025-01-01 02",
        "2025-01-01 04",
    ]
    weather_fact = to_weather_fact_schema(
        create_weather_df(spark, ("2025-01-01T01:00", None, None, None))
    )
    assert_rows_equal(
        integrity.weather_gaps(
            cleaned(spark, [make_trip(f"{hour}:15") for hour in hours]), weather_fact
        ),
        [
            (at("2024-12-31 23:00"), at("2025-01-01 00:00"), 2, 3),
            (at("2025-01-01 02:00"), at("2025-01-01 02:00"), 1, 1),
            (at("2025-01-01 04:00"), at("2025-01-01 04:00"), 1, 1),
        ],
    )
