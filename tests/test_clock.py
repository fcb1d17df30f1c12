"""Test wall-clock arithmetic against Python's ``datetime`` and across several session time zones."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.samples import at
from tripflow.functions import clock
from tripflow.sources.local import create_local_dataframe


@pytest.mark.parametrize("time_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_durations_ignore_daylight_saving_and_count_second_boundaries(
    spark, spark_settings, time_zone
):
    spark_settings({"spark.sql.session.timeZone": time_zone})
    cases = [
        (at("2025-03-09 01:50"), at("2025-03-09 03:10"), 4800),
        (at("2025-03-09 02:30"), at("2025-03-09 03:10"), 2400),
        (at("2025-11-02 00:30"), at("2025-11-02 02:30"), 7200),
        (at("2025-01-01 10:00:00.9"), at("2025-01-01 10:00:01.1"), 1),
        (at("2025-01-01 10:00:00.1"), at("2025-01-01 10:00:00.9"), 0),
        (at("1969-12-31 23:59:59.5"), at("1970-01-01 00:00:00.5"), 1),
    ]
    intervals_df = create_local_dataframe(
        spark, [case[:2] for case in cases], "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
    )
    assert_rows_equal(
        intervals_df.select("*", clock.seconds_between("start", "end")), cases
    )


@given(st.lists(st.datetimes(), min_size=10, max_size=40))
def test_timestamp_components_match_python_datetime(spark, timestamps):
    components_df = create_local_dataframe(
        spark, [(timestamp,) for timestamp in timestamps], "time TIMESTAMP_NTZ"
    ).select(
        clock.date_text("time"),
        clock.format_month("time"),
        clock.day_of_week("time"),
        clock.hour_number("time", clock.hour_of("time")),
        clock.hour_start("time", clock.hour_of("time")),
        clock.from_epoch_seconds(clock.to_epoch_seconds("time")),
    )
    expected = [
        (
            timestamp.isoformat()[:10],
            timestamp.isoformat()[:7],
            timestamp.weekday(),
            (timestamp.date() - date(1970, 1, 1)).days * 24 + timestamp.hour,
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.replace(microsecond=0),
        )
        for timestamp in timestamps
    ]
    assert_rows_equal(components_df, expected)


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025-1-06",
        "2025-01-06 ",
        "2025-01-06\n",
        "2025-01-06T05:00",
        "0000-01-01",
        "",
        None,
    ]
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        *((text, None) for text in invalid_inputs),
    ]
    input_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "text STRING"
    )
    assert_rows_equal(input_df.select("text", clock.parse_date("text")), cases)


def test_parse_minute_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_inputs = [
        f"2025-01-01{time}"
        for time in ("T24:00", "T05:60", " 05:00", "T05:00:00", "T05:00Z")
    ]
    cases = [
        ("2025-03-09T02:30", datetime(2025, 3, 9, 2, 30)),
        *((text, None) for text in invalid_inputs),
    ]
    input_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "text STRING"
    )
    assert_rows_equal(input_df.select("text", clock.parse_minute("text")), cases)
