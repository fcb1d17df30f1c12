"""Tests for zone lookup parsing, the location dimension and the aggregates that depend on it."""

import csv
import io
import re
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.samples import cleaned, create_input_df, make_trip, make_zone
from tripflow.functions.text import MISSING_TOKENS
from tripflow.operators import star, totals
from tripflow.plans import loading, quality
from tripflow.sources import zones
from tripflow.sources.local import create_local_dataframe

HEADER = "LocationID,Borough,Zone,service_zone\n"


def parse_zone_csv(spark, body):
    return zones.parse_zone_records(
        create_local_dataframe(spark, [(body,)], "body STRING")
    )


def build_location_dim(spark, body):
    return star.dim_location(zones.valid_zones(parse_zone_csv(spark, body)))


def reference_location_dim(body: str | None) -> list[tuple]:
    """Build the expected location dimension from a zone file using Python's ``csv`` module."""
    records = [
        record for record in csv.reader(io.StringIO(body or "", newline="")) if record
    ][1:]
    rows = []
    for record in records:
        key, *attributes = [
            None if field in MISSING_TOKENS else field for field in record
        ] + [None] * (4 - len(record))
        if len(attributes) == 3 and (
            key is None
            or (re.fullmatch("-?[0-9]+", key) and -(2**63) <= int(key) < 2**63)
        ):
            rows.append((key and int(key), *attributes))
    return rows


def get_latest_zone_csv(dataset) -> str | None:
    return max(dataset.zone_files().collect(), default=(0, None))[1]


def test_location_dimension_uses_latest_zone_file(spark, dataset):
    assert_rows_equal(
        loading.load_zone_file(spark, dataset.folder),
        reference_location_dim(get_latest_zone_csv(dataset)),
    )


IDS = st.sampled_from(
    [
        "1",
        "-7",
        "007",
        "",
        "N/A",
        "+1",
        " 1",
        "1.0",
        "x",
        " ",
        "#1",
        str(2**63 - 1),
        str(2**63),
    ]
)
PIECES = st.sampled_from([*'a ,"\\#\t\né', "\r\n"])
FIELDS = st.sampled_from(MISSING_TOKENS) | st.lists(PIECES, max_size=5).map("".join)
RECORDS = st.tuples(
    IDS,
    st.lists(FIELDS, max_size=4),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n", "\n\n", "\r\n\r\n"]),
)


@given(st.lists(RECORDS, min_size=40, max_size=80))
def test_parser_matches_python_csv_reader_on_well_formed_files(spark, records):
    buffer = io.StringIO(newline="")
    for key, fields, quoting, line_terminator in records:
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerow(
            [key, *fields]
        )
    body = HEADER + buffer.getvalue()
    assert_rows_equal(build_location_dim(spark, body), reference_location_dim(body))


def test_quote_in_unquoted_field_is_parsed_literally(spark):
    body = HEADER + '1,North,Pier 6" dock,Core\n2,South,The "Old" Quay,Core'
    assert_rows_equal(build_location_dim(spark, body), reference_location_dim(body))


def test_malformed_records_are_retained_with_error_reason(spark):
    body = "\r\n" + HEADER + '1,North\n2,a,b,c,\n"x",a,b,c\n'
    expected = [(2, "2,a,b,c,", "too_many_fields"), (3, '"x",a,b,c', "bad_id")]
    assert_rows_equal(zones.malformed_records(parse_zone_csv(spark, body)), expected)


def test_long_zone_name_is_not_truncated(spark):
    name = 'a "b", c\n' * 20_000
    escaped = name.replace('"', '""')
    assert_rows_equal(
        build_location_dim(spark, f'{HEADER}1,North,"{escaped}",Core'),
        [(1, "North", name, "Core")],
    )


def test_only_exact_missing_tokens_become_null(spark):
    preserved = ["N/a", " NA", "none", " ", "Nan"]
    lookup = create_input_df(
        spark,
        "zone_lookup",
        [make_zone(1, text) for text in [*MISSING_TOKENS, *preserved]],
    )
    assert_rows_equal(
        star.dim_location(lookup).select("borough"),
        [(None,)] * len(MISSING_TOKENS) + [(t,) for t in preserved],
    )


def test_borough_totals_count_trip_once_per_lookup_row_with_either_join_key_name(spark):
    trips = cleaned(
        spark, [make_trip(origin=origin) for origin in (1, 1, 2, 3, 3, 3, 99)]
    )
    lookup = [
        make_zone(1, "North"),
        make_zone(1, "North"),
        make_zone(2, "North"),
        make_zone(2, "South"),
        make_zone(3, "N/A"),
    ]
    locations = star.dim_location(create_input_df(spark, "zone_lookup", lookup))
    for dimension in (
        locations,
        locations.withColumnRenamed("location_id", "PULocationID"),
    ):
        assert totals.trips_per_borough(trips, dimension).collect() == [
            ("North", 5),
            (None, 3),
            ("South", 1),
        ]


def test_lookup_changes_match_reference_diff(spark, dataset):
    versions_by_id = defaultdict(lambda: ([], []))
    for version, rows in enumerate(
        [
            to_sorted_rows(dataset.locations()),
            reference_location_dim(get_latest_zone_csv(dataset)),
        ]
    ):
        for location_id, *attributes in rows:
            versions_by_id[location_id][version].append(tuple(attributes))
    pickup_counts = Counter(
        origin for (origin,) in to_sorted_rows(dataset.trips().select("pulocationid"))
    )

    expected = []
    for location_id, (old, new) in versions_by_id.items():
        if location_id is not None and Counter(old) != Counter(new):
            borough_counts = [Counter(row[0] for row in rows) for rows in (old, new)]
            update_type = (
                "renamed" if borough_counts[0] == borough_counts[1] else "regrouped"
            )
            change_type = "added" if not old else "removed" if not new else update_type
            reported_boroughs = [
                min(filter(None, names), default=None) for names in borough_counts
            ]
            expected.append(
                (
                    location_id,
                    change_type,
                    len(old),
                    len(new),
                    *reported_boroughs,
                    pickup_counts[location_id],
                )
            )
    assert_rows_equal(quality.zone_lookup_changes(spark, dataset.folder), expected)
