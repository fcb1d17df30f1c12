"""Weather API responses: JSON objects whose ``hourly`` field contains four parallel arrays."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_json,
    inline,
    json_array_length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    timestamp_add,
    unix_millis,
    when,
    xxhash64,
)

from tripflow.functions import clock
from tripflow.schemas import MEASURES, WEATHER_PAYLOADS
from tripflow.sources.landing import landing_reader
from tripflow.sources.strict import scan_with_required_columns

VALID_STATUS = "sound"

# Measures are parsed as VARIANT to distinguish between 3, 3.0 and "3".
_BODY_SCHEMA = """
    hourly STRUCT<
        time: ARRAY<STRING>,
        temperature_2m: ARRAY<VARIANT>,
        precipitation: ARRAY<VARIANT>,
        weathercode: ARRAY<VARIANT>
    >
"""
# Some JSON, such as an object with duplicate keys, cannot be parsed as VARIANT. Any element parses as STRING.
_SHAPE_SCHEMA = _BODY_SCHEMA.replace("VARIANT", "STRING")
_FILENAME_TIMESTAMP_PATTERN = r"(\d{8}T\d{6})"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_OR_NULL = "^(VOID|BIGINT)"
_NUMBER_OR_NULL = "^(VOID|BIGINT|DECIMAL|DOUBLE)"


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file as one payload.

    The fetch time comes from a UTC timestamp in the file name (e.g. ``city-20250106T053000.json``), which survives
    copying, and falls back to the modification time. On ties, the file name that sorts last is treated as newer.
    """
    return _as_payloads(spark.read.text(path, wholetext=True, pathGlobFilter="*.json"))


def stream_weather_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming version of ``read_weather_files``."""
    return _as_payloads(
        landing_reader(spark).text(landing_dir, wholetext=True, pathGlobFilter="*.json")
    )


def stream_payload_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream payloads from Parquet files whose rows already include ``payload_id`` and ``fetched_at``."""
    return scan_with_required_columns(
        landing_reader(spark), landing_dir, WEATHER_PAYLOADS, WEATHER_PAYLOADS.names
    )


def _as_payloads(text_df: DataFrame) -> DataFrame:
    modified_millis = unix_millis("_metadata.file_modification_time")
    file_name = col("_metadata.file_name")
    timestamp_str = regexp_replace(
        regexp_extract(file_name, _FILENAME_TIMESTAMP_PATTERN, 1),
        "(....)(..)(..)T(..)(..)",
        "$1-$2-$3 $4:$5:",
    )
    modified_at = timestamp_add("MILLISECOND", modified_millis, expr(clock.UNIX_EPOCH))
    return text_df.select(
        xxhash64(file_name).alias("payload_id"),
        coalesce(timestamp_str.try_cast("timestamp_ntz"), modified_at).alias(
            "fetched_at"
        ),
        col("value").alias("body"),
        file_name.alias("file_name"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``hourly`` arrays and a ``status``: ``sound`` if valid, otherwise the first failed check.

    - ``unreadable``: the body is not a single well-formed JSON object.
    - ``incomplete``: one of the four arrays is missing.
    - ``ragged``: the arrays differ in length.
    - ``bad_value``: a time is not a valid ``YYYY-MM-DDTHH:MM``, or a measure is neither null nor a number
      (an integer for the weather code).
    """
    parse_result = struct(
        _is_single_json_object(col("body")).alias("readable"),
        from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)["hourly"].alias("hourly"),
    )
    # Use a generator so the body is parsed once; Spark would inline a projection into each check below.
    parsed_df = payloads.select("*", inline(array(parse_result)))

    string_arrays = from_json("body", _SHAPE_SCHEMA, _STRICT_JSON_OPTIONS)["hourly"]
    sizes = [
        coalesce(array_size(col("hourly")[name]), array_size(string_arrays[name]))
        for name in ("time", *MEASURES)
    ]
    has_valid_values = (
        forall("hourly.time", lambda time: clock.parse_minute(time).isNotNull())
        & _all_match_types("hourly.temperature_2m", _NUMBER_OR_NULL)
        & _all_match_types("hourly.precipitation", _NUMBER_OR_NULL)
        & _all_match_types("hourly.weathercode", _INTEGER_OR_NULL)
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(~reduce(and_, (size.isNotNull() for size in sizes)), "incomplete")
        .when(~reduce(and_, (size == sizes[0] for size in sizes[1:])), "ragged")
        .when(~has_valid_values.eqNullSafe(True), "bad_value")
        .otherwise(VALID_STATUS)
    )
    return parsed_df.withColumn("status", status).drop("readable")


def _is_single_json_object(body: Column) -> Column:
    # Spark ignores text after a JSON value, so wrap the body in an object and an array, each ending in a sentinel.
    # No trailing text is valid in both, so both sentinels are reached only if the body is one well-formed value.
    object_wrapper = concat(lit('{"body":'), body, lit(',"end_of_body":true}'))
    array_wrapper = concat(lit("["), body, lit(",true]"))
    reached_end = from_json(
        object_wrapper, "end_of_body BOOLEAN", _STRICT_JSON_OPTIONS
    )["end_of_body"]
    return (
        body.rlike(r"\A\s*\{") & reached_end & (json_array_length(array_wrapper) == 2)
    ).eqNullSafe(True)


def _all_match_types(array_col: str, type_pattern: str) -> Column:
    return forall(
        array_col,
        lambda value: value.isNull() | schema_of_variant(value).rlike(type_pattern),
    )


def readings(parsed_df: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per reading, with its hour, payload metadata and array ``position``."""
    zipped_readings = arrays_zip(
        *(col("hourly")[name].alias(name) for name in ("time", *MEASURES))
    )
    reading_time = col("reading.time").cast("timestamp_ntz")
    file_name = (
        "file_name" if "file_name" in parsed_df.columns else lit("").alias("file_name")
    )
    return (
        parsed_df.filter(col("status") == VALID_STATUS)
        .select(
            "payload_id",
            "fetched_at",
            file_name,
            posexplode(zipped_readings).alias("position", "reading"),
        )
        .select(
            reading_time.alias("datetime"),
            col("reading.temperature_2m").cast("double").alias("temperature_2m"),
            col("reading.precipitation").cast("double").alias("precipitation"),
            col("reading.weathercode").cast("long").alias("weathercode"),
            clock.date_text(reading_time).alias("weather_date"),
            clock.hour_of(reading_time).alias("weather_hour"),
            "payload_id",
            "fetched_at",
            "file_name",
            "position",
        )
    )


def invalid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the raw payloads that failed validation, with the reason in ``status``."""
    return parsed_df.filter(col("status") != VALID_STATUS).drop("hourly")


def payload_validation_report(parsed_df: DataFrame) -> DataFrame:
    """Return each payload's status, plus the reading count and time range for valid payloads."""
    reading_times = when(
        col("status") == VALID_STATUS,
        col("hourly.time").try_cast("array<timestamp_ntz>"),
    )
    return parsed_df.select(
        "payload_id",
        "status",
        array_size(reading_times).cast("long").alias("readings"),
        array_min(reading_times).alias("first_time"),
        array_max(reading_times).alias("last_time"),
    )
