"""The zone lookup: a hand-kept CSV file with the header ``LocationID,Borough,Zone,service_zone``.

Spark's CSV file reader reports short and long records alike as corrupt. Here short ones are usable and long
ones are not, so the text is cut into records first and each record's fields are counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    from_csv,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tripflow.functions.text import missing_to_null
from tripflow.schemas import ZONE_LOOKUP

# A quote opens a quoted field only at the start of a field. Possessive quantifiers keep matching linear-time.
_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_TEXT_SCHEMA = ", ".join(f"{name} STRING" for name in ZONE_LOOKUP.names)


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the full text of a zone lookup file into a single ``body`` value."""
    return spark.read.text(path, wholetext=True).toDF("body")


def latest_zone_file(zone_files: DataFrame) -> DataFrame:
    """Return the ``body`` of the file version with the highest ``file_id``."""
    return zone_files.orderBy(desc("file_id")).limit(1).select("body")


def parse_zone_records(text_df: DataFrame) -> DataFrame:
    """Parse each ``record`` after the header into four fields. ``fault`` holds the error code, or null if valid."""
    records = text_df.select(
        posexplode(regexp_extract_all("body", lit(_RECORD_PATTERN), 0)).alias(
            "record_number", "record"
        )
    ).filter(col("record_number") > 0)
    parsed_df = records.withColumn(
        "fields", from_csv("record", lit(_TEXT_SCHEMA), {"escape": '"'})
    )

    field_count = (
        regexp_count(regexp_replace("record", _QUOTED_FIELD_PATTERN, ""), lit(",")) + 1
    )
    raw_id = missing_to_null("fields.locationid")
    zone_id = when(raw_id.rlike(r"\A-?\d+\z"), raw_id.try_cast("long"))
    error_code = when(field_count > len(ZONE_LOOKUP), "too_many_fields").when(
        raw_id.isNotNull() & zone_id.isNull(), "bad_id"
    )
    return parsed_df.select(
        "record_number",
        "record",
        zone_id.alias("locationid"),
        "fields.borough",
        "fields.zone",
        "fields.service_zone",
        error_code.alias("fault"),
    )


def valid_zones(records: DataFrame) -> DataFrame:
    """Return the valid records as zone lookup rows."""
    return records.filter(col("fault").isNull()).select(*ZONE_LOOKUP.names)


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and error code."""
    return records.filter(col("fault").isNotNull()).select(
        "record_number", "record", "fault"
    )
