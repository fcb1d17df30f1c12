"""CSV exports for BI tools. An export is a directory of part files written in parallel, each with a header."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripflow import schemas
from tripflow.functions.text import from_decimal_comma, to_decimal_comma

# Spark's default is to escape a quote with a backslash; other tools expect it doubled.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_PREDICTION_SEPARATOR = ";"
_SINGLE_LINE_COLUMNS = {
    "pickup_date",
    "time_category",
    "trip_category",
    "predicted_demand",
}


def csv_writer(rows: DataFrame, separator: str = ",") -> DataFrameWriter:
    """Return a CSV writer that preserves values exactly, including whitespace and timestamp precision."""
    return rows.write.format("csv").options(
        timestampNTZFormat=_TIME_FORMAT,
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite the export at ``path``. Sort order is preserved when part files are read in name order."""
    csv_writer(rows, separator).save(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read a CSV export, failing on malformed values instead of converting them to null.

    ``multiLine`` is enabled only if the schema has free-text columns, which may contain line breaks.
    Otherwise, large files can be split across tasks.
    """
    string_cols = {
        field.name for field in schema if field.dataType.simpleString() == "string"
    }
    options = {
        "multiLine": not string_cols <= _SINGLE_LINE_COLUMNS,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, schema, sep=separator, **options, **_CSV_OPTIONS)


def write_predictions(predictions_df: DataFrame, path: str) -> None:
    """Export actual and predicted demand with semicolon delimiters and decimal commas."""
    prediction = to_decimal_comma("predicted_demand").alias("predicted_demand")
    write_csv(
        predictions_df.select(*schemas.ZONE_HOUR_COUNTS.names, prediction),
        path,
        _PREDICTION_SEPARATOR,
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read exported predictions as numbers, keeping the raw strings in ``predicted_text``."""
    return read_csv(
        spark, path, schemas.EXPORTED_PREDICTIONS, _PREDICTION_SEPARATOR
    ).select(
        *schemas.ZONE_HOUR_COUNTS.names,
        from_decimal_comma("predicted_demand").alias("predicted_demand"),
        col("predicted_demand").alias("predicted_text"),
    )
