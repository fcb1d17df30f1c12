"""Readers for raw trip files, returning ``source_file`` and the six trip columns.

Zone ids may be 32-bit or 64-bit, column names are case-insensitive and extra columns are ignored. The job
fails if a file is missing any of the six columns.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tripflow.functions.file_names import PREFIX, SUFFIX, file_month
from tripflow.schemas import RAW_TRIPS, TRIP_COLUMNS
from tripflow.sources.landing import landing_reader
from tripflow.sources.strict import (
    validate_empty_file_schemas,
    scan_with_required_columns,
)
from tripflow.storage import files
from tripflow.storage.months import NULL_MONTH_PARTITION

PARQUET_GLOB = "*.parquet"


@dataclass(frozen=True)
class Delivery:
    """A batch of trip files to ingest: those at ``path`` whose names match ``pattern``."""

    spark: SparkSession
    path: str
    pattern: str = PARQUET_GLOB

    def states(self) -> dict[str, str]:
        """Fingerprint each month's files. Files without the standard prefix may span months and map to ``UNPARTITIONED``."""
        file_name = substring_index("path", "/", -1)
        month = when(
            file_name.startswith(PREFIX),
            coalesce(file_month(file_name), lit(NULL_MONTH_PARTITION)),
        ).otherwise(files.UNPARTITIONED)
        return files.compute_partition_fingerprints(
            self.spark, [self.path], month, self.pattern
        )

    def read(self, skipped_months: Collection[str] = ()) -> DataFrame:
        """Read trips, pruning the monthly files for ``skipped_months``. Even empty files must have all six columns."""
        skipped_files = [f"{PREFIX}{month}{SUFFIX}" for month in sorted(skipped_months)]
        df = read_trip_files(self.spark, self.path, self.pattern)
        input_uris = [
            uri
            for uri in df.inputFiles()
            if uri.rpartition("/")[2] not in skipped_files
        ]
        validate_empty_file_schemas(self.spark, input_uris, TRIP_COLUMNS)
        return df.filter(~col("_metadata.file_name").isin(skipped_files))


def read_trip_files(
    spark: SparkSession, path: str, pattern: str = PARQUET_GLOB
) -> DataFrame:
    """Read the files at ``path`` whose names match ``pattern``; other files are not opened.

    ``source_file`` defaults to the input file name. A file that combines several deliveries can override it
    with its own ``source_file`` column.
    """
    return _scan_trip_files(spark.read, path, pattern)


def stream_trip_files(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = PARQUET_GLOB,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_trip_files``. ``files_per_batch`` limits the micro-batch size."""
    return _scan_trip_files(
        landing_reader(spark, files_per_batch), landing_dir, pattern
    )


def _scan_trip_files(
    reader: DataFrameReader | DataStreamReader, path: str, pattern: str
) -> DataFrame:
    df = scan_with_required_columns(
        reader.option("pathGlobFilter", pattern), path, RAW_TRIPS, TRIP_COLUMNS
    )
    # Spark returns a URI-encoded file name, so "+" is literal and must not be decoded as a space.
    file_name = col("_metadata.file_name")
    decoded_name = when(
        file_name.contains("%"), url_decode(replace(file_name, lit("+"), lit("%2B")))
    ).otherwise(file_name)
    return df.select(
        coalesce("source_file", decoded_name).alias("source_file"), *TRIP_COLUMNS
    )
