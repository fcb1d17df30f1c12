"""Streaming reader for files arriving in a landing directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark ignores files over a week older than the newest one, which can skip copied or restored files.
_UNLIMITED_FILE_AGE = "36500d"


def landing_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for all unprocessed files. ``files_per_batch`` limits the micro-batch size."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
