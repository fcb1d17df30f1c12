"""Incremental overwrites for tables partitioned by source file month."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit

from tripflow.concurrency import map_concurrently
from tripflow.storage import files
from tripflow.storage.parquet import parquet_writer

# Spark's partition name for a null month. This partition holds the supplemental data.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FULL_OVERWRITE_OPTIONS = {
    "mode": "overwrite",
    "partitionBy": "month",
    "partitionOverwriteMode": "static",
}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def month_partition_value() -> Column:
    """Return ``month`` as it appears in the partition directory name."""
    return coalesce("month", lit(NULL_MONTH_PARTITION))


def filter_by_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter to the given months. On a stored table, partition pruning skips the others."""
    return df.filter(month_partition_value().isin(sorted(months)))


def overwrite_month_partitions(
    df: DataFrame,
    path: str,
    months: Collection[str] | None,
    writer_factory: Callable[[DataFrame], DataFrameWriter] = parquet_writer,
    source: str | None = None,
) -> None:
    """Overwrite the ``months`` partitions, even those with no rows in ``df``. Pass None to overwrite the whole table.

    A task that writes multiple partitions must first buffer and sort all its rows. If ``df`` is read from the month
    partitions of the table at ``source``, each month is written by a separate job instead, which avoids the sort.
    """

    def write_month(month: str) -> None:
        writer_factory(filter_by_months(df, [month]).drop("month")).save(
            f"{path}/month={month}", mode="overwrite"
        )

    if months is None:
        if not (months := source and _list_month_partitions(df.sparkSession, source)):
            writer_factory(df).save(path, **_FULL_OVERWRITE_OPTIONS)
            return
        # Truncate the table without writing a _SUCCESS marker.
        writer_factory(df.limit(0)).option(_SUCCESS_MARKER_KEY, False).save(
            path, **_FULL_OVERWRITE_OPTIONS
        )
    map_concurrently(df.sparkSession, write_month, sorted(months))


def _list_month_partitions(spark: SparkSession, path: str) -> set[str]:
    """Return the month partitions at ``path``, or an empty set if the table has any unpartitioned files."""
    partitions = set(
        files.compute_partition_fingerprints(spark, [path], files.month_partition())
    )
    return set() if files.UNPARTITIONED in partitions else partitions
