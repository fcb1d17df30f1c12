"""Jobs that run on an existing warehouse. ``data_dir`` is the warehouse root; no raw input is required."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tripflow import schemas
from tripflow.concurrency import map_concurrently
from tripflow.incremental.compaction import MAX_ROWS_PER_FILE, TableCompactor
from tripflow.operators import audit, profiling
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.local import create_local_dataframe
from tripflow.storage import files
from tripflow.storage.parquet import read_stage, write_stage
from tripflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_TRIP_STAGES = {
    "taxi_processed": schemas.INGESTED_TRIPS,
    "taxi_cleaned": schemas.CLEANED_TRIPS,
    "taxi_weather": schemas.ENRICHED_TRIPS,
}
_NOT_FROM_TRIPS = ("time_id", "temperature", *schemas.MEASURES)
# Checksums are also grouped by these columns so that reports don't have to rescan the trips.
_REPORTED_BY = {"taxi_cleaned": ["time_category"], "taxi_weather": ["pickup_hour"]}
_NO_FILES = "without data files"
_READ_ERRORS = ("FAILED_READ_FILE", "CONFLICTING_")


class _TableReadResult(NamedTuple):
    rows: DataFrame
    summed: audit.ChecksummedTable
    problem: str | None


def audit_stored_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile a warehouse against its ingested trips, reporting missing and extra rows per table and day."""
    names = [*_TRIP_STAGES, *schemas.STAR]
    tables = dict(
        zip(
            names,
            map_concurrently(spark, partial(_open, Warehouse(spark, data_dir)), names),
        )
    )
    problems = [
        f"{name} is {table.problem}" for name, table in tables.items() if table.problem
    ]
    if tables["taxi_processed"].problem not in (None, _NO_FILES):
        raise FileNotFoundError(
            f"There is nothing to audit {data_dir} against: {'; '.join(problems)}"
        )
    for problem in problems:
        log.warning("%s, and counts as empty", problem)

    profiles = _profile_tables(spark, tables)
    audit_dir = Warehouse.at(spark, out_dir).path("audit")
    map_concurrently(
        spark,
        lambda name: _write_report(profiles[name], f"{audit_dir}/{name}"),
        profiles,
    )
    expected = audit.expected_tables(tables["taxi_processed"].rows)

    def reconcile_table(name: str) -> DataFrame:
        daily_diffs = audit.daily_differences(tables[name].summed, expected[name])
        return daily_diffs.select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, reconcile_table, expected)
    )


def compact_trip_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact the ingested trips into files sorted by pickup time, and return each row's file assignment."""
    warehouse = Warehouse(spark, data_dir)
    compactor = TableCompactor(
        spark, warehouse.ingested_table.path, warehouse.ledger("ingest")
    )
    write_stage(
        compactor.run(max_rows).coalesce(1),
        Warehouse.at(spark, out_dir).path("compaction_report"),
    )
    return compactor.numbered_rows()


def _open(warehouse: Warehouse, name: str) -> _TableReadResult:
    """Read and checksum a table's files in one full scan. If missing or unreadable, return it empty with the reason."""
    spark = warehouse.spark
    schema = (_TRIP_STAGES | schemas.STAR)[name]
    path = warehouse.path(name if name in _TRIP_STAGES else f"star/{name}")

    def build_result(rows: DataFrame, problem: str | None) -> _TableReadResult:
        checksum_cols = [
            column for column in schema.names if column not in _NOT_FROM_TRIPS
        ]
        # Group by the remaining columns to force Spark to read them, so corruption there is detected too.
        group_cols = [
            column for column in schema.names if column not in checksum_cols
        ] + _REPORTED_BY.get(name, [])
        keyed_df = audit.with_partition_key(
            rows.withColumn("pickup_date", lit(None))
            if name == "dim_location"
            else rows
        )
        checksums = checkpoint(
            audit.daily_checksums(keyed_df, checksum_cols, *group_cols)
        )
        return _TableReadResult(
            rows.select(*schema.names),
            audit.ChecksummedTable(keyed_df, checksum_cols, checksums),
            problem,
        )

    if not files.exists(spark, path):
        return build_result(create_local_dataframe(spark, [], schema), "absent")
    try:
        df = read_stage(spark, path, schema)
        parent_dirs = {uri.split("/")[-2] for uri in df.inputFiles()}
        # The trip fact table is partitioned by month, which is not part of its declared schema.
        if name == "fact_taxi_trip" and all(
            dir_name.startswith("month=") for dir_name in parent_dirs
        ):
            df = read_stage(spark, path, schemas.with_string_column(schema, "month"))
        return build_result(df, None if parent_dirs else _NO_FILES)
    except (Py4JJavaError, PySparkException) as error:
        reason = next(
            (
                line
                for line in str(error).splitlines()
                if any(map(line.count, _READ_ERRORS))
            ),
            None,
        )
        if reason is None:
            raise
        return build_result(
            create_local_dataframe(spark, [], schema),
            f"unreadable ({reason.strip(': ')})",
        )


def _profile_tables(
    spark: SparkSession, tables: dict[str, _TableReadResult]
) -> dict[str, DataFrame]:
    checksums = {name: table.summed.sums for name, table in tables.items()}
    counts = reduce(
        DataFrame.unionByName,
        (checksums[name].select(lit(name).alias("name"), "rows") for name in checksums),
    )
    row_counts = dict(counts.groupBy("name").sum("rows").collect())
    table_stats = [
        (name, row_counts.get(name, 0), table.problem) for name, table in tables.items()
    ]
    readings = checksums["taxi_weather"].withColumnRenamed("day", schemas.PICKUP)
    return {
        "tables": create_local_dataframe(
            spark, table_stats, "table_name STRING, row_count BIGINT, problem STRING"
        ).coalesce(1),
        **{
            f"preview_{name}": profiling.preview(tables[name].rows)
            for name in _TRIP_STAGES
        },
        "time_category_counts": checksums["taxi_cleaned"]
        .groupBy("time_category")
        .agg(F.sum("rows").alias("count")),
        "numeric_summary": profiling.numeric_summary(tables["taxi_cleaned"].rows),
        "weather_mismatches": audit.weather_mismatches(
            readings, tables["fact_weather"].rows
        ),
    }


def _write_report(rows: DataFrame, path: str) -> None:
    report_df = write_stage(rows, path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s begins:\n%s",
            path,
            report_df.limit(10).toPandas().to_string(index=False),
        )
