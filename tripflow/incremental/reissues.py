"""Validate and apply corrected monthly trip files, which have the same name as the file they replace."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripflow import schemas
from tripflow.functions import clock
from tripflow.functions.file_names import DEFAULT_YEAR, file_month, is_monthly_file
from tripflow.operators.cleaning import is_valid
from tripflow.operators.demand import demand_changes, zone_hour_counts_by
from tripflow.operators.trip_quality import validate_reissued_files
from tripflow.schemas import PICKUP, ZONE_HOUR
from tripflow.storage.files import Journal
from tripflow.storage.parquet import PartitionedTable, write_stage
from tripflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)


def validate_reissue(
    reissued: DataFrame, report_path: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the rows of valid reissued files and report rejected files, with reasons, to ``report_path``.

    A valid file exactly matches the monthly file name pattern for ``year`` and has no all-null trip column.
    """
    validation_results = checkpoint(validate_reissued_files(reissued, year))
    rejected_files = write_stage(
        validation_results.filter(col("refusal").isNotNull()), report_path
    )
    for file in rejected_files.toLocalIterator():
        log.warning(
            "Refused %r (%d rows): %s", file.source_file, file.row_count, file.refusal
        )
    # Safe to collect: the naming rule allows at most one accepted file per month.
    accepted_files = (
        validation_results.filter(col("refusal").isNull())
        .select("source_file")
        .collect()
    )
    return reissued.filter(
        col("source_file").isin([file.source_file for file in accepted_files])
    )


class DemandStore:
    """The demand table for all months, with support for merging corrected files incrementally.

    Per-file partial counts are stored alongside the table, separately for the original delivery and corrections.
    Replacing a file is therefore idempotent and needs neither its old trips nor those of other files. The original
    counts and accepted corrections are never lost.
    """

    def __init__(self, spark: SparkSession, folder: str):
        demand_schema = schemas.with_string_column(
            schemas.ZONE_HOUR_COUNTS, "pickup_month"
        )
        partial_schema = schemas.with_string_column(demand_schema, "file_month")
        self._demand = PartitionedTable(
            spark, f"{folder}/demand", demand_schema, "pickup_month"
        )
        self._first = PartitionedTable(
            spark, f"{folder}/demand_by_file", partial_schema, "file_month"
        )
        self._corrections = PartitionedTable(
            spark, f"{folder}/demand_by_corrected_file", partial_schema, "file_month"
        )
        self._corrected = Journal(spark, f"{folder}/corrected_months")

    def read(self) -> DataFrame:
        """Return the stored counts per zone and hour."""
        return self._demand.read().drop("pickup_month")

    def changes(self) -> DataFrame:
        """Compare the stored counts with those of the original delivery."""
        return demand_changes(_sum_partial_counts(self._first.read()), self.read())

    def build(self, raw_trips: DataFrame) -> None:
        """Recompute demand from an original delivery, preserving previously accepted corrections."""
        self._first.overwrite(
            _count_demand_per_file(raw_trips).hint("rebalance", "file_month")
        )
        self._demand.overwrite(
            _sum_partial_counts(self._shares()).hint("rebalance", "pickup_month")
        )

    def replace_files(self, accepted: DataFrame) -> None:
        """Insert, update and delete counts for the files accepted by ``validate_reissue``.

        Only pickup months in which a count changes are rewritten.
        """
        file_names = accepted.select("source_file").distinct()
        replaced_months = self._first.partitions_of(
            file_names.select(file_month("source_file").alias("file_month"))
        )
        new_counts = checkpoint(_count_demand_per_file(accepted))
        current_counts = self._shares()
        affected_months = self._demand.partitions_of(
            current_counts.filter(_is_in_file_months(replaced_months)).unionByName(
                new_counts
            )
        )

        retained_counts = current_counts.filter(
            ~_is_in_file_months(replaced_months)
            & col("pickup_month").isin(affected_months)
        )
        merged = checkpoint(
            _sum_partial_counts(retained_counts.unionByName(new_counts))
        )
        changes = demand_changes(self._demand.read(affected_months), merged).filter(
            col("change") != "keep"
        )
        changed_months = self._demand.partitions_of(
            changes.select(clock.format_month("pickup_date").alias("pickup_month"))
        )

        # Replace the old partial counts last, since a restarted run needs them to find the affected months.
        self._demand.replace_exactly(merged, changed_months)
        self._corrections.replace_exactly(new_counts, replaced_months)
        self._corrected.append(
            {"months": sorted({*self._corrected_months(), *replaced_months})}
        )
        log.info(
            "Replaced the files of %s, which changed demand in %s",
            sorted(replaced_months),
            sorted(changed_months),
        )

    def _corrected_months(self) -> list[str]:
        return self._corrected[-1]["months"] if self._corrected else []

    def _shares(self) -> DataFrame:
        """Return the current per-file partial counts, with corrections superseding the originals."""
        corrected = self._corrected_months()
        return (
            self._first.read()
            .filter(~_is_in_file_months(corrected))
            .unionByName(self._corrections.read(corrected))
        )


def _is_in_file_months(file_months: list[str]) -> Column:
    return col("file_month").isin(file_months).eqNullSafe(True)


def _count_demand_per_file(raw_trips: DataFrame) -> DataFrame:
    """Count valid trips per zone, hour and file. ``file_month`` is null for files that no reissue can replace."""
    trips = raw_trips.filter(is_valid()).withColumn(
        "pickup_hour", clock.hour_of(PICKUP)
    )
    return zone_hour_counts_by(trips, "source_file").select(
        *schemas.ZONE_HOUR_COUNTS.names,
        clock.format_month("pickup_date").alias("pickup_month"),
        when(is_monthly_file("source_file"), file_month("source_file")).alias(
            "file_month"
        ),
    )


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy(*ZONE_HOUR, "pickup_month").agg(
        F.sum("total_demand").alias("total_demand")
    )
