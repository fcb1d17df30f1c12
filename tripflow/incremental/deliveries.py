"""Sync the ingested trips with source deliveries and track which delivery is current for each month."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from tripflow.functions.file_names import DEFAULT_YEAR
from tripflow.functions.numbers import checksum
from tripflow.incremental.compaction import TableCompactor
from tripflow.operators.cleaning import ingested_trips
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.trips import Delivery
from tripflow.storage import files
from tripflow.storage.ledger import StageManifest
from tripflow.storage.months import month_partition_value, filter_by_months
from tripflow.storage.parquet import PartitionedTable

log = logging.getLogger(__name__)

_CORRECTED = "corrected"


class IngestedTripsTable:
    """The ingested trips table and its manifest.

    A month partition is rewritten only if its rows change. An accepted correction supersedes the original delivery
    for its month, even if that delivery changes later. Only another correction can replace it.
    """

    def __init__(self, table: PartitionedTable, manifest: StageManifest):
        self._table = table
        self._ledger = manifest

    def load(self, delivery: Delivery, year: int = DEFAULT_YEAR) -> set[str]:
        """Ingest and return the new and changed months of an original delivery.

        Months missing from the delivery are retained. Monthly files unchanged since ingestion are not opened.
        """
        self._finish_compaction()
        source_states = delivery.states()
        delivery_digest = files.digest([sorted(source_states.items()), year])
        if (
            self._ledger.notes.get("landed") == delivery_digest
            and not self._ledger.broken()
        ):
            return set()

        def compute_month_digest(month: str) -> str:
            return files.digest(
                [source_states.get(month), source_states.get(files.UNPARTITIONED)]
            )

        entries = self._ledger.receipts
        intact_months = self._ledger.intact()
        skipped = {
            month for month, entry in entries.items() if entry["read"] == _CORRECTED
        }
        skipped |= {
            month
            for month in intact_months
            if entries[month]["read"] == compute_month_digest(month)
        }
        trips = ingested_trips(delivery.read(skipped_months=skipped), year).filter(
            ~month_partition_value().isin(sorted(skipped))
        )
        unchanged, written = self._replace_changed(trips, intact_months - skipped)
        self._ledger.sign(
            {month: compute_month_digest(month) for month in unchanged | written},
            same_rows=unchanged,
            landed=delivery_digest,
        )
        return written

    def correct(self, accepted: DataFrame, year: int = DEFAULT_YEAR) -> set[str]:
        """Overwrite or add the months of the files accepted by ``validate_reissue`` and return those that changed."""
        self._finish_compaction()
        unchanged, written = self._replace_changed(
            ingested_trips(accepted, year), self._ledger.intact()
        )
        if written or any(
            self._ledger.receipts[month]["read"] != _CORRECTED for month in unchanged
        ):
            self._ledger.sign(
                dict.fromkeys(unchanged | written, _CORRECTED), same_rows=unchanged
            )
        return written

    def _replace_changed(
        self, trips: DataFrame, intact_months: Collection[str]
    ) -> tuple[set[str], set[str]]:
        """Write ``trips``, skipping ``intact_months`` whose checksums match. Return the (unchanged, written) months."""
        new_checksums = _compute_monthly_checksums(trips, intact_months)
        unchanged = {
            month
            for month, value in _compute_monthly_checksums(
                self._table.read(), new_checksums
            ).items()
            if value == new_checksums[month]
        }
        previous_states = self._ledger.stored()
        with self._ledger.writing():
            self._table.replace_partitions(
                trips.filter(~month_partition_value().isin(sorted(unchanged)))
            )
        written = {
            month
            for month, state in self._ledger.stored().items()
            if state != previous_states.get(month)
        }
        log.info("Wrote the months %s of %s", sorted(written), self._table.path)
        return unchanged, written

    def _finish_compaction(self) -> None:
        # If resumed later, a pending compaction would overwrite newly written months with its stale staging copy.
        TableCompactor(self._table.spark, self._table.path, self._ledger).finish()


def _compute_monthly_checksums(
    trips: DataFrame, months: Collection[str]
) -> dict[str, str]:
    if not months:
        return {}
    return dict(
        filter_by_months(trips, months)
        .groupBy(month_partition_value())
        .agg(checksum(*TRIP_COLUMNS))
        .collect()
    )
