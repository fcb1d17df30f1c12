"""Incremental loading of trip files into a star schema with stable time dimension keys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripflow import schemas
from tripflow.concurrency import map_concurrently
from tripflow.operators import star
from tripflow.operators.cleaning import valid_trips
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import HOUR
from tripflow.sources.local import create_local_dataframe
from tripflow.storage.files import Journal
from tripflow.storage.parquet import PartitionedTable
from tripflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_TABLE_SCHEMAS = {
    "dim_time": schemas.with_string_column(schemas.STAR["dim_time"], "first_file"),
    "fact_weather": schemas.STAR["fact_weather"],
    "fact_taxi_trip": schemas.STAR["fact_taxi_trip"],
    "files": StructType().add("source_file", "string"),
}


class IncrementalStarSchema:
    """Loads trip files incrementally into ``dim_time``, ``fact_weather`` and ``fact_taxi_trip``.

    Each file is a numbered load with its own partition in each table, holding its trips and any hours not seen in
    earlier loads. A load is committed to the journal after all its partitions are written and is never rewritten.
    ``read`` returns only committed loads, so the tables stay consistent after an interruption. The next run
    overwrites any uncommitted partitions, so plain Parquet readers also see each trip exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._loads = Journal(spark, f"{folder}/loads")
        self._tables = {
            name: PartitionedTable(
                spark,
                f"{folder}/{name}",
                StructType([*schema]).add("load", "long"),
                "load",
            )
            for name, schema in _TABLE_SCHEMAS.items()
        }

    @property
    def loaded_files(self) -> list[str]:
        """The names of the committed files, in load order."""
        return [
            file.source_file
            for file in self._finished("files").orderBy("load").collect()
        ]

    def read(self, table: str) -> DataFrame:
        """Return a table's committed rows. ``dim_time`` also includes the file that introduced each hour."""
        return self._finished(table).drop("load")

    def add_files(self, raw_trips: DataFrame, weather: DataFrame) -> None:
        """Add the files in ``raw_trips`` that have not been loaded yet, in file name order.

        All pending partitions are written in one pass to maximise parallelism and avoid a scan per file. The
        loads are then committed one by one. ``weather`` must have the schema of the weather fact table.
        """
        # Collects one name per new file, no more than the driver already holds to plan the scan.
        source_files = raw_trips.select("source_file").distinct()
        pending = sorted(
            file.source_file
            for file in source_files.subtract(self.read("files")).collect()
        )
        map_concurrently(self._spark, self._void_unfinished, self._tables.values())
        if not pending:
            return
        load_ids = {
            name: load_id for load_id, name in enumerate(pending, len(self._loads) + 1)
        }
        new_rows = self._additions(raw_trips, weather, load_ids)
        map_concurrently(
            self._spark,
            lambda table: self._tables[table].replace_partitions(new_rows[table]),
            new_rows,
        )
        for name, load_id in load_ids.items():
            self._loads.append({"source_file": name, "load": load_id})
            log.info("Added %r to %s as load %d", name, self._folder, load_id)

    def hour_summary(self) -> DataFrame:
        """Return the time id, first file, trip count and weather for each stored hour."""
        return (
            self.read("dim_time")
            .join(star.trips_per_hour(self.read("fact_taxi_trip")), list(HOUR))
            .join(self.read("fact_weather"), list(HOUR))
            .select(
                "time_id",
                *HOUR,
                "first_file",
                "trips",
                "temperature",
                "precipitation",
                "weathercode",
            )
        )

    def _additions(
        self, raw_trips: DataFrame, weather: DataFrame, load_ids: dict[str, int]
    ) -> dict[str, DataFrame]:
        """Build the new rows for each table, tagged with their ``load`` id."""
        files = broadcast_if_small(
            create_local_dataframe(
                self._spark, list(load_ids.items()), "source_file STRING, load BIGINT"
            )
        )
        trips = valid_trips(raw_trips.join(files, "source_file"), "load")

        stored_hours = self.read("dim_time")
        new_hours = checkpoint(
            star.trips_per_hour(trips, "load")
            .groupBy(*HOUR)
            .agg(F.min("load").alias("load"))
            .join(stored_hours, list(HOUR), "left_anti")
            .join(files.withColumnRenamed("source_file", "first_file"), "load")
        )
        return {
            "fact_taxi_trip": star.fact_taxi_trip(trips, "load"),
            "dim_time": star.dim_time(
                new_hours, "load", "first_file", after_id=stored_hours.count()
            ),
            "fact_weather": new_hours.drop("first_file").join(
                weather, list(HOUR), "left"
            ),
            "files": files,
        }

    def _finished(self, table: str) -> DataFrame:
        return self._tables[table].read().filter(col("load") <= len(self._loads))

    def _void_unfinished(self, table: PartitionedTable) -> None:
        """Truncate uncommitted partitions, as their load ids may be reused by files that write no rows to them."""
        if uncommitted := table.partitions_of(
            table.read().filter(col("load") > len(self._loads))
        ):
            table.replace_exactly(
                create_local_dataframe(self._spark, [], table.schema), uncommitted
            )
