"""End-to-end pipeline from landing files to exports and model, incremental by month and resumable."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import cache, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tripflow.concurrency import map_with_dependencies
from tripflow.functions import clock
from tripflow.functions.file_names import DEFAULT_YEAR, year_glob
from tripflow.functions.numbers import checksum, is_finite
from tripflow.incremental.deliveries import IngestedTripsTable
from tripflow.incremental.reissues import validate_reissue
from tripflow.model.predictor import DemandPredictor, saved_versions
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.model.training import train_and_save
from tripflow.plans.dataset import Dataset
from tripflow.plans.warehouse import HOURLY_TABLES, REJECTED_FILES_PATH, Warehouse
from tripflow.schemas import PICKUP
from tripflow.sources.trips import Delivery, read_trip_files
from tripflow.sources.weather import read_weather_files
from tripflow.sources.zones import read_zone_file
from tripflow.storage import files
from tripflow.storage.files import UNPARTITIONED
from tripflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)


class Source(NamedTuple):
    """An input's path, used for change detection, and the function that reads it."""

    path: str
    read: Callable[[], DataFrame]


class Inputs(NamedTuple):
    """Pipeline inputs. If one is omitted, the stage that reads it keeps its existing output."""

    trips: Delivery | None = None
    weather: Source | None = None
    zones: Source | None = None
    reissued: Source | None = None

    @classmethod
    def of_dataset(cls, data: Dataset, with_reissue: bool = False) -> "Inputs":
        """Build inputs from the tables present in a dataset directory."""

        def get_source(table: str, read: Callable[[], DataFrame]) -> Source | None:
            return Source(data.path(table), read) if data.has(table) else None

        return cls(
            data.first_delivery() if data.has("raw_trips") else None,
            get_source("weather_payloads", data.weather_payloads),
            get_source("zone_lookup", data.zone_lookup),
            get_source("reissued_trips", data.reissued_trips) if with_reissue else None,
        )

    @classmethod
    def of_landed_files(
        cls,
        warehouse: Warehouse,
        trips_dir: str | None,
        weather_dir: str | None,
        zones_path: str | None,
        reissued_dir: str | None = None,
        year: int = DEFAULT_YEAR,
    ) -> "Inputs":
        """Build inputs from landing paths: initial and reissued monthly Parquet, weather JSON and the zone CSV."""
        spark = warehouse.spark
        return cls(
            trips_dir and Delivery(spark, trips_dir, year_glob(year)),
            weather_dir
            and Source(weather_dir, lambda: read_weather_files(spark, weather_dir)),
            zones_path
            and Source(
                zones_path,
                lambda: warehouse.load_zones(read_zone_file(spark, zones_path)),
            ),
            reissued_dir
            and Source(reissued_dir, lambda: read_trip_files(spark, reissued_dir)),
        )


class Stage(NamedTuple):
    """A pipeline step that depends on the inputs and upstream stages listed in ``needs``.

    A ``by_month`` stage receives the file months to overwrite, or None for all. A stage runs when a dependency
    changes. For entries in ``measured_by``, change detection uses only the result of the given function.
    """

    needs: list[str]
    run: Callable[..., object]
    by_month: bool = False
    measured_by: Mapping[str, Callable[[], Mapping[str, object]]] = {}


class WarehouseState:
    """Cache of a warehouse's ledgers, file listings and derived results, each invalidated when its stages write.

    External writes are not detected, so an instance must not outlive the job that created it.
    """

    def __init__(self, warehouse: Warehouse):
        self.ledger = cache(warehouse.ledger)
        self._warehouse = warehouse
        self._results: dict[tuple[str, str], Any] = {}

    def weather_checksums(self) -> dict[str, str]:
        """Return a checksum of the weather joined to each file month's trips."""
        return self._once(
            "weather_checksums",
            ["clean", "load_weather"],
            self._warehouse.weather_checksums,
        )

    def demand(self) -> DataFrame:
        """Return the model's input table, checkpointed for reuse by the checksum, training and export."""
        return self._once(
            "demand", ["publish_trips"], lambda: checkpoint(self._warehouse.demand())
        )

    def demand_checksum(self) -> str:
        """Return a checksum of the model's input table."""
        df = self.demand()
        return self._once(
            "demand_checksum",
            ["publish_trips"],
            lambda: df.agg(checksum(*df.columns)).first()[0],
        )

    def _once(
        self, name: str, upstream_stages: list[str], compute: Callable[[], Any]
    ) -> Any:
        key = name, files.digest(
            [self.ledger(stage).versions() for stage in upstream_stages]
        )
        if key not in self._results:
            self._results[key] = compute()
        return self._results[key]


def _downstream_stages(
    inputs: Inputs, warehouse: Warehouse, settings: ModelSettings, state: WarehouseState
) -> dict[str, Stage]:
    """Return the stages after ingest, in order. Only ``by_month`` stages read trips; the rest use hourly counts."""
    model_path = warehouse.path("model")

    def get_demand_state() -> dict[str, object]:
        return {UNPARTITIONED: state.demand_checksum()}

    measured_by_demand = {"publish_trips": get_demand_state}
    return {
        "clean": Stage(["ingest"], warehouse.clean_months, by_month=True),
        "load_weather": Stage(
            ["weather"], lambda: warehouse.load_weather(inputs.weather.read())
        ),
        "enrich": Stage(
            ["clean", "load_weather"],
            warehouse.enrich_months,
            by_month=True,
            measured_by={"load_weather": state.weather_checksums},
        ),
        "publish_trips": Stage(
            ["enrich"],
            lambda months: warehouse.publish_trips(
                warehouse.enriched(), months, "taxi_weather"
            ),
            by_month=True,
        ),
        "publish_hours": Stage(["publish_trips"], warehouse.publish_hours),
        "publish_zones": Stage(
            ["zones"], lambda: warehouse.publish_zones(inputs.zones.read())
        ),
        "export_trips": Stage(["publish_trips"], warehouse.export_trips, by_month=True),
        "export_hours": Stage(
            ["publish_hours"], lambda: warehouse.export_star(HOURLY_TABLES)
        ),
        "export_zones": Stage(
            ["publish_zones"], lambda: warehouse.export_star(["dim_location"])
        ),
        "zone_totals": Stage(
            ["publish_trips"],
            lambda: warehouse.export_zone_totals(warehouse.zone_hours(), "trips"),
        ),
        "borough_totals": Stage(
            ["publish_trips", "publish_zones"],
            lambda: warehouse.export_borough_totals(
                warehouse.zone_hours(), warehouse.star_table("dim_location"), "trips"
            ),
        ),
        "train": Stage(
            ["publish_trips"],
            lambda: train_and_save(state.demand(), model_path, settings),
            measured_by=measured_by_demand
            | {"settings": lambda: {UNPARTITIONED: settings}},
        ),
        "export_predictions": Stage(
            ["publish_trips", "train"],
            lambda: warehouse.export_predictions(
                state.demand(), DemandPredictor.load(warehouse.spark, model_path)
            ),
            measured_by=measured_by_demand
            | {
                "train": lambda: {
                    UNPARTITIONED: saved_versions(warehouse.spark, model_path)[-1][
                        "folder"
                    ]
                }
            },
        ),
    }


def run_stages(
    inputs: Inputs,
    warehouse: Warehouse,
    only: Collection[str] | None = None,
    year: int = DEFAULT_YEAR,
    settings: ModelSettings = DEFAULT_SETTINGS,
    replacing: Mapping[str, Stage] | None = None,
    state: WarehouseState | None = None,
) -> list[str]:
    """Update all stages, or those in ``only``, in dependency order and return the names of those that wrote output.

    A completed stage records the state of its inputs and output files in its ledger, per file month for trip data.
    Anything unchanged is skipped, so trips are read only for new or corrected months. An interrupted partition is
    rerun, and no stage consumes a partition that has no ledger entry.
    Independent stages run concurrently. Entries in ``replacing`` override the stages of the same name.
    Share one ``state`` across consecutive runs within a job so that unchanged outputs are inspected only once.
    """
    state = state or WarehouseState(warehouse)
    stages = _downstream_stages(inputs, warehouse, settings, state) | dict(
        replacing or {}
    )
    dependencies = {"ingest": []} | {
        name: stage.needs for name, stage in stages.items()
    }
    if unknown := set(only or ()).difference(dependencies):
        raise ValueError(
            f"No such stage: {', '.join(sorted(unknown))}. The stages are {', '.join(dependencies)}."
        )
    run = _PipelineRun(inputs, warehouse, state)

    def update_stage(name: str) -> bool:
        updated = (
            run.ingest(year) if name == "ingest" else run.update(name, stages[name])
        )
        log.info("Stage %s %s", name, "has run" if updated else "is up to date")
        return updated

    selected = {
        name: upstream
        for name, upstream in dependencies.items()
        if only is None or name in only
    }
    return [
        name
        for name, updated in map_with_dependencies(
            warehouse.spark, update_stage, selected
        ).items()
        if updated
    ]


class _PipelineRun:
    def __init__(self, inputs: Inputs, warehouse: Warehouse, state: WarehouseState):
        self._inputs = inputs
        self._warehouse = warehouse
        self._ledger = state.ledger

    def ingest(self, year: int) -> bool:
        table = IngestedTripsTable(
            self._warehouse.ingested_table, self._ledger("ingest")
        )
        written_months = set()
        if self._inputs.trips:
            written_months |= table.load(self._inputs.trips, year)
        elif not self._ledger("ingest").has_run:
            raise ValueError("The location of the trips input is missing")
        if reissued := self._inputs.reissued:
            written_months |= table.correct(
                validate_reissue(
                    reissued.read(), self._warehouse.path(REJECTED_FILES_PATH), year
                ),
                year,
            )
        return bool(written_months)

    def update(self, name: str, stage: Stage) -> bool:
        ledger = self._ledger(name)
        for input_name in set(stage.needs).intersection(Inputs._fields):
            if not getattr(self._inputs, input_name):
                if ledger.has_run:
                    return False
                raise ValueError(f"The location of the {input_name} input is missing")

        input_digests = self._reads(stage)
        stale_partitions = ledger.stale(input_digests)
        if ledger.has_run and not stale_partitions:
            return False
        months = (
            stale_partitions
            if stage.by_month
            and ledger.has_run
            and UNPARTITIONED not in stale_partitions
            else None
        )
        with ledger.writing():
            stage.run(*([months] if stage.by_month else []))
        if months is None:
            ledger.sign_all(input_digests)
        else:
            ledger.sign({month: input_digests.get(month) for month in months})
        return True

    def _reads(self, stage: Stage) -> dict[str, str]:
        """Return a digest of the current inputs for each of the stage's output partitions."""
        states = {dependency: self._state(dependency) for dependency in stage.needs}
        states |= {
            dependency: get_state()
            for dependency, get_state in stage.measured_by.items()
        }
        if not stage.by_month:
            return {UNPARTITIONED: files.digest(states)}
        return {
            partition: files.digest([state.get(partition) for state in states.values()])
            for partition in states[stage.needs[0]]
        }

    def _state(self, dependency: str) -> Mapping[str, object]:
        if dependency in Inputs._fields:
            return {
                UNPARTITIONED: files.compute_fingerprint(
                    self._warehouse.spark, [getattr(self._inputs, dependency).path]
                )
            }
        ledger = self._ledger(dependency)
        if not ledger.has_run or ledger.broken():
            months_text = "".join(
                f" for month {month}"
                for month in sorted(ledger.broken())
                if month != UNPARTITIONED
            )
            hint = (
                "run it with that month's file"
                if dependency == "ingest" and months_text
                else "run it first"
            )
            raise RuntimeError(
                f"Stage {dependency} has no finished output{months_text} in {self._warehouse.root}; {hint}"
            )
        return ledger.versions()


def _read_outputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "taxi_processed": warehouse.ingested(),
        "taxi_cleaned": warehouse.cleaned(),
        "taxi_weather": warehouse.enriched(),
        **warehouse.star_tables(),
        "total_trips_per_zone": warehouse.zone_totals(),
        "total_trips_per_borough": warehouse.borough_totals(),
        "fact_predicted_demand": warehouse.predictions().withColumnRenamed(
            "total_demand", "total_trip"
        ),
    }


def _size_aggregates(df: DataFrame) -> list[Column]:
    trip_total = (
        zeroifnull(F.sum("total_trip"))
        if "total_trip" in df.columns
        else lit(None).cast("long")
    )
    return [count("*").alias("row_count"), trip_total.alias("trip_total")]


def output_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each output's row count and, for outputs with trip counts, their total."""
    sizes = (
        df.agg(lit(name).alias("output_name"), *_size_aggregates(df))
        for name, df in _read_outputs(warehouse).items()
    )
    return reduce(DataFrame.unionByName, sizes)


def daily_output_sizes(warehouse: Warehouse) -> DataFrame:
    """Return ``output_sizes`` by pickup date, with the sum of finite positive fares for trip-level outputs.

    The ``period_label`` is ``unknown`` for a null pickup time, and ``all`` for an output without dates.
    """

    def aggregate_by_day(name: str, df: DataFrame) -> DataFrame:
        valid_fare = when(
            is_finite("fare_amount") & (col("fare_amount") > 0), col("fare_amount")
        )
        fare_total = (
            zeroifnull(F.sum(valid_fare)) if PICKUP in df.columns else lit(None)
        )
        time_column = next(
            (column for column in (PICKUP, "pickup_date") if column in df.columns), None
        )
        grouped = df.groupBy(clock.day_of(time_column or lit(None)).alias("day"))
        label = coalesce(
            clock.date_text("day"), lit("unknown" if time_column else "all")
        )
        return (
            grouped.agg(
                *_size_aggregates(df), fare_total.cast("double").alias("fare_total")
            )
            .select(lit(name).alias("output_name"), label.alias("period_label"), "*")
            .drop("day")
        )

    return reduce(
        DataFrame.unionByName,
        (aggregate_by_day(name, df) for name, df in _read_outputs(warehouse).items()),
    )
