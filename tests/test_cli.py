"""Test the CLI commands against raw landing files."""

import os

import pandas as pd
import pytest

from tests.samples import (
    land_trips,
    make_score_request,
    make_trip,
    make_weather_body,
    write_table,
)
from tripflow.cli import discover_jobs, main


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landed")
    land_trips(
        landing_dir / "trips",
        "2025-01",
        [make_trip(), make_trip(), make_trip(origin=2), make_trip(fare=0.0)],
    )
    write_table(
        landing_dir / "requests/asked.parquet",
        "score_requests",
        [make_score_request(1), make_score_request(2, "soon")],
    )
    (landing_dir / "weather").mkdir()
    (landing_dir / "weather/january.json").write_text(
        make_weather_body(("2025-01-06T08:00", 1.5, 0, 3))
    )
    (landing_dir / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Market,Core\nx,,,\n"
    )
    return landing_dir


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_run_builds_warehouse_at_relative_path(spark, landed, tmp_path, capsys):
    input_args = [
        "--trips",
        landed / "trips",
        "--weather",
        landed / "weather",
        "--zones",
        landed / "zones.csv",
    ]
    run(
        "run",
        *input_args,
        "--out",
        os.path.relpath(tmp_path / "ware house"),
        "--database",
        "from_files",
        "--trees",
        2
    )

    assert "fact_predicted_demand" in capsys.readouterr().out
    assert spark.table("from_files.fact_weather").collect() == [
        ("2025-01-06", 8, 1.5, 0.0, 3)
    ]
    assert len(pd.read_parquet(tmp_path / "ware house/star/fact_taxi_trip")) == 3
    (export_file,) = (tmp_path / "ware house/exports/total_trips_per_borough").glob(
        "*.csv"
    )
    assert export_file.read_text() == "borough,total_trip\nNorth,2\n"


def test_jobs_lists_every_job_with_its_description(capsys):
    run("jobs")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: job.__doc__ for name, job in discover_jobs().items()}


def test_job_saves_result_without_overwriting_existing_output(spark, awkward, tmp_path):
    command = [
        "job",
        "time_category_counts",
        "--data",
        awkward.folder,
        "--save",
        tmp_path / "result",
    ]
    run(*command)
    with pytest.raises(Exception, match="already exists"):
        run(*command)
    assert (
        pd.read_parquet(tmp_path / "result")["count"].sum() == awkward.trips().count()
    )


def test_jobs_read_raw_landing_files(spark, landed):
    assert discover_jobs()["ingest_monthly_files"](spark, str(landed)).count() == 4
    assert discover_jobs()["reconcile_star_totals"](spark, str(landed)).collect() == [
        ("2025-01", 3, 1, 2, 1, 0, 0, 3)
    ]


def test_rejects_invalid_or_missing_options(spark, awkward, tmp_path):
    with pytest.raises(SystemExit, match="does not take --model"):
        run("job", "dim_time", "--data", awkward.folder, "--model", tmp_path)
    with pytest.raises(SystemExit, match="no demand model"):
        run("predict", awkward.path("score_requests"), "--model", tmp_path)
    with pytest.raises(SystemExit, match="needs --zones"):
        run("stream", "boroughs", "--landing", tmp_path, "--out", tmp_path)


def test_predict_scores_a_table(spark, landed, model_path, tmp_path):
    run(
        "predict",
        landed / "requests",
        "--model",
        model_path,
        "--save",
        tmp_path / "scored",
    )
    assert pd.read_parquet(tmp_path / "scored").whole_trips.notna().sum() == 2


@pytest.mark.parametrize(
    "kind, source, rows",
    [
        ("ingest", "trips", 4),
        ("enrich", "trips", 3),
        ("demand", "trips", 2),
        ("boroughs", "trips", 1),
        ("weather", "weather", 1),
        ("predict", "requests", 1),
    ],
)
def test_each_stream_writes_plain_parquet_table(
    spark, landed, model_path, tmp_path, kind, source, rows
):
    lookup_args = [
        "--weather",
        landed / "weather",
        "--zones",
        landed / "zones.csv",
        "--model",
        model_path,
    ]
    run("stream", kind, "--landing", landed / source, "--out", tmp_path, *lookup_args)
    assert spark.read.parquet(str(tmp_path / "table")).count() == rows
