"""Shared fixtures for the local Spark session and the test datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests import samples
from tripflow.model.predictor import MODEL_PATH_CONFIG_KEY, DemandPredictor
from tripflow.plans import modelling
from tripflow.plans.dataset import Dataset
from tripflow.session import build_session

settings.register_profile(
    "spark",
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            MODEL_PATH_CONFIG_KEY: str(base_dir / "model"),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST so every test also checks that results are independent of it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def city(spark, data_root) -> Dataset:
    """Dataset with six months of trips for one city (about 40,000 trips)."""
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    """Edge-case dataset: a few hundred rows with nulls, duplicates, ties and boundary values."""
    return Dataset(
        spark,
        samples.write_dataset(
            tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """Dataset in which every table is empty."""
    return Dataset(spark, samples.write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["city", "awkward", "empty"])
def dataset(request) -> Dataset:
    """Parametrize a test over all three datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model_path(spark, city, tmp_path_factory) -> str:
    """Train a small demand model on the city dataset and return its path."""
    path = str(tmp_path_factory.mktemp("model"))
    modelling.train_demand_model(spark, city.folder, path, samples.SMALL_MODEL)
    return path


@pytest.fixture(scope="session")
def predictor(spark, model_path) -> DemandPredictor:
    return DemandPredictor.load(spark, model_path)
