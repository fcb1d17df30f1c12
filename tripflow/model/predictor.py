"""Save, load and apply a fitted demand model. Scoring runs on the executors without a shuffle."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripflow.model.features import PREDICTION, has_invalid_date, prepare_features
from tripflow.model.settings import ModelSettings
from tripflow.storage.files import Journal

MODEL_PATH_CONFIG_KEY = "spark.tripflow.modelPath"
DEFAULT_MODEL_PATH = "models/demand"

# Default scenarios for ``what_if``: clear weather, and 2 mm of light rain.
WEATHER_SCENARIOS = {
    "predicted_dry": {"precipitation": 0.0, "weathercode": 0.0},
    "predicted_rain": {"precipitation": 2.0, "weathercode": 61.0},
}


@dataclass(frozen=True)
class DemandPredictor:
    """Predicts trips per zone and hour for batch or streaming DataFrames. Trained on ``training_days``."""

    model: PipelineModel
    settings: ModelSettings
    training_days: frozenset[str] = frozenset()

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "DemandPredictor":
        """Load the latest model version from ``resolve_model_path``. Raises ``FileNotFoundError`` if there is none."""
        path = resolve_model_path(spark, path)
        if not (versions := saved_versions(spark, path)):
            raise FileNotFoundError(
                f"There is no demand model at {path}; train one first"
            )
        latest = versions[-1]
        settings = ModelSettings(
            **latest["settings"] | {"features": tuple(latest["settings"]["features"])}
        )
        model = PipelineModel.read().session(spark).load(f"{path}/{latest['folder']}")
        return cls(model, settings, frozenset(latest.get("training_days", ())))

    def save(
        self, spark: SparkSession, path: str | None = None, **notes: object
    ) -> str:
        """Save this model as the latest version under ``resolve_model_path`` and return the version's directory.

        The new version becomes visible only once it is committed to the journal. Scoring jobs therefore never
        read a partially written model, and an interrupted save leaves the previous version in use.
        """
        path = resolve_model_path(spark, path)
        version_dir = f"trees-{uuid.uuid4().hex[:12]}"
        self.model.write().session(spark).save(f"{path}/{version_dir}")
        version = {
            "folder": version_dir,
            "settings": asdict(self.settings),
            "training_days": sorted(self.training_days),
        }
        saved_versions(spark, path).append(version | notes)
        return f"{path}/{version_dir}"

    @property
    def gain_shares(self) -> dict[str, float]:
        """Gain-based importance: each feature's share of the total error reduction from tree splits."""
        return dict(
            zip(
                self.settings.features,
                self.model.stages[-1].featureImportances.toArray().tolist(),
            )
        )

    def predict(self, df: DataFrame, whole: bool = False) -> DataFrame:
        """Add ``predicted_demand`` to every row, without rounding or clipping.

        Features are matched by name, and both null and NaN are treated as missing. If ``whole`` is set, also
        add ``whole_trips``, the prediction truncated toward zero.
        """
        prepared_df = prepare_features(df, self.settings.features).drop(PREDICTION)
        quoted_cols = (f"`{name.replace('`', '``')}`" for name in prepared_df.columns)
        scored_df = self.model.transform(prepared_df).select(*quoted_cols, PREDICTION)
        return (
            scored_df.withColumn("whole_trips", col(PREDICTION).cast("long"))
            if whole
            else scored_df
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id``, weekday and prediction for each request, excluding ``invalid_date_requests``."""
        scored_df = self.predict(requests).filter(~has_invalid_date(requests))
        return scored_df.select("request_id", "day_of_week", PREDICTION)

    def what_if(
        self,
        df: DataFrame,
        scenarios: Mapping[str, Mapping[str, float]] = WEATHER_SCENARIOS,
    ) -> DataFrame:
        """Run ``predict`` and add one prediction column per scenario, using that scenario's feature overrides."""
        df = prepare_features(df, self.settings.features)
        for output_col, overrides in scenarios.items():
            backup_names = {name: f"_actual_{name}" for name in overrides}
            scenario_df = df.withColumnsRenamed(backup_names).withColumns(
                {name: lit(value) for name, value in overrides.items()}
            )
            renames = {
                PREDICTION: output_col,
                **{backup: name for name, backup in backup_names.items()},
            }
            df = self.predict(scenario_df).drop(*overrides).withColumnsRenamed(renames)
        return self.predict(df)


def resolve_model_path(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, falling back to ``spark.tripflow.modelPath`` and then ``models/demand``."""
    return path or spark.conf.get(MODEL_PATH_CONFIG_KEY, DEFAULT_MODEL_PATH)


def saved_versions(spark: SparkSession, path: str) -> Journal:
    """Return the journal with the ``folder`` and ``settings`` of each model version at ``path``, oldest first."""
    return Journal(spark, f"{path}/versions")


def invalid_date_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose ``pickup_date`` is non-null but is not a valid ``YYYY-MM-DD`` date."""
    return requests.filter(has_invalid_date(requests))
