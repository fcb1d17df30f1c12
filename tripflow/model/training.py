"""Training for the gradient-boosted demand model."""

import logging
import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripflow.concurrency import repartition_across_cores
from tripflow.model.evaluation import evaluate
from tripflow.model.features import LABEL, PREDICTION
from tripflow.model.predictor import DemandPredictor
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.operators.demand import split_demand
from tripflow.schemas import ZONE_HOUR
from tripflow.storage import files
from tripflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)

# MLlib trees accept only finite values. Missing values are imputed with a sentinel below any real value so that
# a split can isolate them; infinities are clipped to the maximum magnitude.
_MISSING_SENTINEL = -9999.0
_MAX_FEATURE_MAGNITUDE = 1e30
_FEATURES_COLUMN = "_model_features"

FIT_TASKS_CONFIG_KEY = "spark.tripflow.fitTasks"


def train_and_save(
    demand_df: DataFrame, path: str | None, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on 80% of ``demand_df``, save the model to ``path``, then reload it and evaluate on the holdout set.

    Returns all rows with ``held_out``, their prediction, and the holdout ``mae`` and ``r2_pct``. The metrics
    are also saved alongside the model.
    """
    spark = demand_df.sparkSession
    split_df = checkpoint(split_demand(demand_df, seed=settings.seed))
    version_path = fit_model(split_df.filter(~col("held_out")), settings).save(
        spark, path
    )

    scored_df = DemandPredictor.load(spark, path).predict(
        repartition_across_cores(split_df, *ZONE_HOUR)
    )
    metrics = evaluate(scored_df.filter("held_out")).first()
    files.write_json_atomic(
        spark, f"{version_path}/held_out_errors.json", metrics.asDict()
    )
    log.info("Saved %s; on %d held-out rows MAE is %s and R² is %s%%", path, *metrics)
    return scored_df.withColumns(
        {name: lit(metrics[name]).cast("double") for name in ("mae", "r2_pct")}
    )


def fit_model(
    train_df: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    task_fraction: float = 1.0,
) -> DemandPredictor:
    """Fit gradient-boosted trees with squared error loss on all of ``train_df``, including rows without weather.

    Missing value imputation is part of the returned model, so scoring is always consistent with training.
    Apart from rounding, the result is independent of row order and partitioning. If the input is empty, the
    model predicts zero.

    ``train_df`` is scanned twice, so materialize it first if it is expensive to compute. A ``task_fraction`` below 1
    uses that fraction of ``get_fit_parallelism``, which is slower but cheaper and suits many concurrent fits.
    """
    input_df = train_df.select(*settings.features, LABEL)
    date_col = "pickup_date" if "pickup_date" in train_df.columns else lit(None)
    training_days = {
        value for (value,) in train_df.select(date_col).distinct().collect()
    }
    if not training_days:
        log.warning("There are no training rows; the model will predict zero")
        input_df = input_df.sparkSession.range(1).select(
            *(lit(0).alias(name) for name in input_df.columns)
        )

    preprocessor = _build_preprocessing_pipeline(settings.features)
    num_partitions = math.ceil(
        task_fraction * get_fit_parallelism(input_df.sparkSession)
    )
    sorted_df = input_df.repartition(
        num_partitions, *input_df.columns
    ).sortWithinPartitions(*input_df.columns)
    regressor = GBTRegressor(
        featuresCol=_FEATURES_COLUMN,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        # MLlib fits each tree to twice the residuals, so its step size is half the learning rate.
        stepSize=settings.learning_rate / 2,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    features_df = checkpoint(
        preprocessor.transform(sorted_df).select(_FEATURES_COLUMN, LABEL)
    )
    model = PipelineModel([*preprocessor.stages, regressor.fit(features_df)])
    return DemandPredictor(
        model, settings, frozenset(str(value) for value in training_days if value)
    )


def get_fit_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per fit: ``spark.tripflow.fitTasks``, defaulting to half the cluster's cores.

    Each tree level scans the rows and then merges one set of histograms per task. More tasks speed up the scan
    but slow down the merge. The two balance at about the square root of the row count over 5,000.
    """
    return int(
        spark.conf.get(FIT_TASKS_CONFIG_KEY, None)
        or math.ceil(spark.sparkContext.defaultParallelism / 2)
    )


def _build_preprocessing_pipeline(features: tuple[str, ...]) -> PipelineModel:
    imputed_exprs = {
        f"_model_{name}": f"greatest(least(coalesce(nanvl(double({name}), NULL), {_MISSING_SENTINEL}D), {_MAX_FEATURE_MAGNITUDE}), -{_MAX_FEATURE_MAGNITUDE})"
        for name in features
    }
    columns = ", ".join(f"{expr} AS {name}" for name, expr in imputed_exprs.items())
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            VectorAssembler(inputCols=list(imputed_exprs), outputCol=_FEATURES_COLUMN),
        ]
    )
