"""Feature importance for the demand model, measured on held-out rows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    inline,
    lead,
    lit,
    pmod,
    sqrt,
    stddev,
    struct,
    when,
    xxhash64,
)

from tripflow.concurrency import map_concurrently
from tripflow.functions import nested_literal
from tripflow.model.features import FEATURES, LABEL, PREDICTION, WEATHER_FEATURES
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.model.training import fit_model
from tripflow.operators.demand import split_demand
from tripflow.schemas import ZONE_HOUR
from tripflow.storage.scratch import checkpoint

ALL_WEATHER = "all_weather"
_ROWS_PER_SHUFFLE_GROUP = 1000


def feature_importance(
    demand: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure importance as the increase in held-out error, with one row per feature and one for ``all_weather``.

    Individual features use permutation importance (``shuffled``), which shows how much the model relies on them.
    Weather is also ablated in a second fit (``left_out``), which shows the cost of not fetching weather data at all.

    ``gain_share`` is the fraction of the trees' error reduction that comes from splits on the feature.
    ``mae_increase`` is ``mae_without`` minus ``mae_with``, and ``pays_off`` is true if it exceeds twice its
    ``standard_error``.
    """
    split_df = checkpoint(split_demand(demand, seed=settings.seed))
    non_weather_features = tuple(
        name for name in FEATURES if name not in WEATHER_FEATURES
    )
    full_model, ablated_model = map_concurrently(
        demand.sparkSession,
        lambda features: fit_model(
            split_df.filter(~col("held_out")), replace(settings, features=features)
        ),
        [FEATURES, non_weather_features],
    )

    abs_error = F.abs(col(LABEL) - col(PREDICTION))
    held_out_df = checkpoint(
        full_model.predict(split_df.filter("held_out")).withColumn(
            "error_with", abs_error
        )
    )
    permuted_df = full_model.predict(_permute_each_feature(held_out_df, settings.seed))
    ablated_df = ablated_model.predict(held_out_df).withColumn(
        "feature", lit(ALL_WEATHER)
    )
    comparison_cols = ["feature", "error_with", abs_error.alias("error_without")]

    gains = full_model.gain_shares | {
        ALL_WEATHER: sum(full_model.gain_shares[name] for name in WEATHER_FEATURES)
    }
    error_increase = col("error_without") - col("error_with")
    return (
        permuted_df.select(*comparison_cols)
        .unionByName(ablated_df.select(*comparison_cols))
        .groupBy("feature")
        .agg(
            when(col("feature") == ALL_WEATHER, "left_out")
            .otherwise("shuffled")
            .alias("method"),
            nested_literal(gains, "MAP<STRING, DOUBLE>")[col("feature")].alias(
                "gain_share"
            ),
            count("*").alias("held_out_rows"),
            avg("error_with").alias("mae_with"),
            avg("error_without").alias("mae_without"),
            avg(error_increase).alias("mae_increase"),
            (stddev(error_increase) / sqrt(count("*"))).alias("standard_error"),
        )
        .withColumn(
            "pays_off",
            (col("mae_increase") > 2 * col("standard_error")).eqNullSafe(True),
        )
        .orderBy(desc("mae_increase"), "feature")
    )


def _permute_each_feature(df: DataFrame, seed: int) -> DataFrame:
    """Return one copy of each row per ``feature``, with that feature's value taken from another row.

    Rows are hashed into small buckets and values are cyclically shifted by one row within each bucket. This
    gives a true permutation without a global sort.
    """
    row_hash = xxhash64(lit(seed), *ZONE_HOUR)
    bucket_count = max(1, df.count() // _ROWS_PER_SHUFFLE_GROUP)
    window = Window.partitionBy(pmod(row_hash, bucket_count)).orderBy(
        row_hash, *ZONE_HOUR
    )
    feature_struct = struct(*FEATURES)
    paired_df = df.withColumn(
        "neighbour",
        coalesce(lead(feature_struct).over(window), first(feature_struct).over(window)),
    )

    def permute_feature(feature: str) -> Column:
        values = (
            col(f"neighbour.{name}" if name == feature else name).alias(name)
            for name in FEATURES
        )
        return struct(lit(feature).alias("feature"), *values)

    return paired_df.select(
        LABEL, "error_with", inline(array(*map(permute_feature, FEATURES)))
    )
