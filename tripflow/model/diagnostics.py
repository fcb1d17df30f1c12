"""Model input diagnostics: feature correlations and drift from the training data."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tripflow.functions.numbers import nan_to_null, has_multiple_values
from tripflow.model.features import FEATURES, LABEL, prepare_features
from tripflow.operators.demand import TRAINING_MONTHS, in_months
from tripflow.operators.ordering import with_running_totals
from tripflow.operators.profiling import append_null_row

MODEL_COLUMNS = (*FEATURES, LABEL)


def feature_correlations(
    demand: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both columns are non-null; null if either is constant."""
    numeric_df = append_null_row(
        demand.select(*(col(name).cast("double") for name in columns))
    )
    pairs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in combinations(columns, 2)
    ]
    a = when(col("b").isNotNull(), col("a"))
    b = when(col("a").isNotNull(), col("b"))
    # Spark's corr() fails on a constant column in ANSI mode.
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        numeric_df.select(inline(array(*pairs)))
        .groupBy("column_a", "column_b")
        .agg(
            count(a).alias("pair_count"),
            when(has_multiple_values(a) & has_multiple_values(b), correlation).alias(
                "correlation"
            ),
        )
    )


def feature_drift(
    demand: DataFrame,
    training_months: Collection[int] = TRAINING_MONTHS,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> DataFrame:
    """Measure each column's distribution drift between the training months and all other months.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance. ``outside_share`` is the fraction of the other months'
    values outside the training range, where tree models cannot extrapolate.
    """
    return _compute_drift(
        demand.withColumn("in_training", in_months("pickup_date", training_months)),
        columns,
    )


def request_drift(training_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the ``feature_drift`` metrics between the training data and prediction requests."""
    training_features = training_df.select(*FEATURES, lit(True).alias("in_training"))
    request_features = prepare_features(requests).select(
        *FEATURES, lit(False).alias("in_training")
    )
    return _compute_drift(
        training_features.unionByName(request_features), FEATURES
    ).withColumnRenamed("other_count", "request_count")


def _compute_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    in_training = col("in_training")
    numeric_df = df.select(
        in_training, *(nan_to_null(name).alias(name) for name in columns)
    )
    histogram = (
        append_null_row(numeric_df)
        .unpivot("in_training", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count(when(in_training, col("value"))).alias("training"),
            count(when(~in_training, col("value"))).alias("other"),
        )
    )
    cumulative_counts = with_running_totals(
        histogram, ["column_name"], "value", "training", "other"
    )

    cdf_gap = F.abs(
        try_divide("training_so_far", "training_total")
        - try_divide("other_so_far", "other_total")
    )
    below_training = col("training_so_far") == 0
    above_training = col("training_so_far") - col("training") == col("training_total")
    out_of_range_count = F.sum(
        when(below_training | above_training, col("other")).otherwise(0)
    )
    return cumulative_counts.groupBy("column_name").agg(
        F.sum("training").alias("training_count"),
        F.sum("other").alias("other_count"),
        F.max(cdf_gap).alias("max_gap"),
        when(
            F.sum("training") > 0, try_divide(out_of_range_count, F.sum("other"))
        ).alias("outside_share"),
    )
