"""Feature definitions and input validation for the demand model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tripflow.functions import clock
from tripflow.functions.numbers import nan_to_null
from tripflow.functions.text import join_matching_names

# Feature, label and prediction columns. All features are treated as numeric.
FEATURES = (
    "pickup_hour",
    "location_id",
    "temperature",
    "precipitation",
    "weathercode",
    "day_of_week",
)
WEATHER_FEATURES = ("temperature", "precipitation", "weathercode")
LABEL = "total_demand"
PREDICTION = "predicted_demand"


def prepare_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return ``df`` with all ``features``, deriving ``day_of_week`` from ``pickup_date`` only if it is missing.

    Raises ``ValueError`` if ``df`` is not a DataFrame, and ``KeyError`` listing any missing feature columns.
    """
    if not isinstance(df, DataFrame):
        raise ValueError(
            f"Feature rows must be a Spark DataFrame, not {type(df).__name__}"
        )
    if _derives_weekday(df):
        df = df.withColumn("day_of_week", clock.day_of_week(_pickup_day(df)))
    if missing_cols := [name for name in features if name not in _column_types(df)]:
        raise KeyError(f"Feature rows lack these columns: {', '.join(missing_cols)}")
    return df


def has_invalid_date(df: DataFrame) -> Column:
    """Flag rows whose weekday must be derived from a non-null ``pickup_date`` that cannot be parsed."""
    if not _derives_weekday(df):
        return lit(False)
    return col("pickup_date").isNotNull() & _pickup_day(df).isNull()


def _column_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in df.dtypes}


def _derives_weekday(df: DataFrame) -> bool:
    columns = _column_types(df)
    return "pickup_date" in columns and "day_of_week" not in columns


def _pickup_day(df: DataFrame) -> Column:
    if _column_types(df)["pickup_date"] in ("date", "timestamp", "timestamp_ntz"):
        return clock.day_of("pickup_date")
    return clock.parse_date(col("pickup_date").cast("string"))


def scoring_features(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Return each row's features as doubles, with an invalid-date flag and the names of any missing features."""
    feature_exprs = {name: nan_to_null(name) for name in FEATURES}
    return prepare_features(df).select(
        key,
        *(expr.alias(name) for name, expr in feature_exprs.items()),
        has_invalid_date(df).alias("bad_date"),
        join_matching_names(
            {name: expr.isNull() for name, expr in feature_exprs.items()}
        ).alias("missing_features"),
    )
