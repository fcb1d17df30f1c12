"""Data profiling: row counts, previews, and exact or approximate statistics of numeric columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    first,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripflow.functions.numbers import nan_to_null
from tripflow.functions.quantiles import histogram_quantile
from tripflow.operators.cleaning import is_complete, is_valid
from tripflow.operators.ordering import with_running_totals

PROFILED_COLUMNS = ("trip_distance", "fare_amount", "trip_duration", "pickup_hour")
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_SKETCH_MERGE_GROUPS = 1024


def preview(
    df: DataFrame, columns: Sequence[str] = ("*",), num_rows: int = 5
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.select(*columns).limit(num_rows)


def stage_counts(raw_trips: DataFrame, enriched: DataFrame) -> DataFrame:
    """Count raw, complete, cleaned and enriched trips. The first three are computed in a single pass."""
    cleaning_counts = raw_trips.agg(
        F.count("*").alias("raw"),
        count_if(is_complete()).alias("complete"),
        count_if(is_valid()).alias("cleaned"),
    )
    enriched_count = enriched.agg(
        lit("enriched").alias("stage"), F.count("*").alias("row_count")
    )
    return cleaning_counts.unpivot(
        [], cleaning_counts.columns, "stage", "row_count"
    ).unionByName(enriched_count)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name, column names and row count."""
    summaries = (
        table.agg(
            lit(name).alias("table_name"),
            lit(",".join(table.columns).lower()).alias("column_names"),
            F.count("*").alias("row_count"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count and exact distinct count, in a single pass over each table.

    Columns are unpivoted into one field per data type. This preserves exact values and shuffles much narrower
    rows than multiple distinct counts in one aggregation would.
    """
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    dtypes = sorted({dtype for table in tables.values() for _, dtype in table.dtypes})

    def build_value_struct(table_name: str, column: str, col_type: str) -> Column:
        fields = (
            (col(column) if col_type == dtype else lit(None).cast(dtype)).alias(dtype)
            for dtype in dtypes
        )
        return struct(
            lit(columns.index((table_name, column))).alias("position"), *fields
        )

    unpivoted = (
        table.select(
            inline(
                array(*(build_value_struct(name, *column) for column in table.dtypes))
            )
        )
        for name, table in tables.items()
    )
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted).groupBy("position", *dtypes).count()
    )
    is_null = reduce(and_, (col(dtype).isNull() for dtype in dtypes))
    by_column = _pad_empty_columns(value_counts, len(columns)).groupBy("position")
    return by_column.agg(
        _label_at_position([name for name, _ in columns]).alias("table_name"),
        _label_at_position([column for _, column in columns]).alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
    ).drop("position")


def _pad_empty_columns(counts: DataFrame, num_cols: int) -> DataFrame:
    """Add a null value with a ``count`` of 0 for each column, so that empty columns are still reported."""
    padding = counts.sparkSession.range(num_cols, numPartitions=1).selectExpr(
        "int(id) AS position", "0 AS count"
    )
    return counts.unionByName(padding, allowMissingColumns=True)


def _label_at_position(labels: Sequence[str]) -> Column:
    return lit(list(labels))[col("position")]


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column reports have rows for empty input. Aggregates ignore the nulls."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def numeric_summary(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute each column's exact count, mean, sample stddev, min, max and interpolated quartiles, ignoring NaN.

    Spark's ``percentile`` collects all distinct values in one task. This instead builds a histogram and ranks
    it with a distributed running total, which is exact at any cardinality.
    """
    unpivoted = df.select(
        posexplode(array(*map(nan_to_null, columns))).alias("position", "value")
    )
    value_counts = (
        unpivoted.filter(col("value").isNotNull()).groupBy("position", "value").count()
    )
    histogram = _pad_empty_columns(value_counts, len(columns)).withColumn(
        "column_name", _label_at_position(columns)
    )
    ranked = with_running_totals(histogram, ["column_name"], "value", "count")

    value = col("value")
    frequency = col("count")
    count = F.sum("count")
    mean_per_column = ranked.groupBy("column_name").agg(
        try_divide(F.sum(value * frequency), count).alias("mean")
    )
    sum_squared_deviations = F.sum(frequency * (value - col("mean")) ** 2)
    return (
        ranked.join(broadcast(mean_per_column), "column_name")
        .groupBy("column_name")
        .agg(
            count.alias("value_count"),
            first("mean").alias("mean_value"),
            sqrt(try_divide(sum_squared_deviations, count - 1)).alias("std_dev"),
            F.min(value).alias("min_value"),
            *(
                histogram_quantile(
                    quantile, value, "count_so_far", "count_total"
                ).alias(name)
                for name, quantile in _QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def approx_numeric_summary(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, sketch_size: int = 16_000
) -> DataFrame:
    """Compute exact count, min and max with approximate quartiles and 99th percentile in one pass, ignoring NaN.

    Each task shuffles one KLL sketch per column instead of raw values, and sketches are merged in two stages so
    that no task receives them all. At the default size the rank error is typically below 0.02% of the count.
    Sketches are randomized, so estimates vary between runs within that error.
    """

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            kll_sketch_agg_double(name, sketch_size).alias("sketch"),
            F.max(name).alias("max_value"),
        )

    def estimate_quantile(quantile: float) -> Column:
        merged = kll_merge_agg_double("sketch", sketch_size)
        return when(
            F.sum("value_count") > 0,
            kll_sketch_get_quantile_double(merged, lit(quantile)),
        )

    return (
        append_null_row(df.select(*(nan_to_null(name).alias(name) for name in columns)))
        .withColumn("task_group", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("task_group")
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select(inline("summaries"))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            *(
                estimate_quantile(quantile).alias(name)
                for name, quantile in {**_QUARTILES, "q99": 0.99}.items()
            ),
            F.max("max_value").alias("max_value"),
        )
    )
