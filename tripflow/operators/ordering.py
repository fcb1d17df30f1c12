"""Global row numbering and running totals that avoid a single-partition sort of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, year, zeroifnull

from tripflow.functions import clock
from tripflow.storage.scratch import checkpoint


def with_hour_index(hours: DataFrame, index_col: str, *leading_cols: str) -> DataFrame:
    """Add a 1-based row number in ``index_col`` to distinct ``pickup_date`` and ``pickup_hour`` rows.

    Rows are ordered by ``leading_cols`` and then by time. Each one-year block (at most 8,784 rows) is numbered
    independently and offset by the row count of the preceding blocks.
    """
    day = clock.day_of("pickup_date")
    blocks = hours.withColumn("block", struct(*leading_cols, year(day).alias("year")))
    window = (
        Window.partitionBy(lit(0))
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy("block")
        .count()
        .select("block", zeroifnull(F.sum("count").over(window)).alias("shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(day, "pickup_hour")
    )
    return (
        blocks.join(offsets, "block")
        .withColumn(index_col, col("shift") + row_number)
        .drop("block", "shift")
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, *sum_cols: str
) -> DataFrame:
    """Add a running total ``<column>_so_far`` and a group total ``<column>_total`` for each of ``sum_cols``.

    The running total includes the current row and is ordered by ``order_col``, which must be unique within a
    group. ``group_cols`` must be non-null. Groups may be of any size: rows are range-partitioned, each partition
    is summed independently, and only the per-partition subtotals are sorted across the group.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *range_keys,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in sum_cols
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_totals).drop("range")
    )
