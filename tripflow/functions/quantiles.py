"""Aggregate expressions for exact quantiles from a histogram, using constant memory per group.

Each histogram row holds one distinct ``value``, the number of observations at or below it
(``cumulative_count``) and the total number of observations (``total_count``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, when

from tripflow.functions import ColumnOrName, as_column


def histogram_value_at(
    position: Column, value: ColumnOrName, cumulative_count: ColumnOrName
) -> Column:
    """Return the group's observation at the zero-based integer ``position`` in sorted order."""
    return F.min(when(as_column(cumulative_count) > position, as_column(value)))


def histogram_quantile(
    quantile: float,
    value: ColumnOrName,
    cumulative_count: ColumnOrName,
    total_count: ColumnOrName,
) -> Column:
    """Compute a group's quantile by linear interpolation. For example, the first quartile of 1, 2, 3, 4 is 1.75."""
    position = quantile * (as_column(total_count) - 1)
    lower = histogram_value_at(floor(position), value, cumulative_count)
    upper = histogram_value_at(ceil(position), value, cumulative_count)
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))
