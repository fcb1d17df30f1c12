"""Numeric helpers, including guards that stop NaN and infinity from propagating into aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    concat_ws,
    count,
    isnull,
    lit,
    nanvl,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tripflow.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Cast the value to double and replace NaN with null."""
    return nanvl(as_column(value).cast("double"), lit(None))


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", as_column(dividend), lit(divisor))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct value. This is exact, unlike comparing the variance with 0."""
    return F.min(value) < F.max(value)


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string. Collisions are possible but very unlikely."""
    return concat_ws(":", count("*"), hash_sum(*columns))


def hash_sum(*columns: str) -> Column:
    """Sum the row hashes in a group. The result is additive across groups."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    return F.sum(row_hash.cast("decimal(38)"))


def mean_absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the mean absolute error (MAE) over a group."""
    return avg(F.abs(as_column(actual) - as_column(predicted)))


def mean_squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the mean squared error (MSE) over a group."""
    return avg((as_column(actual) - as_column(predicted)) ** 2)


def r2_percent(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute R squared over a group as a percentage, or return null if ``actual`` is constant."""
    unexplained_fraction = try_divide(
        mean_squared_error(actual, predicted), var_pop(actual)
    )
    return when(has_multiple_values(actual), 100 * (1 - unexplained_fraction))
