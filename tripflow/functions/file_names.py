"""Helpers for matching and parsing trip file names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

from tripflow.functions import ColumnOrName, as_column

# Trip files are named yellow_tripdata_YYYY-MM.parquet, and one year is loaded at a time.
PREFIX = "yellow_tripdata_"
SUFFIX = ".parquet"
DEFAULT_YEAR = 2025

_MONTHLY_NAME = rf"{PREFIX}(\d{{4}}-\d{{2}}){re.escape(SUFFIX)}"


def year_glob(year: int = DEFAULT_YEAR) -> str:
    """Return a glob pattern that matches the same file names as ``is_file_for_year``."""
    return f"{PREFIX}{year}-*{SUFFIX}"


def is_file_for_year(file_name: ColumnOrName, year: int = DEFAULT_YEAR) -> Column:
    """Check whether a file belongs to ``year``, including supplemental files such as ``*-03_late.parquet``."""
    file_name = as_column(file_name)
    return file_name.startswith(f"{PREFIX}{year}-") & file_name.endswith(SUFFIX)


def is_monthly_file(file_name: ColumnOrName) -> Column:
    """Check whether a file name exactly matches the monthly pattern, which excludes supplemental files and copies."""
    return as_column(file_name).rlike(rf"\A{_MONTHLY_NAME}\z")


def file_month(file_name: ColumnOrName, year: int = DEFAULT_YEAR) -> Column:
    """Extract ``YYYY-MM`` from a file name containing the monthly pattern for any year, or return null.

    Running a regex on every row is slow, so the twelve file names of the expected ``year`` are checked first.
    """
    file_name = as_column(file_name)
    expected_names = (f"{PREFIX}{year}-{month:02d}{SUFFIX}" for month in range(1, 13))
    is_expected = file_name.isin(
        [name for name in expected_names if re.fullmatch(_MONTHLY_NAME, name)]
    )
    regex_month = nullif(regexp_extract(file_name, _MONTHLY_NAME, 1), lit(""))
    return when(
        is_expected, file_name.substr(len(PREFIX) + 1, len("YYYY-MM"))
    ).otherwise(regex_month)
