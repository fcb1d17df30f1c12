"""Text parsing and formatting helpers for input and output files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat_ws, lit, translate, when

from tripflow.functions import ColumnOrName, as_column

# Tokens that spreadsheets and data tools use for missing values in CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DECIMAL_FORMAT = "0.0" + "#" * 30


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace exact matches of a missing-value token with null, leaving other values unchanged."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def to_decimal_comma(number: ColumnOrName) -> Column:
    """Format a number with a decimal comma (12.5 as ``12,5``) and no exponent or thousands separator."""
    formatted = call_function("format_number", as_column(number), lit(_DECIMAL_FORMAT))
    return translate(formatted, ".", ",")


def from_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a string formatted by ``to_decimal_comma`` as a double."""
    return translate(text, ",", ".").cast("double")
