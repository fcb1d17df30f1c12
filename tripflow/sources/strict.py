"""Parquet scans that fail when a file is missing a required column.

With an explicit schema, Spark fills missing columns with nulls, so cleaning would silently drop the whole
file. A sentinel default value distinguishes a missing column from a null value during the scan itself.
This needs no extra pass or loop over file footers, and it also works for streaming reads.
"""

import re
from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tripflow.functions.text import join_matching_names

# SQL literals that mark a column as missing from a file, keyed by data type.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-8765432109876543210L",
    "double": "-8.765432109876543E300D",
    "string": "'<column not in file 8765432109876543210>'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}


def scan_with_required_columns(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    required_cols: Collection[str],
) -> DataFrame:
    """Read Parquet with ``schema``, failing on any row from a file that is missing one of ``required_cols``."""
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[schema[name].dataType.simpleString()]
        for name in required_cols
    }
    defaults = {
        name: {"EXISTS_DEFAULT": sentinel} for name, sentinel in sentinels.items()
    }
    read_schema = StructType(
        [StructField(f.name, f.dataType, True, defaults.get(f.name)) for f in schema]
    )

    is_missing_exprs = {
        name: f"`{name}` <=> {sentinel}" for name, sentinel in sentinels.items()
    }
    error_message = concat(
        col("_metadata.file_path"),
        lit(" lacks required columns: "),
        join_matching_names(
            {name: F.expr(expr) for name, expr in is_missing_exprs.items()}
        ),
    )
    schema_check = when(
        F.expr(" OR ".join(is_missing_exprs.values())), raise_error(error_message)
    ).otherwise(True)
    validated_df = reader.schema(read_schema).parquet(path).filter(schema_check)
    return validated_df.select(
        *(col(name).alias(name, metadata={}) for name in schema.names)
    )


def validate_empty_file_schemas(
    spark: SparkSession, uris: Collection[str], required_cols: Collection[str]
) -> None:
    """Raise ValueError if an empty file is missing a required column, which the row-level check cannot detect."""
    if not uris:
        return
    escaped_uris = {
        urlsplit(uri).path: re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
        for uri in uris
    }
    first_rows = (
        spark.read.schema("unused INT")
        .parquet(*escaped_uris.values())
        .filter(col("_metadata.row_index") == 0)
    )
    non_empty_files = first_rows.select("_metadata.file_path")
    for path in sorted(
        escaped_uris.keys()
        - {urlsplit(uri).path for (uri,) in non_empty_files.collect()}
    ):
        actual_cols = {
            column.lower() for column in spark.read.parquet(escaped_uris[path]).columns
        }
        if missing_cols := [
            column for column in required_cols if column not in actual_cols
        ]:
            raise ValueError(
                f"{unquote(path)} lacks required columns: {','.join(missing_cols)}"
            )
