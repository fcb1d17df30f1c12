"""Test data builders. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.local import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """shard bucket row row_id id hash text_hash kept fingerprint score item seeds record_id content part
    place key messages""".split()


def prose(seed: object, num_words: int) -> str:
    """Generate random words that are deterministic for a given seed and otherwise very unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering null and duplicate ids, duplicate rows, and null, empty, blank and very long texts."""
    story = prose("story", 60)
    long_text = prose("endless", 70_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, story),
        (4, story),
        (5, "same id"),
        (5, "other text"),
        (None, story),
        (None, "no id"),
        (-7, story.replace(" ", "\n", 5)),
        (2**62, "café non-breaking \U0001f695 \x00 text"),
        (8, long_text),
        (9, long_text),
        (10, "echo " * 300),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS `odd.name`",
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with conflicting columns added."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    )


def collect_as_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
