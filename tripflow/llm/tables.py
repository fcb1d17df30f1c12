"""Helpers for reading corpus tables, materialising intermediate results and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from tripflow.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared scratch directory, so the result survives executor loss.

    Unlike a checkpoint, the result supports column pruning and has size statistics. Spark broadcasts it only if
    it is below the session's broadcast threshold, and can otherwise apply skew join optimisation.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, deduplicated on ``key``. Only sampled rows are shuffled."""
    key_hash = xxhash64(key)
    smallest_hashes_df = (
        rows.select(key_hash.alias("ticket")).orderBy("ticket").limit(max_rows)
    )
    return rows.filter(
        key_hash <= smallest_hashes_df.agg(F.max("ticket")).first()[0]
    ).dropDuplicates([key])


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only doc_id and text, so other input columns cannot collide with those the operators add."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_hash() -> Column:
    """Hash the text column to distinguish documents with null or duplicate ids."""
    return xxhash64(text_or_empty())


def drop_rejected_documents(
    documents_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Drop the documents rejected by ``decisions_df`` (doc_id, text_hash, kept), leaving other rows unchanged.

    Only the rejections are joined, which avoids shuffling the text when they are few enough to broadcast. Rows with
    the same id and text but conflicting decisions are deduplicated to one row.
    """
    summary_df = decisions_df.groupBy(
        col("doc_id").alias("id"), col("text_hash").alias("hash")
    ).agg(bool_or("kept").alias("once"), bool_and("kept").alias("always"))
    rejected_df = stored(summary_df.filter(~col("always")), "rejected")
    keyed_df = documents_df.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    join_condition = col("doc_id").eqNullSafe(col("id")) & (
        col("text_hash") == col("hash")
    )
    retained_df = keyed_df.join(rejected_df, join_condition, "left_anti")
    if not (conflicting_df := rejected_df.filter("once")).isEmpty():
        retained_df = retained_df.union(
            keyed_df.join(conflicting_df, join_condition, "left_semi").dropDuplicates(
                ["doc_id", "text_hash"]
            )
        )
    return retained_df.select("row.*")
