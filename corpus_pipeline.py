"""Pipeline that converts raw documents into training tokens.

The stages drop toxic documents, exact duplicates, near-duplicates and benchmark-contaminated documents, then tokenize
the rest. Each takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
All but the last filter rows and preserve the input schema. Null text is treated as empty, the second stage
deduplicates identical rows, and empty input yields empty output; each operator documents its other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import decontamination, exact_dedup, queries, simhash, toxicity
from tripflow.llm.tables import read_table, stored
from tripflow.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the confirmed examples in ``docs`` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, queries.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Link documents within SimHash Hamming distance 3 and keep the smallest id in each connected component."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with the results of the parity and round-trip checks."""
    return queries.build_token_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("tokens", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.tokens)


if __name__ == "__main__":
    main()
