"""Scoring requests for the demand model, delivered as Parquet files of feature rows."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import SCORE_REQUESTS
from tripflow.sources.landing import landing_reader
from tripflow.sources.strict import scan_with_required_columns


def stream_request_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream requests from ``landing_dir``. If a file is missing columns, fail with an error listing them."""
    return scan_with_required_columns(
        landing_reader(spark), landing_dir, SCORE_REQUESTS, SCORE_REQUESTS.names
    )
