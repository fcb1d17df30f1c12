"""Streaming demand predictions for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.model.predictor import DemandPredictor, invalid_date_requests
from tripflow.storage.parquet import read_stage
from tripflow.streaming.sinks import StreamTarget, start_append_sink


def start_prediction_stream(
    requests: DataFrame, predictor: DemandPredictor, target: StreamTarget
) -> list[StreamingQuery]:
    """Append a prediction for each request, routing requests with invalid dates to ``target.quarantine``."""
    return [
        start_append_sink(predictor.answer(requests), target),
        start_append_sink(invalid_date_requests(requests), target.quarantine),
    ]


def read_predictions(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``start_prediction_stream``."""
    return read_stage(spark, target.table, schemas.ANSWERS)
