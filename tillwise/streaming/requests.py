"""Score a stream of what-if requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.models.value import ValueModel
from tillwise.operators.features import BEHAVIOUR_COLUMNS
from tillwise.operators.joins import cluster_by_key, semi_join_with_pushdown
from tillwise.operators.segments import Thresholds
from tillwise.plans.scoring import RESPONSE_SCHEMA, score_requests_independently
from tillwise.settings import Settings
from tillwise.sources.batch_log import BatchLog
from tillwise.sources.storage import materialise, materialise_as_table
from tillwise.streaming.running import StreamingJob


def materialise_customer_lookup(customers: DataFrame) -> DataFrame:
    """Materialise behaviour features clustered by customer ID, so that each batch reads only the data it needs."""
    return materialise_as_table(
        cluster_by_key(
            customers.select("customer_id", *BEHAVIOUR_COLUMNS), "customer_id"
        )
    )


def answer_requests(
    requests: DataFrame,
    customers: DataFrame,
    model: ValueModel,
    thresholds: Thresholds,
    folder: str,
    settings: Settings = Settings(),
) -> StreamingJob:
    """Build a job that appends one response per request ID, scored independently against the saved customers' thresholds.

    `customers` should come from `materialise_customer_lookup`. Requests are deduplicated against the
    stored responses, reading only the batch's range of request IDs.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        response_log = _open_response_log(batch_df.sparkSession, folder)
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        existing_responses_df = response_log.read().filter(
            col("request_id").between(min_id, max_id)
        )
        new_requests_df = materialise(
            batch_df.distinct().join(existing_responses_df, "request_id", "left_anti")
        )
        matched_customers_df = semi_join_with_pushdown(
            customers, new_requests_df, "customer_id", spread_by=["customer_id"]
        )
        response_log.append(
            batch_id,
            score_requests_independently(
                new_requests_df, matched_customers_df, model, thresholds, settings
            ),
        )

    return StreamingJob(requests, folder, score_batch)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return all responses written so far."""
    return _open_response_log(spark, folder).read().drop("batch_no")


def _open_response_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(
        spark, f"{folder}/answers", RESPONSE_SCHEMA, cluster_by="request_id"
    )
