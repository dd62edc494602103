"""Scoring jobs: publish the customer table, serve lookups, run what-if requests and export action queues."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillwise.functions.dates import instant
from tillwise.functions.literals import local_table
from tillwise.models.intervals import with_intervals
from tillwise.models.value import ValueModel, restrict_to_decision_horizons, with_scores
from tillwise.operators.actions import (
    recommendation_columns,
    with_actions,
    with_reasons,
)
from tillwise.operators.features import BEHAVIOUR_COLUMNS
from tillwise.operators.joins import union_all
from tillwise.operators.requests import apply_requests, is_accepted, validate_requests
from tillwise.operators.segments import (
    THRESHOLD_FIELDS,
    Thresholds,
    action_segment,
    segment_thresholds,
    with_action_segments,
)
from tillwise.operators.views import QueueConfig, action_queue
from tillwise.session import run_concurrently
from tillwise.settings import DECISION_VALUE_COLUMN, Settings
from tillwise.sources.model_store import get_model
from tillwise.sources.outputs import (
    export_csv,
    read_published,
    write_csv,
    write_parquet,
    write_report,
)
from tillwise.sources.storage import materialise
from tillwise.sources.tables import SCHEMAS

CUSTOMER_TABLE = "customer_scores"
SCORING_REPORT = "scoring_report"

_SCORING_METADATA_SCHEMA = "model_id bigint, horizon_days int, interval_level double, low_clv double, high_clv double, median_revenue double"
_SAVED_BEHAVIOUR_SCHEMA = ", ".join(
    [
        "customer_id string",
        *(
            f"{name} {'bigint' if name == 'frequency' else 'double'}"
            for name in BEHAVIOUR_COLUMNS
        ),
    ]
)

RESPONSE_SCHEMA = (
    "request_id bigint, customer_id string, status string, p_alive double, clv_expected_90d double, "
    "inactivity_prob_90d double, action_segment string, nba_recommended_action string"
)
_RESPONSE_SCORE_COLUMNS = (
    "p_alive",
    "clv_expected_90d",
    "inactivity_prob_90d",
    "action_segment",
    "nba_recommended_action",
)

_QUEUE_COLUMNS = (
    "queue_position",
    "customer_id",
    "action_segment",
    "nba_recommended_action",
    "nba_priority",
    "nba_channel",
    "clv_expected_90d",
    "nba_expected_incremental_value",
    "nba_estimated_cost",
)


class ScoringMetadata(NamedTuple):
    """The model, thresholds and settings used to score a customer table. `model_id` is None if the table is empty."""

    model_id: int | None
    thresholds: Thresholds
    settings: Settings


def score_for_decisions(
    customers: DataFrame, model: ValueModel, settings: Settings = Settings()
) -> DataFrame:
    """Score customers at the decision horizons and materialise the result for downstream population-wide steps."""
    return materialise(
        with_scores(customers, model, restrict_to_decision_horizons(settings.models))
    )


def segment_customers(
    customers: DataFrame, model: ValueModel, settings: Settings = Settings()
) -> DataFrame:
    """Score customers with `score_for_decisions` and add their `action_segment`."""
    scored = score_for_decisions(customers, model, settings)
    return with_action_segments(
        scored, settings.segments, value=settings.models.value_column
    )


def add_decisions(
    scored: DataFrame, prices: Mapping[str, float], settings: Settings = Settings()
) -> DataFrame:
    """Add prediction interval, segment and recommendation columns to materialised, scored customers.

    Each row also records the thresholds, `horizon_days` and `interval_level` used.
    """
    model_settings = settings.models
    rules = settings.segments
    with_bounds, thresholds = run_concurrently(
        scored.sparkSession,
        lambda: with_intervals(scored, model_settings),
        lambda: segment_thresholds(scored, rules, model_settings.value_column),
    )
    metadata = {
        name: lit(getattr(thresholds, name)).cast("double") for name in THRESHOLD_FIELDS
    }
    metadata |= {
        "horizon_days": lit(model_settings.decision_days),
        "interval_level": lit(model_settings.interval_level),
    }
    segmented = with_bounds.withColumn(
        "action_segment",
        action_segment(thresholds, rules, value=model_settings.value_column),
    )
    return segmented.withColumns(
        recommendation_columns(prices, rules, model_settings.value_column) | metadata
    )


def build_customer_table(
    features: DataFrame,
    model_version: Row,
    cutoff: datetime,
    prices: Mapping[str, float],
    settings: Settings = Settings(),
) -> DataFrame:
    """Score features at every horizon, then add decisions, the `model_id` and the cutoff (`as_of`)."""
    scored = materialise(
        with_scores(features, ValueModel.from_record(model_version), settings.models)
    )
    lineage_columns = {
        "model_id": lit(model_version.model_id).cast("bigint"),
        "as_of": instant(cutoff),
    }
    return add_decisions(scored, prices, settings).withColumns(lineage_columns)


def publish_scores(
    features: DataFrame,
    model_version: Row,
    cutoff: datetime,
    prices: Mapping[str, float],
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the output of `build_customer_table` as Parquet and CSV, and return the stored table.

    Also writes a scoring report with the prices and the customer counts per segment and action.
    """
    spark = features.sparkSession
    stored = write_parquet(
        build_customer_table(features, model_version, cutoff, prices, settings),
        folder,
        CUSTOMER_TABLE,
    )
    sections = {
        section: stored.groupBy(column).agg(count("*").alias("customers"))
        for section, column in (
            ("segments", "action_segment"),
            ("actions", "nba_recommended_action"),
        )
    }
    sections["prices"] = local_table(spark, prices.items(), SCHEMAS["channel_costs"])
    run_concurrently(
        spark,
        lambda: write_csv(stored, folder, CUSTOMER_TABLE),
        lambda: write_report(sections, folder, SCORING_REPORT),
    )
    return stored


def publish_decisions_by_horizon(
    customers: DataFrame,
    model: ValueModel,
    prices: Mapping[str, float],
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the output of `add_decisions` for each of the `horizon_days` and return the stored table.

    Segment thresholds are computed separately for each horizon.
    """
    scored = materialise(with_scores(customers, model, settings.models))

    def build_horizon_decisions(days: int) -> DataFrame:
        model_settings = replace(settings.models, decision_days=days)
        aliases = zip(
            (model_settings.value_column, *model_settings.bound_columns),
            ("clv_expected", "clv_lower", "clv_upper"),
        )
        decisions = add_decisions(
            scored, prices, replace(settings, models=model_settings)
        )
        decision_columns = decisions.drop(
            *scored.columns, *model_settings.bound_columns
        ).columns
        return decisions.select(
            "customer_id",
            *(col(name).alias(alias) for name, alias in aliases),
            *decision_columns,
        )

    tasks = (
        partial(build_horizon_decisions, days)
        for days in sorted(set(settings.models.horizon_days))
    )
    return write_parquet(
        union_all(run_concurrently(customers.sparkSession, *tasks)),
        folder,
        "decisions_by_horizon",
    )


def read_scoring_metadata(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> ScoringMetadata:
    """Read the published customer table's scoring metadata. Its horizon and interval level override `settings`."""
    first_row = read_published(
        spark, folder, CUSTOMER_TABLE, _SCORING_METADATA_SCHEMA
    ).first()
    if first_row is None:
        return ScoringMetadata(None, Thresholds(0, None, None, None), settings)
    horizons = tuple(sorted({*settings.models.horizon_days, first_row.horizon_days}))
    overrides = {
        "horizon_days": horizons,
        "decision_days": first_row.horizon_days,
        "interval_level": first_row.interval_level,
    }
    thresholds = Thresholds(
        read_saved_customers(spark, folder).count(),
        *(first_row[name] for name in THRESHOLD_FIELDS),
    )
    return ScoringMetadata(
        first_row.model_id,
        thresholds,
        replace(settings, models=replace(settings.models, **overrides)),
    )


def read_saved_customers(
    spark: SparkSession, folder: str, *score_columns: str
) -> DataFrame:
    """Read the behaviour columns and any `score_columns` from the published customer table (Parquet or CSV)."""
    schema = ", ".join(
        [_SAVED_BEHAVIOUR_SCHEMA, *(f"{name} double" for name in score_columns)]
    )
    return read_published(spark, folder, CUSTOMER_TABLE, schema)


def rescore_requested_customers(
    customer_ids: DataFrame,
    model_versions: DataFrame,
    prices: Mapping[str, float],
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rescore each distinct customer in `customer_ids` from the published customer table.

    Only the requested customers are scored, using the table's original model version and thresholds.
    Unknown IDs are returned with `found` set to false and nulls in the remaining columns.
    """
    model_id, thresholds, settings = read_scoring_metadata(
        customer_ids.sparkSession, folder, settings
    )
    rules = settings.segments
    value_column = settings.models.value_column
    requested_ids = customer_ids.select("customer_id").dropna().distinct()
    matched = read_saved_customers(customer_ids.sparkSession, folder).join(
        requested_ids, "customer_id", "left_semi"
    )
    scored = with_scores(
        matched,
        get_model(model_versions, model_id),
        restrict_to_decision_horizons(settings.models),
    )
    segmented = scored.withColumn(
        "action_segment", action_segment(thresholds, rules, value=value_column)
    )
    responses = segmented.withColumns(
        recommendation_columns(prices, rules, value_column) | {"found": lit(True)}
    )
    return requested_ids.join(responses, "customer_id", "left").fillna({"found": False})


def score_requests_independently(
    requests: DataFrame,
    customers: DataFrame,
    model: ValueModel,
    thresholds: Thresholds,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score each distinct what-if request against the unmodified population's thresholds.

    Returns one `RESPONSE_SCHEMA` row per request. Rejected requests have a status but null scores.
    """
    scored = with_scores(
        validate_requests(requests, customers),
        model,
        restrict_to_decision_horizons(settings.models),
    )
    segment = action_segment(
        thresholds, settings.segments, value=settings.models.value_column
    )
    segmented = scored.withColumn("action_segment", segment)
    score_columns = (
        when(is_accepted(), col(name)).alias(name) for name in _RESPONSE_SCORE_COLUMNS
    )
    return with_actions(segmented, settings.segments).select(
        "request_id", "customer_id", "status", *score_columns
    )


def what_if(
    requests: DataFrame, model: ValueModel, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Apply requests to a copy of the saved customers, rescore and segment it, and return the stored result.

    The copy is written to `what_if_customers`, and its modified rows are exported to `what_if_rescored`.
    The source table is never modified, so rerunning the same requests is idempotent.
    """
    saved = read_saved_customers(requests.sparkSession, folder)
    baseline, validated_requests = run_concurrently(
        requests.sparkSession,
        lambda: segment_customers(saved, model, settings),
        lambda: validate_requests(requests, saved),
    )
    population = baseline.select(
        *saved.columns, col("action_segment").alias("previous_segment")
    )
    rescored = segment_customers(
        apply_requests(population, validated_requests), model, settings
    )
    recommendations = with_actions(
        rescored, settings.segments, settings.models.value_column
    )
    stored = write_parquet(recommendations, folder, "what_if_customers")
    write_csv(stored.filter(col("row_status") != "none"), folder, "what_if_rescored")
    return stored


def export_queues(
    customers: DataFrame,
    queues: Mapping[str, QueueConfig],
    folder: str,
    value_column: str = DECISION_VALUE_COLUMN,
) -> DataFrame:
    """Export each queue, with offers and reasons, to `queue_<name>` and return the union of all queues."""

    def export_queue(name: str, queue_config: QueueConfig) -> DataFrame:
        queue_with_reasons = with_reasons(
            action_queue(customers, queue_config), value_column
        )
        queue = materialise(
            queue_with_reasons.select(*_QUEUE_COLUMNS, "nba_offer", "nba_reason")
        )
        export_csv(queue, folder, f"queue_{name}", ["queue_position"])
        return queue.select(lit(name).alias("queue_name"), *_QUEUE_COLUMNS)

    return union_all(
        run_concurrently(
            customers.sparkSession,
            *(partial(export_queue, *item) for item in queues.items()),
        )
    )
