"""Resumable end-to-end pipeline from raw invoice lines to decisions and reports."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise.functions.numeric import exact_sum
from tillwise.models.value import ValueModel
from tillwise.operators.actions import collect_channel_prices
from tillwise.operators.evaluation import with_outcomes
from tillwise.operators.features import compute_customer_behaviour, roll_up_receipts
from tillwise.operators.joins import union_all
from tillwise.plans.campaigns import CAMPAIGN_PLAN, publish_campaign_plan
from tillwise.plans.cohorts import COHORT_TABLE, publish_cohorts
from tillwise.plans.evaluation import EVALUATION_REPORT, publish_evaluation_report
from tillwise.plans.features import FEATURE_TABLE, publish_features
from tillwise.plans.monitoring import (
    MONITORING_REPORT,
    Populations,
    publish_monitoring_report,
    with_monitoring_segments,
)
from tillwise.plans.scoring import CUSTOMER_TABLE, publish_scores, score_for_decisions
from tillwise.plans.training import train
from tillwise.plans.validation import (
    AUDIT_TRAIL,
    CLEAN_TABLE,
    has_finished,
    get_or_build_clean_table,
    build_run_metadata,
)
from tillwise.session import run_concurrently
from tillwise.settings import Settings
from tillwise.sources.model_store import ModelStore, get_current_version
from tillwise.sources.outputs import is_complete, read_published, write_report
from tillwise.sources.storage import materialise, materialise_as_table
from tillwise.sources.tables import read_table

_log = logging.getLogger(__name__)

RUN_REPORT = "run"
MODELS_FOLDER = "models"

# Maps each pipeline stage's output table to its revenue column.
STAGE_TABLES = {
    CLEAN_TABLE: "revenue",
    FEATURE_TABLE: "total_revenue",
    COHORT_TABLE: "total_revenue",
    CUSTOMER_TABLE: "total_revenue",
}

OUTPUTS = (
    *(
        f"{table}.{extension}"
        for table in STAGE_TABLES
        for extension in ("parquet", "csv")
    ),
    *(
        f"{export}.csv"
        for export in ("retention_matrix", "revenue_matrix", CAMPAIGN_PLAN)
    ),
    *(
        f"{report}.json"
        for report in (
            AUDIT_TRAIL,
            "cohort_stability",
            EVALUATION_REPORT,
            MONITORING_REPORT,
        )
    ),
    f"{MODELS_FOLDER}/stored_models.parquet",
)

_EVALUATED_COLUMNS = (
    "customer_id",
    "frequency",
    "customer_tenure_days",
    "total_revenue",
    "rfm_segment",
    "clv_expected_90d",
    "inactivity_prob_90d",
    "action_segment",
)


class RunResult(NamedTuple):
    """The final customer table and the names of the stage tables reused from a previous run."""

    customers: DataFrame
    reused: frozenset[str]


def start_run(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings = Settings()
) -> tuple[DataFrame, bool]:
    """Mark the run as in progress, then return the clean table and whether it was reused."""
    write_report(
        {"run": build_run_metadata(spark, settings, finished=False)}, folder, RUN_REPORT
    )
    return get_or_build_clean_table(
        spark,
        lambda: read_table(spark, data_dir, "invoice_lines"),
        folder,
        settings.cleaning,
    )


def run_valuation(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings = Settings()
) -> RunResult:
    """Run the full valuation pipeline and write its outputs to `folder`.

    The stages are cleaning, features, cohorts, training, scoring, campaign planning, evaluation and
    monitoring. `data_dir` must contain `invoice_lines`, `channel_costs` and `campaign_scenarios`.

    A rerun in the same folder reuses a completed clean table and rebuilds the other outputs. If the
    run already completed with the same settings, nothing is written, so new input requires a new
    folder. A failed stage raises an exception and leaves the run incomplete.
    """
    if _is_complete(spark, folder, settings):
        _log.info("the run in %s is already complete", folder)
        return RunResult(
            spark.read.parquet(f"{folder}/{CUSTOMER_TABLE}.parquet"),
            frozenset(STAGE_TABLES),
        )
    channel_costs, scenarios = (
        read_table(spark, data_dir, name)
        for name in ("channel_costs", "campaign_scenarios")
    )
    clean_df, clean_table_reused = start_run(spark, data_dir, folder, settings)
    _log.info("clean table %s", "reused" if clean_table_reused else "written")

    cutoff = settings.calendar.training_cutoff
    value_column = settings.models.value_column
    features, receipts = run_concurrently(
        spark,
        lambda: publish_features(clean_df, folder, cutoff, settings.reports.rfm_bands),
        lambda: materialise_as_table(roll_up_receipts(clean_df)),
    )
    _log.info("features written")

    store = ModelStore(spark, f"{folder}/{MODELS_FOLDER}")
    model_id, monitoring_behaviour, _ = run_concurrently(
        spark,
        lambda: train(receipts, store, cutoff, settings.models, customers=features),
        lambda: materialise(
            compute_customer_behaviour(receipts, settings.calendar.monitoring_date)
        ),
        lambda: publish_cohorts(receipts, folder, settings.cleaning.last_period),
    )
    _log.info("model %d saved, cohorts written", model_id)

    version = get_current_version(store.versions())
    model = ValueModel.from_record(version)
    customers, monitoring_customers = run_concurrently(
        spark,
        lambda: publish_scores(
            features,
            version,
            cutoff,
            collect_channel_prices(channel_costs),
            folder,
            settings,
        ),
        lambda: with_monitoring_segments(
            score_for_decisions(monitoring_behaviour, model, settings), settings
        ),
    )
    _log.info("customers scored")

    forecasts = customers.select(*_EVALUATED_COLUMNS, *settings.models.bound_columns)
    evaluation_df = with_outcomes(
        forecasts, receipts, cutoff, settings.models.decision_days
    )
    run_concurrently(
        spark,
        lambda: publish_campaign_plan(
            customers, scenarios, channel_costs, folder, value_column
        ),
        lambda: publish_evaluation_report(
            materialise(evaluation_df), monitoring_customers, folder, settings.models
        ),
        lambda: publish_monitoring_report(
            Populations(customers, monitoring_customers), folder, value_column
        ),
    )
    write_report({"run": build_run_metadata(spark, settings)}, folder, RUN_REPORT)
    _log.info("campaign plan and reports written")
    return RunResult(customers, frozenset([CLEAN_TABLE] if clean_table_reused else []))


def describe_stages(spark: SparkSession, folder: str, result: RunResult) -> DataFrame:
    """Return the row count, total revenue and reuse flag of each stage table in `folder`."""
    return union_all(
        read_published(spark, folder, stage, f"{revenue_column} double").agg(
            lit(stage).alias("stage"),
            lit(stage in result.reused).alias("reused"),
            count("*").alias("row_count"),
            exact_sum(revenue_column).alias("revenue"),
        )
        for stage, revenue_column in STAGE_TABLES.items()
    )


def _is_complete(spark: SparkSession, folder: str, settings: Settings) -> bool:
    return (
        all(is_complete(spark, f"{folder}/{output}") for output in OUTPUTS)
        and has_finished(spark, folder, RUN_REPORT, settings)
        and has_finished(spark, folder, AUDIT_TRAIL, settings.cleaning)
    )
