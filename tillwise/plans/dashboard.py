"""Dashboard views over the published tables and reports of a completed run. Raw data is never read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, struct

from tillwise.operators import cohorts, views
from tillwise.operators.features import BEHAVIOUR_COLUMNS, FEATURE_SCHEMA
from tillwise.operators.requests import ALLOWED_RANGES, fill_missing_behaviour
from tillwise.plans.campaigns import compare_scenarios
from tillwise.plans.cards import ScoreCardBuilder
from tillwise.plans.cohorts import COHORT_TABLE
from tillwise.plans.evaluation import EVALUATION_REPORT
from tillwise.plans.monitoring import MONITORING_REPORT
from tillwise.plans.refresh import read_current_transactions
from tillwise.plans.scoring import (
    CUSTOMER_TABLE,
    SCORING_REPORT,
    ScoringMetadata,
    read_scoring_metadata,
)
from tillwise.plans.validation import AUDIT_TRAIL
from tillwise.plans.value_run import MODELS_FOLDER
from tillwise.settings import Settings
from tillwise.sources.model_store import ModelStore, get_model
from tillwise.sources.outputs import MissingTableError, read_published, read_report

# `Dashboard` methods that can be called without arguments.
VIEWS = (
    "overview",
    "segment_distribution",
    "segment_profile",
    "decision_summary",
    "top_customers",
    "action_queue",
    "value_risk_sample",
    "retention_matrix",
    "cohort_curves",
    "validation_checks",
    "benchmark",
    "coverage",
    "calibration",
    "sparse_history",
    "transitions",
    "drift",
)

_CUSTOMER_SCHEMA = (
    f"{FEATURE_SCHEMA}, rfm_segment string, p_alive double, clv_expected_90d double, inactivity_prob_90d double, "
    "action_segment string, nba_recommended_action string, nba_priority string, nba_channel string, "
    "nba_estimated_cost double, nba_expected_incremental_value double"
)
_COHORT_SCHEMA = "cohort_month string, cohort_period int, retention_rate double, cumulative_clv double"

# Columns shown in every customer list view.
_CUSTOMER_LIST_COLUMNS = (
    "customer_id",
    "action_segment",
    "clv_expected_90d",
    "p_alive",
    "inactivity_prob_90d",
)


class Dashboard:
    """Read-only views of a run's outputs.

    Each table is opened once, from Parquet with a CSV fallback. Create a new instance after a rerun.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._reports: dict[str, DataFrame | None] = {}

    @cached_property
    def customers(self) -> DataFrame:
        """Scored customers, including the CLV and interval columns used for their decisions."""
        model_settings = self._basis.settings.models
        decision_fields = "".join(
            f", {name} double"
            for name in (model_settings.value_column, *model_settings.bound_columns)
        )
        return read_published(
            self._spark,
            self._folder,
            CUSTOMER_TABLE,
            _CUSTOMER_SCHEMA + decision_fields,
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Clean transaction lines, including merged deliveries."""
        return read_current_transactions(self._spark, self._folder)

    def overview(self) -> DataFrame:
        """Return the executive KPIs."""
        return views.executive_kpis(self.customers, self.lines, self._settings.segments)

    def segment_distribution(self) -> DataFrame:
        """Return segment sizes in descending order."""
        return views.segment_distribution(self.customers)

    def segment_profile(self) -> DataFrame:
        """Return mean CLV, mean inactivity risk and historical revenue per segment."""
        return views.segment_profile(self.customers)

    def decision_summary(self) -> DataFrame:
        """Return total incremental value and cost per recommended action."""
        return views.decision_summary(self.customers)

    def top_customers(self, segment: str | None = None, count: int = 100) -> DataFrame:
        """Return the top customers by 90-day CLV, optionally filtered to one segment."""
        return (
            self.search(views.CustomerFilter(segment))
            .orderBy(desc("clv_expected_90d"), "customer_id")
            .limit(count)
        )

    def action_queue(
        self, queue_config: views.QueueConfig = views.QueueConfig()
    ) -> DataFrame:
        """Return the prioritised queue of customers to contact."""
        nba_columns = [
            name for name in self.customers.columns if name.startswith("nba_")
        ]
        return views.action_queue(self.customers, queue_config).select(
            "queue_position", *_CUSTOMER_LIST_COLUMNS, *nba_columns
        )

    def value_risk_sample(self) -> DataFrame:
        """Return a deterministic sample of customers for plotting CLV against risk."""
        return views.sample_customers(self.customers).select(
            *_CUSTOMER_LIST_COLUMNS, "frequency"
        )

    def search(self, criteria: views.CustomerFilter) -> DataFrame:
        """Return the customers that match the filter criteria."""
        return self.customers.filter(criteria.matches()).select(
            *_CUSTOMER_LIST_COLUMNS, "country", "nba_recommended_action"
        )

    def customer(self, customer_id: str) -> DataFrame:
        """Return a customer's latest transaction lines with their scores, or no rows for an unknown ID."""
        matches_id = col("customer_id") == customer_id
        return views.get_recent_lines(
            self.lines.filter(matches_id),
            self.customers.filter(matches_id).select(*_CUSTOMER_LIST_COLUMNS),
        )

    def rescore(self, customer_id: str, **overrides: float) -> DataFrame:
        """Return a customer's score card with `overrides` applied to their `BEHAVIOUR_COLUMNS`.

        Only this customer is rescored, using the model version that scored the table. An unknown ID returns no rows.
        """
        for name, value in overrides.items():
            if (
                name not in ALLOWED_RANGES
                or not ALLOWED_RANGES[name][0] <= value <= ALLOWED_RANGES[name][1]
            ):
                raise ValueError(
                    f"cannot set {name} to {value}; the allowed ranges are {ALLOWED_RANGES}"
                )
        saved_values = struct(*self._card_writer.ranked_columns).alias("saved")
        customer = self.customers.filter(col("customer_id") == customer_id)
        behaviour = customer.select("customer_id", *BEHAVIOUR_COLUMNS, saved_values)
        if overrides:
            behaviour = behaviour.withColumns(
                fill_missing_behaviour(lambda name: lit(overrides.get(name)), col)
            )
        return self._card_writer.cards(behaviour)

    def campaigns(self, scenarios: DataFrame, channel_costs: DataFrame) -> DataFrame:
        """Compute cost, return and break-even rate per scenario. Scenarios may differ from those used in the run."""
        return compare_scenarios(
            self.customers,
            scenarios,
            channel_costs,
            self._basis.settings.models.value_column,
        )

    def retention_matrix(self) -> DataFrame:
        """Return retention rates by cohort and period."""
        return cohorts.retention_matrix(self._cohorts, self._last_period).orderBy(
            "cohort_month"
        )

    def cohort_curves(
        self,
        heat_periods: int = 12,
        curve_cohorts: int | Sequence[str] = 6,
        revenue_periods: int = 12,
    ) -> DataFrame:
        """Return data points for the three cohort charts over the given periods.

        `curve_cohorts` is either a sequence of cohort names or the number of earliest cohorts to include.
        """
        return cohorts.cohort_curves(
            self._cohorts, heat_periods, curve_cohorts, revenue_periods
        )

    def validation_checks(self) -> DataFrame:
        """Return the number of raw lines with each anomaly."""
        return self._section(AUDIT_TRAIL, "validation_checks")

    def benchmark(self) -> DataFrame:
        """Return benchmark metrics for the CLV forecast and both baselines."""
        return self._section(EVALUATION_REPORT, "benchmark")

    def coverage(self) -> DataFrame:
        """Return prediction interval coverage of actual revenue."""
        return self._section(EVALUATION_REPORT, "coverage")

    def calibration(self) -> DataFrame:
        """Return predicted versus observed inactivity."""
        return self._section(EVALUATION_REPORT, "calibration")

    def sparse_history(self) -> DataFrame:
        """Return forecast error by number of historical purchases."""
        return self._section(EVALUATION_REPORT, "sparse_history")

    def transitions(self) -> DataFrame:
        """Return customer segment transitions since training."""
        return self._section(MONITORING_REPORT, "transitions")

    def drift(self) -> DataFrame:
        """Return the monitored measures in descending order of drift."""
        return self._section(MONITORING_REPORT, "drift").orderBy("drift_rank")

    @cached_property
    def _cohorts(self) -> DataFrame:
        # The table has at most one row per pair of months. A single partition avoids shuffles in its views.
        return read_published(
            self._spark, self._folder, COHORT_TABLE, _COHORT_SCHEMA
        ).coalesce(1)

    @cached_property
    def _last_period(self) -> int:
        return max(
            self._cohorts.agg(F.max("cohort_period")).first()[0] or 0,
            self._settings.cleaning.last_period,
        )

    @cached_property
    def _basis(self) -> ScoringMetadata:
        return read_scoring_metadata(self._spark, self._folder, self._settings)

    @cached_property
    def _card_writer(self) -> ScoreCardBuilder:
        model_versions = ModelStore(
            self._spark, f"{self._folder}/{MODELS_FOLDER}"
        ).versions()
        prices = dict(self._section(SCORING_REPORT, "prices").collect())
        return ScoreCardBuilder(
            self.customers,
            get_model(model_versions, self._basis.model_id),
            prices,
            self._basis.settings,
        )

    def _section(self, report_name: str, section: str) -> DataFrame:
        if self._reports.get(report_name) is None:
            self._reports[report_name] = read_report(
                self._spark, self._folder, report_name
            )
        report = self._reports[report_name]
        if report is None or section not in report.columns:
            raise MissingTableError(
                f"report {report_name} is not published in {self._folder}"
            )
        return report.select(inline(section))
