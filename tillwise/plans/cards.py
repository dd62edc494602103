"""Score cards: full scoring results for edited customers, with each edit evaluated independently."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillwise.models.intervals import DEFAULT_SHAPE, interval_columns
from tillwise.models.value import (
    ValueModel,
    restrict_to_decision_horizons,
    score_columns,
)
from tillwise.operators.actions import recommendation_columns
from tillwise.operators.features import BEHAVIOUR_COLUMNS
from tillwise.operators.joins import look_up
from tillwise.operators.quantiles import compute_neighbourhoods, quantile_after_edit
from tillwise.operators.requests import is_accepted, validate_requests
from tillwise.operators.segments import THRESHOLD_FIELDS, Thresholds, action_segment
from tillwise.plans.scoring import read_saved_customers, read_scoring_metadata
from tillwise.session import run_concurrently
from tillwise.settings import Settings
from tillwise.sources.model_store import get_model
from tillwise.sources.outputs import publish, write_csv
from tillwise.sources.storage import materialise

SCORE_CARDS = "score_cards"
REFUSED_REQUESTS = "refused_requests"


class ScoreCardBuilder:
    """Scores each edited customer against the exact thresholds of the saved population with only that edit applied.

    An edit shifts a quantile by at most one rank, so only a few order statistics of the population are needed.
    These and all column expressions are built once, so computing a card is just a projection.
    """

    def __init__(
        self,
        saved_df: DataFrame,
        model: ValueModel,
        prices: Mapping[str, float],
        settings: Settings = Settings(),
    ) -> None:
        value_column = settings.models.value_column
        rules = settings.segments
        self.ranked_columns = (value_column, "total_revenue")
        quantile_specs = [
            (value_column, rules.low_value_clv_percentile),
            (value_column, rules.high_value_clv_percentile),
        ]
        quantile_specs.append(("total_revenue", 0.5))
        threshold_columns = {
            name: quantile_after_edit(neighbourhood, col("saved")[column], col(column))
            for name, (column, _), neighbourhood in zip(
                THRESHOLD_FIELDS,
                quantile_specs,
                compute_neighbourhoods(saved_df, quantile_specs),
                strict=True,
            )
        }
        bound_columns, spread_columns = interval_columns(DEFAULT_SHAPE, settings.models)
        segment = action_segment(
            Thresholds(0, *map(col, THRESHOLD_FIELDS)), rules, value=value_column
        )
        self._steps = [
            *score_columns(model, restrict_to_decision_horizons(settings.models)),
            bound_columns | threshold_columns,
            spread_columns | {"action_segment": segment},
            recommendation_columns(prices, rules, value_column),
        ]

    def cards(self, edited_df: DataFrame) -> DataFrame:
        """Build a score card for each row of edited behaviour features.

        The `saved` struct column holds the original `ranked_columns` values and is null for new customers.
        """
        return reduce(DataFrame.withColumns, self._steps, edited_df).drop("saved")


def publish_cards(
    requests: DataFrame,
    model_versions: DataFrame,
    prices: Mapping[str, float],
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish a score card for each accepted request and the status of each rejected one.

    Uses the saved customer table, without modifying it, and the model in `model_versions` that scored it.
    Returns the cards read back from storage.
    """
    spark = requests.sparkSession
    metadata = read_scoring_metadata(spark, folder, settings)
    saved_df = read_saved_customers(
        spark, folder, metadata.settings.models.value_column
    )
    builder, validated_df = run_concurrently(
        spark,
        lambda: ScoreCardBuilder(
            saved_df,
            get_model(model_versions, metadata.model_id),
            prices,
            metadata.settings,
        ),
        lambda: materialise(validate_requests(requests, saved_df)),
    )
    accepted_df = validated_df.filter(is_accepted()).select(
        "request_id", "customer_id", *BEHAVIOUR_COLUMNS
    )
    matched_df = saved_df.join(
        accepted_df.select("customer_id").distinct(), "customer_id"
    )
    original_values_df = matched_df.select(
        "customer_id", struct(*builder.ranked_columns).alias("saved")
    )
    cards = builder.cards(
        look_up(
            accepted_df, original_values_df, ["customer_id"], spread_by=["request_id"]
        )
    )
    rejected_df = validated_df.filter(~is_accepted()).select(
        "request_id", "customer_id", "status"
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish(cards, folder, SCORE_CARDS),
        lambda: write_csv(rejected_df, folder, REFUSED_REQUESTS),
    )
    return published_df
