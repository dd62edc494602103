"""Training for the purchase, spend and inactivity models, and for per-country purchase models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, count_if

from tillwise.functions.literals import local_table
from tillwise.models.fitting import PenalisedFit, FitProblem
from tillwise.models.inactivity import WeibullFit, fit_weibull
from tillwise.models.purchase import PurchaseLikelihood, PurchaseModel
from tillwise.models.spend import SpendLikelihood, SpendModel, mean_repeat_basket
from tillwise.models.value import PURCHASE_COLUMNS, ValueModel
from tillwise.operators.joins import map_variant_batches
from tillwise.session import run_concurrently
from tillwise.settings import ModelSettings
from tillwise.sources.storage import materialise

MARKETS_PER_PASS = 500


class TrainingResult(NamedTuple):
    """Fit results for one model version."""

    purchase: PenalisedFit
    spend: PenalisedFit
    mean_basket: float
    inactivity: WeibullFit

    @property
    def model(self) -> ValueModel:
        spend = SpendModel(*self.spend.parameters, self.mean_basket)
        return ValueModel(
            PurchaseModel(*self.purchase.parameters), spend, self.inactivity.model
        )


def fit_all(
    customers: DataFrame, targets: DataFrame, settings: ModelSettings = ModelSettings()
) -> TrainingResult:
    """Fit all three models to materialised customers and survival targets, or raise `FitError`."""
    fits = run_concurrently(
        customers.sparkSession,
        lambda: PurchaseLikelihood(customers).fit(settings.purchase_penalizers),
        lambda: SpendLikelihood(customers).fit(settings.spend_penalizers),
        lambda: customers.agg(mean_repeat_basket()).first()[0],
        lambda: fit_weibull(targets),
    )
    return TrainingResult(*fits)


def fit_purchase_by_country(
    customers: DataFrame,
    penalizer: float = ModelSettings().purchase_penalizers[0],
    min_repeat_customers: int = 30,
) -> DataFrame:
    """Fit a purchase model for each country in the materialised customers, returning one row per country.

    Markets in a batch share the same distributed aggregations, so the home market, which has most
    of the customers, is never processed in a single task. Small or degenerate markets get nulls.
    """
    spark = customers.sparkSession
    markets = customers.groupBy("country").agg(
        count("*").alias("customers"),
        count_if(col("frequency") > 0).alias("repeat_customers"),
    )
    schema = ", ".join(
        [
            "country string",
            *(f"{name} double" for name in (*PURCHASE_COLUMNS, "objective")),
        ]
    )

    def fit_batch(batch: Sequence[Row]) -> DataFrame:
        market_ids = local_table(
            spark,
            enumerate(market.country for market in batch),
            "market int, country string",
        )
        batch_customers = customers.join(broadcast(market_ids), "country").select(
            "market", *PurchaseLikelihood.columns
        )
        likelihood = PurchaseLikelihood(
            materialise(batch_customers), sample=col("market")
        )
        fits = likelihood.fit_each(
            [FitProblem(market_id, penalizer) for market_id in likelihood.samples]
        )
        rows = [
            (batch[market_id].country, *fit.parameters, fit.objective)
            for (market_id, _), fit in fits.items()
            if fit
        ]
        return local_table(spark, rows, schema)

    eligible_markets = markets.filter(col("repeat_customers") >= min_repeat_customers)
    return markets.join(
        map_variant_batches(eligible_markets, MARKETS_PER_PASS, fit_batch, schema),
        "country",
        "left",
    )
