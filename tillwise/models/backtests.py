"""Model selection and backtesting based on out-of-sample forecast error."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from tillwise.functions.dates import instant
from tillwise.functions.literals import first_match, nested_literal
from tillwise.functions.numeric import exact_mean, exact_sum
from tillwise.models.newton import FitError
from tillwise.models.purchase import PurchaseLikelihood, PurchaseModel
from tillwise.models.spend import SpendLikelihood, SpendModel, mean_repeat_basket
from tillwise.models.value import (
    PARAMETER_COLUMNS,
    ValueModel,
    restrict_to_decision_horizons,
    with_scores,
    with_value,
)
from tillwise.operators.evaluation import brier_score, root_mean_square
from tillwise.operators.features import (
    build_behaviour_snapshots,
    compute_customer_behaviour,
)
from tillwise.operators.joins import map_variant_batches
from tillwise.operators.ordering import number_report_rows
from tillwise.operators.split import filter_after_cutoff, filter_up_to_cutoff
from tillwise.session import run_concurrently
from tillwise.settings import DECISION_DAYS, Calendar, ModelSettings
from tillwise.sources.storage import materialise

CANDIDATE_PENALIZERS = (0.01, 0.05, 0.1, 0.2, 0.5)
MODELS_PER_PASS = 32


def validate_penalizers(
    transactions: DataFrame,
    calendar: Calendar = Calendar(),
    penalizers: Sequence[float] = CANDIDATE_PENALIZERS,
) -> DataFrame:
    """Fit the purchase model with each penalizer and score it on the purchase days of the validation window."""
    purchase_days = (
        filter_up_to_cutoff(
            filter_after_cutoff(transactions, calendar.training_cutoff),
            calendar.validation_end,
        )
        .groupBy("customer_id")
        .agg(count_distinct(col("transaction_date").cast("date")).alias("actual"))
    )
    behaviour = compute_customer_behaviour(transactions, calendar.training_cutoff)
    customers = materialise(
        behaviour.join(purchase_days, "customer_id", "left").fillna({"actual": 0})
    )
    fits = PurchaseLikelihood(customers).fit_with_each(penalizers)
    trials = customers.select(
        "*",
        posexplode(_parameter_sets_literal([fit.parameters for fit in fits])).alias(
            "trial", "fitted"
        ),
    )
    validation_days = (calendar.validation_end - calendar.training_cutoff) / timedelta(
        days=1
    )
    predicted = PurchaseModel(
        *_fields(col("fitted"), PurchaseModel)
    ).expected_purchases(validation_days)
    metrics = (
        trials.withColumns(
            {"predicted": predicted, "penalizer": lit(list(penalizers))[col("trial")]}
        )
        .groupBy((col("trial") + 1).alias("trial_no"), "penalizer")
        .agg(
            F.sum("actual").alias("actual_purchases"),
            F.sum("predicted").alias("predicted_purchases"),
            avg(F.abs(col("predicted") - col("actual"))).alias("mae"),
        )
    )
    ranked = number_report_rows(metrics, "place", ["mae", "penalizer"])
    return ranked.select(*metrics.columns, (col("place") == 1).alias("is_best"))


def rolling_backtest(
    transactions: DataFrame,
    cutoffs: Sequence[datetime],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Refit the value models at each cutoff and compare their forecasts with the next 90 days.

    All cutoffs share a single scan of the transactions and each optimiser pass.
    """
    spark = transactions.sparkSession
    fold = first_match(
        (col("as_of") == instant(cutoff), fold_id)
        for fold_id, cutoff in enumerate(cutoffs)
    )
    customers = materialise(
        build_behaviour_snapshots(transactions, cutoffs)
        .join(
            _revenue_after_cutoffs(transactions, cutoffs),
            ["as_of", "customer_id"],
            "left",
        )
        .fillna({"actual": 0.0})
        .withColumn("fold", fold)
    )
    purchase_fits, spend_fits, mean_baskets = run_concurrently(
        spark,
        lambda: PurchaseLikelihood(customers, col("fold")).fit_samples(
            settings.purchase_penalizers
        ),
        lambda: SpendLikelihood(customers, col("fold")).fit_samples(
            settings.spend_penalizers
        ),
        lambda: dict(customers.groupBy("fold").agg(mean_repeat_basket()).collect()),
    )
    fold_ids = range(len(cutoffs))
    if len(spend_fits) < len(fold_ids):
        raise FitError("every backtest cutoff needs repeat customers before it")
    purchase_parameters = _parameter_sets_literal(
        [purchase_fits[fold_id].parameters for fold_id in fold_ids]
    )
    spend_parameters = _parameter_sets_literal(
        [
            (*spend_fits[fold_id].parameters, mean_baskets[fold_id])
            for fold_id in fold_ids
        ]
    )
    scored = with_value(
        customers,
        PurchaseModel(*_fields(purchase_parameters[col("fold")], PurchaseModel)),
        SpendModel(*_fields(spend_parameters[col("fold")], SpendModel)),
        restrict_to_decision_horizons(settings),
    )
    return scored.groupBy(col("as_of").cast("date").alias("cutoff_date")).agg(
        count("*").alias("customers"),
        exact_sum("actual").alias("actual_total"),
        exact_sum("clv_expected_90d").alias("predicted_total"),
        exact_mean(F.abs(col("clv_expected_90d") - col("actual"))).alias("mae"),
    )


def compare_stored_models(
    customers: DataFrame, versions: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute 90-day error metrics for each stored model version. `customers` must include holdout outcomes."""
    fields_ddl = ", ".join(f"{name}: double" for name in PARAMETER_COLUMNS)

    def evaluate_batch(batch: Sequence[Row]) -> DataFrame:
        records = nested_literal(
            [version.asDict() for version in batch],
            f"array<struct<model_id: bigint, {fields_ddl}>>",
        )
        model = ValueModel.from_record(col("version"))
        scored = with_scores(
            customers.withColumn("version", explode(records)),
            model,
            restrict_to_decision_horizons(settings),
        )
        error = col("clv_expected_90d") - col("revenue_90d")
        return scored.groupBy(col("version.model_id").alias("model_id")).agg(
            exact_sum("clv_expected_90d").alias("predicted_total"),
            exact_mean(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
            brier_score().alias("brier_score"),
        )

    schema = "model_id bigint, predicted_total double, mae double, rmse double, brier_score double"
    metrics = map_variant_batches(
        versions.select("model_id", *PARAMETER_COLUMNS),
        MODELS_PER_PASS,
        evaluate_batch,
        schema,
    )
    report = (
        versions.select("model_id")
        .join(metrics, "model_id", "left")
        .fillna({"predicted_total": 0.0})
    )
    ranked = number_report_rows(
        number_report_rows(report, "age", [desc("model_id")]),
        "mae_rank",
        ["mae", desc("model_id")],
    )
    return ranked.select(
        "model_id",
        (col("age") == 1).alias("is_current"),
        *metrics.columns[1:],
        "mae_rank",
    )


def _parameter_sets_literal(parameter_sets: Sequence[Sequence[float]]) -> Column:
    return nested_literal(parameter_sets, "array<array<double>>")


def _fields(parameters: Column, model: type) -> list[Column]:
    return [parameters[index] for index in range(len(model._fields))]


def _revenue_after_cutoffs(
    transactions: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Sum each customer's revenue (`actual`) over the 90 days after each cutoff (`as_of`)."""
    sold_at = col("transaction_date")
    horizon = timedelta(days=DECISION_DAYS)
    windows = [
        when(
            (sold_at > instant(cutoff)) & (sold_at <= instant(cutoff + horizon)),
            instant(cutoff),
        )
        for cutoff in cutoffs
    ]
    return (
        filter_up_to_cutoff(
            filter_after_cutoff(transactions, min(cutoffs)), max(cutoffs) + horizon
        )
        .withColumn("as_of", explode(array(*windows)))
        .dropna(subset="as_of")
        .groupBy("as_of", "customer_id")
        .agg(exact_sum("revenue").alias("actual"))
    )
