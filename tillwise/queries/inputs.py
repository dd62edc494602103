"""Intermediate results shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from tillwise.models.value import ValueModel
from tillwise.operators.actions import (
    collect_channel_prices,
    with_actions,
    with_channels,
)
from tillwise.operators.cleaning import clean_lines, normalise_lines
from tillwise.operators.features import (
    compute_customer_behaviour,
    customer_features,
    roll_up_receipts,
)
from tillwise.operators.split import filter_up_to_cutoff
from tillwise.plans.scoring import segment_customers
from tillwise.settings import Calendar, CleaningRules
from tillwise.sources.model_store import (
    ModelStore,
    get_current_model,
    get_current_version,
)
from tillwise.sources.storage import materialise_as_table, new_workspace_path
from tillwise.sources.tables import read_table

CALENDAR = Calendar()
CUTOFF = CALENDAR.training_cutoff


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice lines, normalised to the standard schema."""
    return normalise_lines(read_table(spark, data_dir, "invoice_lines"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean invoice lines."""
    return clean_lines(typed(spark, data_dir))


def load_clean_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines without deduplicating, avoiding a shuffle for queries that duplicates cannot affect."""
    return clean_lines(typed(spark, data_dir), CleaningRules(deduplicate=False))


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean lines into receipts and materialise them to avoid repeating the cleaning step."""
    return materialise_as_table(roll_up_receipts(clean(spark, data_dir)))


def load_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the feature job's input columns up to the training cutoff, so lines are normalised and cleaned once."""
    required_columns = (
        "line_id",
        "customer_id",
        "invoice_id",
        "stock_code",
        "transaction_date",
        "country",
        "revenue",
    )
    return materialise_as_table(
        filter_up_to_cutoff(clean(spark, data_dir), CUTOFF).select(*required_columns)
    )


def build_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's behavioural features as of the training cutoff."""
    return compute_customer_behaviour(clean(spark, data_dir), CUTOFF)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's features as of the training cutoff."""
    return customer_features(clean(spark, data_dir), CUTOFF)


def model(spark: SparkSession, data_dir: str) -> ValueModel:
    """Load the current stored model."""
    return get_current_model(read_table(spark, data_dir, "stored_models"))


def version(spark: SparkSession, data_dir: str) -> Row:
    """Return the current stored model's row, including its `model_id`."""
    return get_current_version(read_table(spark, data_dir, "stored_models"))


def create_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Create a writable model store seeded with a copy of the stored models."""
    store = ModelStore(spark, new_workspace_path(spark, "models"))
    store.start_with(read_table(spark, data_dir, "stored_models"))
    return store


def prices(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Return the cost per contact for each playbook channel."""
    return collect_channel_prices(read_table(spark, data_dir, "channel_costs"))


def build_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training customers with the current model and assign their segments."""
    return segment_customers(
        build_behaviour_features(spark, data_dir), model(spark, data_dir)
    )


def build_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segmented customers with their recommended action and channel."""
    return with_channels(
        with_actions(build_segmented_customers(spark, data_dir)),
        prices(spark, data_dir),
    )
