"""The retailer's input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import get_session_for_table

SCHEMAS = {
    "invoice_lines": (
        "line_id bigint, sheet_source string, invoice string, stockcode string, description string, "
        "quantity bigint, invoicedate timestamp_ntz, price double, customer_id string, country string"
    ),
    "extract_lines": "file_id bigint, line_no bigint, line_text string",
    "score_requests": (
        "request_id bigint, submitted_at timestamp_ntz, customer_id string, frequency bigint, "
        "recency_days double, customer_tenure_days double, days_since_last_purchase double, "
        "monetary_value double, average_order_value double, total_revenue double"
    ),
    "campaign_contacts": (
        "campaign_id string, customer_id string, campaign_date date, channel string, "
        "campaign_action string, offer_type string, discount double, responded int, campaign_cost double"
    ),
    "campaign_scenarios": (
        "scenario_id bigint, target_segment string, campaign_action string, campaign_size bigint, "
        "channel string, base_response_rate double, avg_incremental_aov double, discount_pct double, "
        "fixed_creative_cost double"
    ),
    "channel_costs": "channel string, cost_per_contact double",
    "stored_models": (
        "model_id bigint, purchase_r double, purchase_alpha double, purchase_a double, purchase_b double, "
        "spend_p double, spend_q double, spend_v double, population_avg_monetary double, "
        "weibull_lambda double, weibull_rho double"
    ),
    "run_settings": (
        "settings_id bigint, drop_missing_customer_id boolean, exclude_cancellations boolean, "
        "deduplicate boolean, min_quantity bigint, max_quantity_outlier bigint, min_unit_price double, "
        "max_price_outlier double, low_value_clv_percentile double, high_value_clv_percentile double, "
        "medium_risk_inactivity_prob double, high_risk_inactivity_prob double"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select, order and cast columns to match a flat `name type, ...` schema exactly.

    Passing the schema to the reader instead would silently fill missing columns with nulls.
    """
    column_types = dict(column.split() for column in schema.split(","))
    require_columns(df, column_types, table_name)
    return df.selectExpr(
        *(
            f"cast({name} as {data_type}) as {name}"
            for name, data_type in column_types.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet` and conform it to its declared schema.

    The result is bound to the session that `get_session_for_table` selects for the table's size.
    """
    path = f"{data_dir}/{table_name}.parquet"
    return conform_to_schema(
        get_session_for_table(spark, path).read.parquet(path),
        SCHEMAS[table_name],
        table_name,
    )
