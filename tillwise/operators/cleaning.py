"""Clean raw invoice lines into completed purchases by known customers."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    lower,
    min_by,
    nanvl,
    shiftright,
    when,
)

from tillwise.functions.barriers import add_optimisation_barrier
from tillwise.functions.dates import instant, month_label
from tillwise.functions.numeric import REVENUE_PLACES, is_true, round_half_even
from tillwise.functions.text import (
    parse_number,
    parse_timestamp,
    parse_whole_number,
    respell_number,
    strip,
)
from tillwise.operators.joins import aggregate_near_unique, look_up
from tillwise.operators.ordering import with_rank
from tillwise.settings import CleaningRules
from tillwise.sources.tables import require_columns

# Required invoice line columns, mapped to their aliases in source data.
COLUMN_ALIASES = {
    "invoice_id": ("Invoice", "invoice"),
    "stock_code": ("StockCode", "stockcode"),
    "description": ("Description",),
    "quantity": ("Quantity",),
    "transaction_date": ("InvoiceDate", "invoicedate"),
    "unit_price": ("Price", "price", "UnitPrice"),
    "customer_id": ("Customer ID", "CustomerID"),
    "country": ("Country",),
}
LINE_COLUMNS = tuple(COLUMN_ALIASES)

# Composite key shared by all lines of a sale.
RECEIPT_KEY = ("transaction_date", "customer_id", "invoice_id")

# Deduplication key. Deduplicating leaves each partition sorted by these columns, which enables
# data skipping by date in the written files and keeps an order's lines together.
LINE_KEY = (*RECEIPT_KEY, "stock_code", "quantity", "unit_price")

LINE_SCHEMA = (
    "invoice_id string, stock_code string, description string, quantity bigint, "
    "transaction_date timestamp_ntz, unit_price double, customer_id string, country string"
)
PURCHASE_SCHEMA = f"{LINE_SCHEMA}, revenue double, invoice_month string"
CLEAN_SCHEMA = f"line_id bigint, {PURCHASE_SCHEMA}"


def standardise_names(raw_df: DataFrame) -> DataFrame:
    """Rename the required columns to their standard names, keeping the leftmost if several match."""
    renames, duplicate_indices = {}, []
    for standard_name, aliases in COLUMN_ALIASES.items():
        matches = [
            index
            for index, name in enumerate(raw_df.columns)
            if name in (standard_name, *aliases)
        ]
        renames.update(dict.fromkeys(matches[:1], standard_name))
        duplicate_indices += matches[1:]
    renames.update(dict.fromkeys(duplicate_indices, "_surplus"))
    renamed_df = raw_df.toDF(
        *(renames.get(index, name) for index, name in enumerate(raw_df.columns))
    ).drop("_surplus")
    require_columns(renamed_df, LINE_COLUMNS, "the table of invoice lines")
    return renamed_df


def cast_values(raw_df: DataFrame) -> DataFrame:
    """Standardise column names and cast quantity, price and date, leaving other values unchanged.

    These three columns may be typed or strings; unparseable strings become null.
    """
    renamed_df = standardise_names(raw_df)
    dtypes = dict(renamed_df.dtypes)

    def cast_or_parse(
        name: str, castable_types: Sequence[str], parse: Callable[[Column], Column]
    ) -> Column:
        return (
            col(name).cast(castable_types[0])
            if dtypes[name] in castable_types
            else parse(_trim_column(name))
        )

    return renamed_df.withColumns(
        {
            "quantity": cast_or_parse(
                "quantity", ("bigint", "int"), parse_whole_number
            ),
            "transaction_date": cast_or_parse(
                "transaction_date", ("timestamp_ntz", "timestamp"), parse_timestamp
            ),
            "unit_price": cast_or_parse("unit_price", ("double",), parse_number),
        }
    )


def normalise_lines(raw_df: DataFrame) -> DataFrame:
    """Apply `cast_values`, trim strings and convert customer ids to a canonical format.

    No rows are dropped, and extra columns pass through unchanged.
    """
    trimmed_df = cast_values(raw_df).withColumns(
        {
            "invoice_id": coalesce(_trim_column("invoice_id"), lit("nan")),
            "stock_code": coalesce(_trim_column("stock_code"), lit("nan")),
            "description": coalesce(_trim_column("description"), lit("")),
            "unit_price": nanvl("unit_price", lit(None)),
            "customer_id": _trim_column("customer_id"),
            "country": coalesce(_trim_column("country"), lit("Unknown")),
        }
    )
    customer_id = col("customer_id")
    # The fallback is never used. It lets Spark filter for non-null customer ids without normalising them.
    normalised_id = coalesce(respell_number(customer_id), lit(""))
    return trimmed_df.withColumn(
        "customer_id", when(~lower(customer_id).isin("", "nan"), normalised_id)
    )


def is_cancelled() -> Column:
    """Return whether a typed line belongs to a cancellation."""
    return col("invoice_id").startswith("C")


def has_valid_date(rules: CleaningRules) -> Column:
    """Return whether a typed line's date is in the valid range, or null if the date is null."""
    return col("transaction_date").between(
        instant(rules.first_valid_date), instant(rules.last_valid_date)
    )


def quality_checks(rules: CleaningRules) -> dict[str, Column]:
    """Return the data quality predicates, keyed and ordered by audit step. A null result counts as a failure."""
    optional_checks = {}
    if rules.drop_missing_customer_id:
        optional_checks["drop_missing_customer_id"] = col("customer_id").isNotNull()
    if rules.exclude_cancellations:
        optional_checks["exclude_cancellations"] = ~is_cancelled()
    quantity = col("quantity")
    price = col("unit_price")
    # Spark sorts NaN above every number, so a NaN upper bound would accept every price.
    max_price = None if math.isnan(rules.max_price_outlier) else rules.max_price_outlier
    return optional_checks | {
        "filter_non_positive_quantity": quantity >= rules.min_quantity,
        "filter_non_positive_price": price >= rules.min_unit_price,
        "filter_extreme_outliers": (quantity <= rules.max_quantity_outlier)
        & (price <= max_price),
        "filter_invalid_dates": has_valid_date(rules),
    }


def passes_quality_checks(rules: CleaningRules) -> Column:
    """Return whether a typed line passes all quality checks. Duplicates always get the same result."""
    return reduce(operator.and_, reversed(quality_checks(rules).values()))


def filter_valid_lines(typed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the typed lines that pass all quality checks, including duplicates."""
    return add_optimisation_barrier(typed_df, "customer_id", "invoice_id").filter(
        passes_quality_checks(rules)
    )


def reduce_invalid_lines_to_keys(
    typed_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Null out all columns except `LINE_KEY` on lines that fail a quality check. The key is enough to count them."""
    masked_cols = {
        name: when(passes_quality_checks(rules), col(name))
        for name in typed_df.columns
        if name not in LINE_KEY
    }
    return add_optimisation_barrier(typed_df, "customer_id", "invoice_id").withColumns(
        masked_cols
    )


def line_revenue() -> Column:
    """Return quantity times unit price, rounded to `REVENUE_PLACES` decimals."""
    return round_half_even(col("quantity") * col("unit_price"), REVENUE_PLACES)


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add `revenue` and `invoice_month` to typed lines."""
    return lines.withColumns(
        {"revenue": line_revenue(), "invoice_month": month_label("transaction_date")}
    )


def group_copies(
    lines: DataFrame, *aggregates: Column, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Aggregate duplicate lines into one row per `LINE_KEY`.

    Partitioning by `RECEIPT_KEY` co-locates each receipt's lines, so they compress well and aggregate locally.
    The shuffle is sized eagerly from `lines`, or from `drawn_from`, an optional upstream DataFrame that is
    cheaper to scan.
    """
    return aggregate_near_unique(
        lines,
        LINE_KEY,
        RECEIPT_KEY,
        aggregates,
        lines if drawn_from is None else drawn_from,
    )


def deduplicate_lines(
    lines: DataFrame, order_by: Column, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Deduplicate on `LINE_KEY`, keeping the first line by `order_by`. See `group_copies` for `drawn_from`."""
    return deduplicate_lines_with_counts(lines, order_by, drawn_from).drop("copies")


def deduplicate_lines_with_counts(
    lines: DataFrame, order_by: Column, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Deduplicate as in `deduplicate_lines`, adding the row count per key as `copies`.

    Uses an aggregation rather than a window so that Spark can prune columns that are unused downstream.
    """
    first_values = [
        min_by(name, order_by).alias(name)
        for name in lines.columns
        if name not in LINE_KEY
    ]
    deduplicated_df = group_copies(
        lines, *first_values, count("*").alias("copies"), drawn_from=drawn_from
    )
    return deduplicated_df.select(*lines.columns, "copies")


def clean_lines(
    typed_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the lines that pass all quality checks as `CLEAN_SCHEMA`, deduplicated if `rules.deduplicate` is set."""
    valid_df = filter_valid_lines(typed_df.select("line_id", *LINE_COLUMNS), rules)
    # Size the shuffle from the unfiltered input: a stored table can be counted without reading any columns.
    return with_revenue(
        deduplicate_lines(valid_df, col("line_id"), drawn_from=typed_df)
        if rules.deduplicate
        else valid_df
    )


def with_quality_flags(
    typed_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add seven non-null quality flags to every typed line. Distinct lines must have distinct `line_id` values."""
    flags = {
        "is_cancelled": is_cancelled(),
        "is_return": is_cancelled() | (col("quantity") < 0),
        "has_valid_customer": col("customer_id").isNotNull(),
        "has_positive_price": col("unit_price") > 0,
        "has_positive_quantity": col("quantity") > 0,
        "is_valid_date": has_valid_date(rules),
    }
    # The lookup join shuffles large tables. Pack the flags first to shuffle one bitmask instead of their inputs.
    bitmask = sum(
        when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags.values())
    )
    flagged_df = add_optimisation_barrier(typed_df, "invoice_id").withColumns(
        {"_flags": bitmask, "_block": _id_block()}
    )
    joined_df = look_up(
        flagged_df,
        _build_duplicate_bitmaps(typed_df),
        ["_block"],
        spread_by=["line_id"],
    )
    return joined_df.select(
        *typed_df.columns,
        *(
            (col("_flags").bitwiseAND(1 << bit) != 0).alias(name)
            for bit, name in enumerate(flags)
        ),
        is_true(col("_copies").bitwiseAND(_id_bit()) != 0).alias("is_duplicate"),
    )


def pseudonymise(clean_df: DataFrame) -> DataFrame:
    """Replace customer ids with `CUST_000001`, `CUST_000002`, ... in order of first appearance.

    Null ids (guests) stay null. The input is scanned three times, so pass a materialised table.
    """
    first_seen = (
        clean_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("line_id").alias("line_id"))
    )
    pseudonyms = with_rank(first_seen, "number", ["line_id"]).select(
        "customer_id", format_string("CUST_%06d", "number").alias("pseudonym")
    )
    joined_df = look_up(clean_df, pseudonyms, ["customer_id"], spread_by=["line_id"])
    return joined_df.withColumn("customer_id", col("pseudonym")).select(
        *clean_df.columns
    )


def _build_duplicate_bitmaps(typed_df: DataFrame) -> DataFrame:
    """Build a `_copies` bitmap per `_block` marking lines that duplicate an earlier one. Empty bitmaps are omitted."""
    first_occurrences = group_copies(typed_df, F.min("line_id").alias("line_id"))
    first_bits = _with_id_bit(first_occurrences).select(
        "_block", col("_bit").alias("_first")
    )
    bits = (
        _with_id_bit(typed_df)
        .select("_block", "_bit")
        .unionByName(first_bits, allowMissingColumns=True)
    )
    duplicate_bitmap = bit_or("_bit").bitwiseXOR(coalesce(bit_or("_first"), lit(0)))
    return (
        bits.groupBy("_block")
        .agg(duplicate_bitmap.alias("_copies"))
        .filter(col("_copies") != 0)
    )


def _with_id_bit(lines: DataFrame) -> DataFrame:
    """Split `line_id` into a `_block` of 64 ids and a `_bit` mask, so sets of lines fit in compact bitmaps."""
    return lines.withColumns({"_block": _id_block(), "_bit": _id_bit()})


def _id_block() -> Column:
    return shiftright("line_id", 6)


def _id_bit() -> Column:
    return expr("shiftleft(1L, cast(line_id & 63 as int))")


def _trim_column(name: str) -> Column:
    return strip(col(name).cast("string"))
