"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.literals import local_table
from tillwise.models.newton import FitError
from tillwise.operators.actions import collect_channel_prices
from tillwise.plans.cards import publish_cards
from tillwise.plans.dashboard import VIEWS, Dashboard
from tillwise.plans.features import build_features
from tillwise.plans.refresh import (
    read_current_transactions,
    open_transaction_table,
    refresh_features,
    refresh_scores,
)
from tillwise.plans.scoring import (
    publish_scores,
    rescore_requested_customers,
    read_scoring_metadata,
    what_if,
)
from tillwise.plans.training import describe_version, retrain_on_alert, train
from tillwise.plans.validation import AUDIT_TRAIL, validate
from tillwise.plans.value_run import MODELS_FOLDER, describe_stages, run_valuation
from tillwise.queries.catalogue import discover_queries
from tillwise.session import build_session
from tillwise.settings import Settings, load_settings
from tillwise.sources.ledger import TransactionTable
from tillwise.sources.model_store import (
    ModelStore,
    NoModelError,
    get_current_version,
    get_model,
)
from tillwise.sources.outputs import read_report, write_csv, write_parquet
from tillwise.sources.sheets import load_sheets
from tillwise.sources.storage import materialise
from tillwise.sources.tables import SCHEMAS, read_table
from tillwise.streaming.customers import stored_summaries, summarise_customers
from tillwise.streaming.inactivity import alert_on_inactivity, stored_alerts
from tillwise.streaming.purchases import (
    clean_stream,
    summarise_transactions_by_month,
    stored_purchases,
    watch_deliveries,
)
from tillwise.streaming.quality import count_daily_quality, stored_daily_quality
from tillwise.streaming.running import read_parquet_stream

_log = logging.getLogger("tillwise")

# Limits only the terminal preview. Every command writes its full result to storage.
MAX_DISPLAY_ROWS = 100

# Streaming jobs over raw invoice lines, each paired with the reader for its output table.
_STREAMS = {
    "purchases": (clean_stream, stored_purchases),
    "quality": (count_daily_quality, stored_daily_quality),
    "customers": (summarise_customers, stored_summaries),
    "alerts": (alert_on_inactivity, stored_alerts),
}

Command = Callable[[SparkSession, argparse.Namespace, Settings], DataFrame]


def _load_sheets(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Load the yearly sheets into invoice_lines and write malformed lines to sheet_quarantine."""
    lines_df = load_sheets(
        spark, args.sheets, args.data, settings.sheets, use_cache=not args.reload
    )
    return lines_df.groupBy("sheet_source").count()


def _run(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run the full pipeline from raw invoice lines to decisions and reports, or resume an interrupted run."""
    return describe_stages(
        spark, args.out, run_valuation(spark, args.data, args.out, settings)
    )


def _validate(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run validation only, writing the cleaned table and its audit trail."""
    validate(read_table(spark, args.data, "invoice_lines"), args.out, settings.cleaning)
    return read_report(spark, args.out, AUDIT_TRAIL).selectExpr("inline(audit_steps)")


def _train(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Fit the models to the cleaned table and save them as a new version."""
    store = _store(spark, args)
    model_id = train(
        read_current_transactions(spark, args.out),
        store,
        settings.calendar.training_cutoff,
        settings.models,
    )
    return describe_version(store, model_id)


def _retrain(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Retrain and save a new model version only if a drift alert is raised."""
    result = retrain_on_alert(
        read_current_transactions(spark, args.out), _store(spark, args), settings
    )
    return local_table(spark, [result], "overall_status string, retrained boolean")


def _score(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Score customers as of the training cutoff with the current model and write the customer table."""
    version = get_current_version(_store(spark, args).versions())
    cutoff = settings.calendar.training_cutoff
    features_df = build_features(
        read_current_transactions(spark, args.out), cutoff, settings.reports.rfm_bands
    )
    customers_df = publish_scores(
        features_df,
        version,
        cutoff,
        _read_channel_prices(spark, args),
        args.out,
        settings,
    )
    return customers_df.groupBy("action_segment").count()


def _look_up(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Rescore the given customers from the saved table and write the results to look_up.csv."""
    ids_df = local_table(spark, zip(args.customer_ids), "customer_id string")
    rescored_df = rescore_requested_customers(
        ids_df,
        _store(spark, args).versions(),
        _read_channel_prices(spark, args),
        args.out,
        settings,
    )
    score_cols = (
        "p_alive",
        "exp_purchases_90d",
        "clv_expected_90d",
        "inactivity_prob_90d",
    )
    display_cols = (
        "customer_id",
        "found",
        *score_cols,
        "action_segment",
        "nba_recommended_action",
        "nba_channel",
    )
    return _export_csv(rescored_df, args.out, "look_up").select(*display_cols)


def _what_if(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Apply the score_requests table to a copy of the saved customer table."""
    model_id, _, settings = read_scoring_metadata(spark, args.out, settings)
    model = get_model(_store(spark, args).versions(), model_id)
    rescored_df = what_if(
        read_table(spark, args.data, "score_requests"), model, args.out, settings
    )
    return rescored_df.groupBy("row_status").count()


def _write_score_cards(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Write a score card for each row of score_requests, scoring each row independently."""
    requests_df = read_table(spark, args.data, "score_requests")
    versions = _store(spark, args).versions()
    cards_df = publish_cards(
        requests_df, versions, _read_channel_prices(spark, args), args.out, settings
    )
    return cards_df.groupBy("action_segment").count()


def _merge(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge new inbox files into the transaction table and refresh the feature store."""
    transaction_table = _merge_inbox(spark, args, settings)
    refresh_features(transaction_table, args.out)
    return summarise_transactions_by_month(transaction_table).orderBy("invoice_month")


def _refresh(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge new inbox files, score all customers as of the latest transaction, and count segment changes."""
    version = get_current_version(_store(spark, args).versions())
    customers_df = refresh_scores(
        _merge_inbox(spark, args, settings),
        version,
        _read_channel_prices(spark, args),
        args.out,
        settings,
    )
    changed_df = customers_df.filter("previous_segment is distinct from action_segment")
    return (
        changed_df.groupBy("previous_segment", "action_segment")
        .count()
        .orderBy("count", ascending=False)
    )


def _stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Update a streaming table from the Parquet files of raw invoice lines in an inbox."""
    job, read_output = _STREAMS[args.table]
    raw_df = read_parquet_stream(
        spark, args.inbox, SCHEMAS["invoice_lines"], args.files_per_batch
    )
    output_dir = f"{args.out}/streams/{args.table}"
    job(raw_df, output_dir, settings.cleaning).drain()
    return read_output(spark, output_dir)


def _show(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Show a dashboard view of a completed run and write it to views/VIEW.csv."""
    return _export_csv(
        getattr(Dashboard(spark, args.out, settings), args.view)(),
        f"{args.out}/views",
        args.view,
    )


def _query(spark: SparkSession, args: argparse.Namespace, _: Settings) -> DataFrame:
    """Run a predefined query and write the result as Parquet."""
    return write_parquet(
        discover_queries()[args.name](spark, args.data), args.out, args.name
    )


def _merge_inbox(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> TransactionTable:
    settings.cleaning.require_mergeable()
    transaction_table = open_transaction_table(spark, args.out)
    watch_deliveries(
        transaction_table,
        args.inbox,
        f"{args.out}/deliveries",
        args.files_per_batch,
        settings.cleaning,
    ).drain()
    return transaction_table


def _export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the full result as CSV, since the terminal shows only the first rows."""
    df = materialise(df)
    write_csv(df, folder, name)
    _log.info("all %d rows are in %s/%s.csv", df.count(), folder, name)
    return df


def _store(spark: SparkSession, args: argparse.Namespace) -> ModelStore:
    return ModelStore(spark, f"{args.out}/{MODELS_FOLDER}")


def _read_channel_prices(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, float]:
    return collect_channel_prices(read_table(spark, args.data, "channel_costs"))


_ARGUMENTS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {"required": True, "help": "folder of the outputs"},
    "--settings": {"help": "TOML file that overrides the default settings"},
    "--sheets": {"required": True, "help": "folder of the exported sheets"},
    "--reload": {
        "action": "store_true",
        "help": "read the sheets even if the table is already there",
    },
    "--inbox": {"required": True, "help": "folder in which files are delivered"},
    "--files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "most files to take at a time",
    },
    "customer_ids": {"nargs": "+", "metavar": "CUSTOMER_ID"},
    "table": {
        "choices": list(_STREAMS),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": VIEWS, "metavar": "VIEW", "help": "one of: %(choices)s"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "load-sheets": (_load_sheets, ["--sheets", "--data", "--reload", "--settings"]),
    "run": (_run, ["--data", "--out", "--settings"]),
    "validate": (_validate, ["--data", "--out", "--settings"]),
    "train": (_train, ["--out", "--settings"]),
    "retrain": (_retrain, ["--out", "--settings"]),
    "score": (_score, ["--data", "--out", "--settings"]),
    "look-up": (_look_up, ["--data", "--out", "--settings", "customer_ids"]),
    "what-if": (_what_if, ["--data", "--out", "--settings"]),
    "cards": (_write_score_cards, ["--data", "--out", "--settings"]),
    "refresh": (
        _refresh,
        ["--inbox", "--data", "--out", "--settings", "--files-per-batch"],
    ),
    "merge": (_merge, ["--inbox", "--out", "--settings", "--files-per-batch"]),
    "stream": (
        _stream,
        ["table", "--inbox", "--out", "--settings", "--files-per-batch"],
    ),
    "show": (_show, ["view", "--out", "--settings"]),
    "query": (_query, ["name", "--data", "--out"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show a summary of its result, and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer-value analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, settings=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings) if args.settings else Settings()
        args.command(build_session(args.master), args, settings).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    except (OSError, ValueError, FitError, NoModelError, PySparkException) as error:
        _log.error("failed: %s", error)
        return 1
    return 0
