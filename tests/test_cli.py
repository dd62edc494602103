"""End-to-end CLI tests that run the commands in the order an operator would."""

import shutil

import pytest

from tillwise.cli import main
from tillwise.plans.dashboard import Dashboard
from tillwise.sources.outputs import read_csv
from tillwise.sources.sheets import export_sheets
from tillwise.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_end_to_end_workflow(spark, small, run, tmp_path):
    data = tmp_path / "data"
    out = tmp_path / "out"
    inbox = tmp_path / "inbox"
    export_sheets(
        read_table(spark, small.data_dir, "invoice_lines"), f"{tmp_path}/sheets"
    )
    assert "Year 2010-2011" in run(
        "load-sheets", "--sheets", tmp_path / "sheets", "--data", data
    )
    assert "deduplicate_records" in run("validate", "--data", data, "--out", out)
    assert "weibull_rho" in run("train", "--out", out)
    assert "Dormant" in run("score", "--data", small.data_dir, "--out", out)
    assert str(len(small.rows("clean_transactions"))) in run(
        "show", "overview", "--out", out
    )

    known_id = small.rows("customer_features")[0][0]
    lookup_output = run(
        "look-up", "--data", small.data_dir, "--out", out, known_id, "nobody"
    ).replace(" ", "")
    assert f"|{known_id}|true|" in lookup_output and "|nobody|false|" in lookup_output
    assert "update" in run("what-if", "--data", small.data_dir, "--out", out)
    assert "Dormant" in run("cards", "--data", small.data_dir, "--out", out)
    assert "true" in run("retrain", "--out", out)

    saved_segments = dict(
        spark.read.parquet(f"{out}/customer_scores.parquet")
        .select("customer_id", "action_segment")
        .collect()
    )
    run("look-up", "--data", small.data_dir, "--out", out, *saved_segments)
    assert (
        dict(
            read_csv(spark, f"{out}/look_up.csv")
            .select("customer_id", "action_segment")
            .collect()
        )
        == saved_segments
    )
    dashboard = Dashboard(spark, str(out))
    customer_by_segment = {
        segment: customer_id for customer_id, segment in saved_segments.items()
    }
    assert all(
        dashboard.rescore(customer_id).first().action_segment == segment
        for segment, customer_id in customer_by_segment.items()
    )

    inbox.mkdir()
    header = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    )
    (inbox / "1.csv").write_text(f"{header}\n7,MUG,,2,2010-12-01,1,newcomer,X\n")
    run("merge", "--inbox", inbox, "--out", out)
    assert (
        spark.read.parquet(f"{out}/feature_store")
        .filter("customer_id = 'newcomer'")
        .count()
        == 1
    )
    run("score", "--data", small.data_dir, "--out", out)
    assert (
        Dashboard(spark, str(out)).customer("newcomer").first().action_segment
        == "New Customer"
    )
    assert str(len(small.rows("clean_transactions")) + 1) in run(
        "show", "overview", "--out", out
    )

    (inbox / "2.csv").write_text(f"{header}\n8,MUG,,2,2011-12-01,1,latecomer,X\n")
    assert "NULL" in run(
        "refresh", "--inbox", inbox, "--data", small.data_dir, "--out", out
    )
    refreshed_customers = sorted(Dashboard(spark, str(out)).customers.collect())
    assert "latecomer" in {row.customer_id for row in refreshed_customers}
    assert "NULL" not in run(
        "refresh", "--inbox", inbox, "--data", small.data_dir, "--out", out
    )
    assert sorted(Dashboard(spark, str(out)).customers.collect()) == refreshed_customers


def test_stream_ingests_new_files(small_dir, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{small_dir}/invoice_lines.parquet", tmp_path / "inbox" / "1.parquet"
    )
    assert "outlier_rows" in run(
        "stream", "quality", "--inbox", tmp_path / "inbox", "--out", tmp_path
    )


def test_query_output_is_named_after_query(spark, small_dir, run, tmp_path):
    run("query", "validation_checks", "--data", small_dir, "--out", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/validation_checks.parquet").count() == 8


def test_failure_is_logged_and_sets_exit_status(spark, tmp_path, caplog):
    assert main(["run", "--data", str(tmp_path), "--out", str(tmp_path)]) == 1
    assert "channel_costs" in caplog.text
