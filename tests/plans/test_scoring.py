from collections import Counter

import pytest

from tests.support import (
    MODEL,
    assert_same_rows,
    customers,
    get_file_mtimes,
    read_csv_file,
    read_json_file,
)
from tillwise.operators.views import QueueConfig
from tillwise.plans.scoring import (
    CUSTOMER_TABLE,
    export_queues,
    rescore_requested_customers,
    what_if,
)
from tillwise.sources.outputs import MissingTableError, read_csv, write_parquet
from tillwise.sources.tables import read_table


@pytest.fixture
def scored(spark, finished_run):
    return spark.read.parquet(f"{finished_run}/{CUSTOMER_TABLE}.parquet")


def test_scoring_report_counts_customers_per_segment_and_action(finished_run, scored):
    report = read_json_file(finished_run / "scoring_report.json")
    for section, column in (
        ("segments", "action_segment"),
        ("actions", "nba_recommended_action"),
    ):
        reported_counts = {
            record[column]: record["customers"] for record in report[section]
        }
        assert reported_counts == Counter(row[column] for row in scored.collect())


def test_rescore_raises_when_customer_table_is_missing(spark, small_dir, tmp_path):
    with pytest.raises(MissingTableError, match=CUSTOMER_TABLE):
        rescore_requested_customers(
            customers(spark, {}),
            read_table(spark, small_dir, "stored_models"),
            {},
            str(tmp_path),
        )


def test_what_if_is_idempotent_and_does_not_modify_customer_table(
    spark, small_dir, scored, tmp_path
):
    write_parquet(scored, str(tmp_path), CUSTOMER_TABLE)
    mtimes_before = get_file_mtimes(tmp_path)
    requests_df = read_table(spark, small_dir, "score_requests")
    first_run_rows, second_run_rows = (
        what_if(requests_df, MODEL, str(tmp_path)).collect() for _ in range(2)
    )
    assert_same_rows(second_run_rows, first_run_rows)
    assert get_file_mtimes(tmp_path / f"{CUSTOMER_TABLE}.parquet") == mtimes_before
    exported_ids = {
        row.customer_id
        for row in read_csv(spark, f"{tmp_path}/what_if_rescored.csv").collect()
    }
    assert exported_ids and exported_ids == {
        row.customer_id for row in first_run_rows if row.row_status != "none"
    }


def test_queue_is_exported_in_order_with_offer_and_reason(scored, tmp_path):
    queue_rows = (
        export_queues(scored, {"short": QueueConfig(12)}, str(tmp_path))
        .orderBy("queue_position")
        .collect()
    )
    exported_rows = read_csv_file(tmp_path / "queue_short.csv")
    assert len(exported_rows) == 12
    assert [row["customer_id"] for row in exported_rows] == [
        row.customer_id for row in queue_rows
    ]
    assert all(row["nba_offer"] and row["nba_reason"] for row in exported_rows)
