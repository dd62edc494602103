import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import collect_column, make_raw_lines, read_json_file
from tillwise.plans.validation import get_or_build_clean_table, validate
from tillwise.settings import CleaningRules
from tillwise.sources.outputs import read_csv


def test_rerun_overwrites_clean_table_csv_export_and_audit_trail(spark, tmp_path):
    validate(make_raw_lines(spark, {}, {"quantity": 2}), str(tmp_path))
    raw_df = make_raw_lines(spark, {"customer_id": "TR-5"}, {"quantity": 0})
    clean_df = validate(
        raw_df, str(tmp_path), CleaningRules(pseudonymise_customers=True)
    )
    for stored_df in (clean_df, read_csv(spark, f"{tmp_path}/clean_transactions.csv")):
        assert collect_column(stored_df, "customer_id", "line_id") == ["CUST_000001"]
    audit_trail = read_json_file(tmp_path / "audit_trail.json")
    assert json.loads(audit_trail["run"][0]["settings"])["pseudonymise_customers"]
    assert [step["remaining_rows"] for step in audit_trail["audit_steps"]] == [
        2,
        2,
        1,
        1,
        1,
        1,
        1,
    ]
    assert audit_trail["audit_metrics"][0]["retention_rate_pct"] == 50


def test_clean_table_is_reused_only_if_complete_and_rules_match(spark, tmp_path):
    raw_df = make_raw_lines(spark, {}, {"quantity": 9})
    output_dir = str(tmp_path)

    def run_cleaning(rules):
        clean_df, reused = get_or_build_clean_table(
            spark, lambda: raw_df, output_dir, rules
        )
        return clean_df.count(), reused

    strict_rules = CleaningRules(min_quantity=5)
    assert [
        run_cleaning(CleaningRules()),
        run_cleaning(strict_rules),
        run_cleaning(strict_rules),
    ] == [(2, False), (1, False), (1, True)]
    with pytest.raises(PySparkException):
        validate(
            raw_df.withColumn("quantity", raise_error("unreadable").cast("bigint")),
            output_dir,
        )
    assert run_cleaning(strict_rules) == (1, False)
