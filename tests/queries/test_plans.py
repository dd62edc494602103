"""Test query plan properties that only matter at scale and cannot be detected from query results."""

import re

import pytest

from tests.support import recorded_plans
from tillwise.operators.extracts import parse_extracts
from tillwise.operators.features import customer_features
from tillwise.operators.views import get_recent_lines
from tillwise.queries import cleaning, cohorts, inputs, scoring
from tillwise.sources.tables import read_table

# The JVM does not JIT-compile methods with more bytecode than this, which makes a scan several times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_shuffle_keys(plan):
    return re.findall(r"Arguments: hashpartitioning\((.*)", plan)


def test_behaviour_features_prune_columns_and_push_down_cutoff_filter(
    spark, small_dir, plan_of
):
    plan = plan_of(inputs.build_behaviour_features(spark, small_dir))
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("description|country|line_id", schema)
    assert "LessThanOrEqual(invoicedate,2010-12-09T00:00)" in plan
    assert not re.search("Sort|Window", plan)


def test_scoring_adds_no_shuffle_and_at_most_one_python_eval(spark, small_dir, plan_of):
    plan = plan_of(scoring.discounted_clv(spark, small_dir))
    assert len(find_shuffle_keys(plan)) == len(
        find_shuffle_keys(plan_of(inputs.build_behaviour_features(spark, small_dir)))
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "Python" not in plan_of(scoring.alive_probability(spark, small_dir))


def test_features_scan_once_when_product_columns_are_not_selected(
    spark, small_dir, plan_of
):
    assert (
        plan_of(inputs.features(spark, small_dir).select("country", "frequency")).count(
            "ReadSchema"
        )
        == 1
    )


def test_retention_matrix_skips_deduplication_shuffle(spark, small_dir, plan_of):
    assert not any(
        "stock_code" in keys
        for keys in find_shuffle_keys(
            plan_of(cohorts.retention_matrix(spark, small_dir))
        )
    )


def test_duplicate_flags_use_no_window_or_shuffled_hash_join(
    spark, small_dir, plan_of, either_join
):
    plan = plan_of(cleaning.annotated_lines(spark, small_dir))
    assert not re.search("Window|ShuffledHashJoin", plan)
    assert all("_salt" in keys for keys in find_shuffle_keys(plan))


def test_validation_shuffles_raw_lines_once(spark, small_dir):
    with recorded_plans([]) as plans:
        cleaning.clean_transactions(spark, small_dir)
    assert (
        sum(
            plan.count("Exchange hashpartitioning")
            for plan in plans
            if "invoice_lines" in plan
        )
        == 1
    )


def test_feature_aggregation_does_not_sort_lines(spark, small_dir, capsys):
    customer_features(
        inputs.load_training_lines(spark, small_dir), inputs.CUTOFF
    ).explain()
    branches = capsys.readouterr().out.split("FileScan")[:-1]
    assert [
        re.findall(r"(Sort|Hash)Aggregate", branch)[-2:] for branch in branches
    ] == [["Hash", "Hash"]] * 2


def test_recent_lines_apply_partial_window_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        get_recent_lines(
            inputs.clean(spark, small_dir),
            inputs.build_behaviour_features(spark, small_dir),
        )
    )
    assert "row_number(), 30, Partial" in plan


def test_type_casting_codegen_stays_within_jit_limit(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    inputs.clean(session, small_dir).explain("codegen")
    parse_extracts(read_table(session, small_dir, "extract_lines")).typed.explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
