"""Check that task memory, shuffle volume and output size grow no faster than the input lines."""

import gzip
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    md5,
    sequence,
    spark_partition_id,
)

from tests.support import (
    assert_same_rows,
    collect_column,
    purchases,
    make_raw_lines,
    recorded_plans,
)
from tillwise.operators import audit, cleaning, features, joins
from tillwise.plans.features import feature_store, refresh_feature_store
from tillwise.plans.validation import AUDIT_TRAIL, validate
from tillwise.settings import SheetSettings
from tillwise.sources import storage
from tillwise.sources.ledger import TransactionTable, arrival_order
from tillwise.sources.outputs import (
    read_csv,
    read_published,
    read_report,
    write_parquet,
)
from tillwise.sources.sheets import export_sheets, read_sheets
from tillwise.sources.tables import conform_to_schema, read_table

CUTOFFS = [datetime(2010, 1, 5, 12), *(datetime(2010, month, 1) for month in (2, 3, 4))]

# The first purchase day and the first order both span cutoffs, and February has no purchases.
CUTOFF_SPANNING_LINES = [
    {},
    {"invoice": "101", "invoicedate": datetime(2010, 1, 5, 15), "price": 0.15},
    {"invoice": "102", "invoicedate": datetime(2010, 1, 20), "stockcode": "JUG"},
    {"invoicedate": datetime(2010, 3, 2), "stockcode": "CUP", "price": 2.5},
    {"invoice": "103", "invoicedate": datetime(2010, 4, 1), "customer_id": "2"},
]


def make_duplicated_receipts(spark, num_invoices):
    """Build normalised invoices of four lines each, followed by a duplicate of every line."""
    lines = [
        {"invoice": str(i), "quantity": quantity}
        for i in range(num_invoices)
        for quantity in range(1, 5)
    ]
    return cleaning.normalise_lines(make_raw_lines(spark, *lines, *lines))


def session_with_broadcast_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_OPTION, threshold)
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_duplicates_are_rejected_without_extra_shuffle(spark):
    rejected_df = audit.get_rejected_lines(
        make_duplicated_receipts(session_with_broadcast_threshold(spark, 500), 25)
    )
    assert not re.search("Exchange hashpartitioning", get_executed_plan(rejected_df))
    assert collect_column(rejected_df, "line_id", "line_id") == list(range(101, 201))


def test_grouping_distributes_skewed_invoice_and_combines_duplicates_map_side(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    lines = [
        *({"quantity": quantity} for quantity in range(1, 201)),
        *[{}] * 100,
        *[{"invoice": "7"}] * 2,
    ]
    typed_df = cleaning.normalise_lines(make_raw_lines(spark, *lines))
    groups_df = cleaning.group_copies(typed_df, count("*").alias("copies"))
    assert (
        "partial_count"
        in get_executed_plan(groups_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert (
        max(
            collect_column(
                groups_df.groupBy(spark_partition_id()).count(), "count", "count"
            )
        )
        < 50
    )
    assert collect_column(groups_df, "copies", "copies") == [1] * 199 + [2, 101]
    assert collect_column(audit.get_rejected_lines(typed_df), "line_id", "line_id") == [
        *range(201, 301),
        302,
    ]


def test_duplicates_are_flagged_by_line_id_across_full_id_range(spark, either_join):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1]
    lines = (
        {"line_id": line_id, "stockcode": code}
        for line_id, code in zip(ids, "ABABCCDEE", strict=True)
    )
    flagged_df = cleaning.with_quality_flags(
        cleaning.normalise_lines(make_raw_lines(spark, *lines))
    )
    assert re.search(r"Join \[_block", get_executed_plan(flagged_df))
    assert collect_column(flagged_df.filter("is_duplicate"), "line_id", "line_id") == [
        -64,
        -1,
        63,
        2**63 - 1,
    ]


def assert_snapshots_replicate_only_aggregates(snapshots_df, clean_df):
    assert not re.search(
        "Aggregate|Join|Sort",
        get_executed_plan(snapshots_df).partition("Generate explode")[0],
    )
    expected = {
        cutoff: features.customer_features(clean_df, cutoff).select(
            snapshots_df.columns[1:]
        )
        for cutoff in CUTOFFS
    }
    assert_same_rows(
        snapshots_df.collect(),
        [(cutoff, *row) for cutoff, df in expected.items() for row in df.collect()],
    )


def test_feature_snapshots_replicate_only_aggregates_per_cutoff(spark):
    clean_df = purchases(spark, *CUTOFF_SPANNING_LINES)
    assert_snapshots_replicate_only_aggregates(
        features.build_feature_snapshots(clean_df, CUTOFFS), clean_df
    )


def test_behaviour_snapshots_replicate_only_aggregates_per_cutoff(spark):
    clean_df = purchases(spark, *CUTOFF_SPANNING_LINES)
    assert_snapshots_replicate_only_aggregates(
        features.build_behaviour_snapshots(clean_df, [CUTOFFS[2], *CUTOFFS]), clean_df
    )


def has_map_side_aggregate_or_sort(plan):
    return bool(
        re.search("Aggregate|Sort", plan.rpartition("Exchange hashpartitioning")[2])
    )


def test_cleaning_colocates_invoice_lines_without_map_side_sort(spark, many_partitions):
    clean_df = cleaning.clean_lines(make_duplicated_receipts(spark, 25))
    assert not has_map_side_aggregate_or_sort(get_executed_plan(clean_df))
    invoice_partitions = clean_df.selectExpr(
        "invoice_id", "spark_partition_id()"
    ).collect()
    assert (len(invoice_partitions), len(set(invoice_partitions))) == (100, 25)


def test_csv_export_is_compressed_and_complete(spark, tmp_path):
    clean_df = validate(make_raw_lines(spark, *CUTOFF_SPANNING_LINES), str(tmp_path))
    csv_dir = tmp_path / "clean_transactions.csv"
    assert {
        gzip.decompress(file.read_bytes())[:8] for file in csv_dir.glob("part-*")
    } == {b"line_id,"}
    assert_same_rows(
        conform_to_schema(
            read_csv(spark, str(csv_dir)), cleaning.CLEAN_SCHEMA, "copy"
        ).collect(),
        clean_df.collect(),
    )


def test_ledger_features_respect_arrival_order_without_sorting_lines(spark, tmp_path):
    ledger = TransactionTable(spark, str(tmp_path))
    ledger.start_with(purchases(spark, {"line_id": 9, "country": "Marrowin"}))
    ledger.insert_new(
        purchases(spark, {"quantity": 2}).selectExpr(
            "*", "1L as file_id", "line_id as line_no"
        )
    )
    features_df = features.customer_features(
        ledger.lines().withColumn("line_id", arrival_order())
    )
    branches = get_executed_plan(features_df).split("FileScan")[:-1]
    assert [re.findall("(Sort|Hash)Aggregate", branch)[-1] for branch in branches] == [
        "Hash",
        "Hash",
    ]
    assert features_df.select("country", "total_revenue").collect() == [
        ("Marrowin", 30.0)
    ]


def test_ledger_initial_load_does_not_shuffle(spark, tmp_path):
    clean_df = validate(make_raw_lines(spark, *CUTOFF_SPANNING_LINES), str(tmp_path))
    ledger = TransactionTable(spark, f"{tmp_path}/ledger")
    with recorded_plans([]) as plans:
        ledger.start_with(clean_df)
    assert ["Exchange" in plan for plan in plans] == [False]
    assert collect_column(ledger.lines(), "invoice_month", "line_no") == [
        "2010-01"
    ] * 3 + ["2010-03", "2010-04"]


def test_audit_has_no_map_side_aggregation(spark):
    steps_df = audit.audit_steps(
        audit.count_anomalies(make_duplicated_receipts(spark, 5))
    )
    assert not has_map_side_aggregate_or_sort(get_executed_plan(steps_df))
    assert collect_column(steps_df, "remaining_rows", "step_no") == [40] * 6 + [20]


def test_duplicate_check_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    typed_df = make_duplicated_receipts(spark, 25)
    assert audit.count_duplicates(typed_df).rdd.getNumPartitions() >= 20
    assert (
        dict(audit.validation_checks(audit.count_anomalies(typed_df)).collect())[
            "Exact duplicates"
        ]
        == 100
    )


def test_validation_has_no_map_side_sort(spark, tmp_path):
    with recorded_plans([]) as plans:
        assert validate(make_duplicated_receipts(spark, 5), str(tmp_path)).count() == 20
    assert [
        has_map_side_aggregate_or_sort(plan)
        for plan in plans
        if "CollectMetrics" in plan
    ] == [False]


def test_export_sheets_does_not_sort(spark, tmp_path):
    lines_df = make_raw_lines(spark, {}, {"sheet_source": "a/b"}, {})
    folder = f"{tmp_path}/sheets"
    export_sheets(lines_df, folder)
    # The sort added by a partitioned write only appears in the executed plan of the write.
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert_same_rows(
        spark.read.parquet(folder).select(lines_df.columns).collect(),
        lines_df.collect(),
    )


def test_cleaning_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    clean_df = cleaning.clean_lines(make_duplicated_receipts(spark, 25))
    assert clean_df.rdd.getNumPartitions() >= 20
    assert collect_column(clean_df, "line_id", "line_id") == list(range(1, 101))


def test_feature_store_initial_load_does_not_sort_ledger(spark, tmp_path):
    ledger = TransactionTable(spark, f"{tmp_path}/ledger")
    ledger.start_with(purchases(spark, *CUTOFF_SPANNING_LINES))
    with recorded_plans([]) as plans:
        features_df = refresh_feature_store(
            feature_store(spark, f"{tmp_path}/features"), ledger
        )
    branches = [branch for plan in plans for branch in plan.split("FileScan")[:-1]]
    assert {re.findall("(Sort|Hash)Aggregate", branch)[-1] for branch in branches} == {
        "Hash"
    }
    assert collect_column(features_df, "total_orders", "customer_id") == [3, 1]


def test_csv_sheets_are_staged_with_zstd_and_only_headers_are_sorted(spark, tmp_path):
    header = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    )
    (tmp_path / "sales.csv").write_text(header + "1,MUG,,1,2010-01-05,1,1,X\n" * 3)
    with recorded_plans([]) as plans:
        lines_df = read_sheets(
            spark, str(tmp_path), SheetSettings(names=("sales",))
        ).lines
    (header_check_plan,) = (plan for plan in plans if "partial_min_by" in plan)
    assert re.search(r"shift#\d+L\) = 1\)", header_check_plan.rpartition("Sort ")[2])
    assert {file.split(".")[-2] for file in lines_df.inputFiles()} == {"zstd"}
    assert collect_column(lines_df, "line_id", "line_id") == [1, 2, 3]


def test_large_batch_is_checked_for_duplicates_only_within_existing_invoices(
    spark, tmp_path
):
    session = session_with_broadcast_threshold(spark, 32)
    ledger = TransactionTable(session, str(tmp_path))
    ledger.start_with(purchases(session, {}, {"invoice": "99"}))
    batch_df = purchases(
        session, {}, {"quantity": 2}, {"invoice": "101"}, {"invoice": "102"}
    )
    with recorded_plans([]) as plans:
        ledger.insert_new(
            batch_df.selectExpr("*", "1L as file_id", "line_id as line_no")
        )
    assert re.search(r"BroadcastHashJoin \[xxhash64.*LeftAnti", plans[-1])
    assert collect_column(ledger.lines(after=0), "line_no", "line_no") == [2, 3, 4]


def test_quality_flag_source_columns_are_pruned_before_shuffle_join(spark):
    raw_df = make_raw_lines(
        session_with_broadcast_threshold(spark, 0),
        {},
        {},
        {"quantity": -1, "price": None},
    )
    flagged_df = cleaning.with_quality_flags(cleaning.normalise_lines(raw_df)).drop(
        *cleaning.LINE_COLUMNS
    )
    plan_parts = get_executed_plan(flagged_df).partition("SortMergeJoin")
    assert plan_parts[1] and not re.search(
        r"\b(quantity|unit_price|transaction_date|_bit)#", plan_parts[0]
    )
    assert collect_column(flagged_df, "is_duplicate", "line_id") == [False, True, False]
    assert collect_column(flagged_df, "is_return", "line_id") == [False, False, True]
    assert collect_column(flagged_df, "has_positive_price", "line_id") == [
        True,
        True,
        False,
    ]


@pytest.fixture
def large_dir(spark, tmp_path, monkeypatch):
    """Simulate a large table: lower the task size and write one line each for 2,000 customers in small row groups."""
    monkeypatch.setattr(storage, "BYTES_PER_TASK", 4096)
    numbered_df = make_raw_lines(spark, {}).withColumn(
        "line_id", explode(sequence(lit(1), lit(2000)))
    )
    lines_df = numbered_df.withColumn(
        "customer_id", concat(lit("c"), md5(col("line_id").cast("string")))
    )
    lines_df.coalesce(1).write.option("parquet.block.size", 1024).parquet(
        f"{tmp_path}/invoice_lines.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def one_task(spark):
    """Return a session that defaults to a single task per stage."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


def assert_no_partition_skew(df, total_rows):
    partition_sizes = df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == total_rows
    assert max(partition_sizes) <= total_rows / 4


def test_large_table_snapshots_are_aggregated_in_parallel(one_task, large_dir):
    original_conf = one_task.conf.getAll
    clean_df = cleaning.clean_lines(
        cleaning.normalise_lines(read_table(one_task, large_dir, "invoice_lines"))
    )
    assert_no_partition_skew(
        features.build_behaviour_snapshots(clean_df, CUTOFFS), 2000 * len(CUTOFFS)
    )
    assert one_task.conf.getAll == original_conf


def test_large_table_read_preserves_user_partition_config(one_task, large_dir):
    user_conf = {
        "spark.sql.shuffle.partitions": "900",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    for option in user_conf.items():
        one_task.conf.set(*option)
    table_session = read_table(one_task, large_dir, "invoice_lines").sparkSession
    assert {option: table_session.conf.get(option) for option in user_conf} == user_conf


def test_large_table_is_validated_in_small_input_splits(one_task, large_dir):
    typed_df = cleaning.normalise_lines(
        read_table(one_task, large_dir, "invoice_lines")
    )
    assert_no_partition_skew(typed_df, 2000)
    assert dict(
        audit.validation_checks(audit.count_anomalies(typed_df)).collect()
    ) == dict.fromkeys(audit.CHECKS, 0)


def test_validation_shuffles_only_key_columns_of_rejected_lines(
    spark, tmp_path, monkeypatch
):
    shuffle_inputs = []
    original_group_copies = cleaning.group_copies

    def spy_group_copies(lines, *aggregates, **kwargs):
        shuffle_inputs.append(lines)
        return original_group_copies(lines, *aggregates, **kwargs)

    monkeypatch.setattr(cleaning, "group_copies", spy_group_copies)
    guest_line = {"customer_id": None, "description": "JUG"}
    clean_df = validate(
        make_raw_lines(spark, guest_line, guest_line, {"description": "MUG"}),
        str(tmp_path),
    )
    assert [
        collect_column(df, "description", "customer_id") for df in shuffle_inputs
    ] == [[None, None, "MUG"]]
    assert clean_df.select("line_id", "description").collect() == [(3, "MUG")]
    checks = dict(
        read_report(spark, str(tmp_path), AUDIT_TRAIL).first().validation_checks
    )
    assert (checks["Missing customer IDs"], checks["Exact duplicates"]) == (2, 1)


def clean_in_single_task(session, folder):
    return cleaning.clean_lines(
        cleaning.normalise_lines(
            session.read.parquet(f"{folder}/invoice_lines.parquet")
        )
    )


def test_large_published_table_is_aggregated_by_customer_in_parallel(
    one_task, large_dir
):
    written_df = write_parquet(
        clean_in_single_task(one_task, large_dir), large_dir, "clean"
    )
    for clean_df in (
        written_df,
        read_published(one_task, large_dir, "clean", cleaning.CLEAN_SCHEMA),
    ):
        assert_no_partition_skew(
            features.compute_customer_behaviour(clean_df, CUTOFFS[-1]), 2000
        )


def test_large_ledger_features_are_computed_in_parallel(one_task, large_dir):
    ledger = TransactionTable(one_task, f"{large_dir}/ledger")
    ledger.start_with(clean_in_single_task(one_task, large_dir))
    features_df = refresh_feature_store(
        feature_store(one_task, f"{large_dir}/features"), ledger
    )
    assert len(features_df.inputFiles()) >= 4
    assert features_df.groupBy("row_status", "total_orders").count().collect() == [
        ("insert", 1, 2000)
    ]


def test_feature_upsert_above_broadcast_threshold_does_not_shuffle_ledger(
    spark, tmp_path
):
    session = session_with_broadcast_threshold(spark, 0)
    ledger = TransactionTable(session, f"{tmp_path}/ledger")
    store = feature_store(session, f"{tmp_path}/features")
    ledger.start_with(
        purchases(session, *({"customer_id": str(i)} for i in range(100, 200)))
    )
    refresh_feature_store(store, ledger)
    batch_df = purchases(
        session, *({"customer_id": str(i), "invoice": "7"} for i in range(180, 210))
    )
    ledger.insert_new(batch_df.selectExpr("*", "1L as file_id", "line_id as line_no"))
    with recorded_plans([]) as plans:
        features_df = refresh_feature_store(store, ledger)
    assert not any("_salt" in plan for plan in plans)
    assert (
        collect_column(features_df, "row_status", "customer_id")
        == ["none"] * 80 + ["update"] * 20 + ["insert"] * 10
    )
    assert (
        collect_column(features_df, "total_orders", "customer_id")
        == [1] * 80 + [2] * 20 + [1] * 10
    )
