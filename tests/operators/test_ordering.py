import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tests.support import frame, table
from tillwise.operators.ordering import (
    compute_average_ranks,
    sort_into_slices,
    top_n_per_group,
    with_rank,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def records():
    """Return records skewed towards one group and one value, so that both span several partitions."""
    rng = random.Random(3)
    return [
        {
            "id": n,
            "group": rng.choice("aaaaaaaabc"),
            "value": rng.choice([0.0, 0.0, rng.randrange(50) / 4]),
        }
        for n in range(3_000)
    ]


def test_ranks_restart_in_each_group(spark, records):
    ranked_pdf = frame(
        with_rank(table(spark, records), "rank", [desc("value"), "id"], ["group"]), "id"
    )
    expected_ranks = (
        pd.DataFrame(records)
        .groupby("group")
        .value.rank(method="first", ascending=False)
    )
    assert ranked_pdf["rank"].tolist() == expected_ranks.tolist()


def test_running_totals_accumulate_across_partitions(spark, records):
    sorted_df = sort_into_slices(table(spark, records), ["id"])
    totals_pdf = frame(with_running_totals(sorted_df, {"total": col("value")}), "id")
    assert totals_pdf.total.tolist() == pd.DataFrame(records).value.cumsum().tolist()


def test_skewed_group_is_spread_across_partitions(spark, records):
    partition_sizes_df = (
        sort_into_slices(table(spark, records), ["group", "value", "id"])
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < len(records) / 4


def test_tied_values_get_average_rank(spark, records):
    ranks_pdf = frame(
        compute_average_ranks(table(spark, records), "id", ["value"]), "id"
    )
    assert ranks_pdf.value.tolist() == pd.DataFrame(records).value.rank().tolist()


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_n_per_group_with_small_and_large_n(spark, records, count):
    top_n_pdf = frame(
        top_n_per_group(
            table(spark, records), "place", ["value", "id"], ["group"], count
        ),
        "id",
    )
    expected_ranks = pd.DataFrame(records).groupby("group").value.rank(method="first")
    assert (
        top_n_pdf.place.to_dict() == expected_ranks[expected_ranks <= count].to_dict()
    )
