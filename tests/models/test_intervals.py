import numpy as np
import pytest

from tests.support import customers, frame
from tillwise.models.intervals import estimate_basket_shape, with_intervals
from tillwise.settings import ModelSettings

PURCHASES = [0.0, 0.105, 0.106, 0.3, 1.0, 2.302, 2.303, 2.5, 8.0, 75.0, 300.0, 4_000.0]

BASKETS = {
    0.5: [1.0] * 23 + [90_000.0],
    4.0: [500.0] * 24,
    9.0: [400.0, 800.0] * 12,
    20.0: [1_000.0, 1_001.0] * 12,
}


def make_scored_customers(spark, basket_values):
    rows = (
        {
            "exp_purchases_90d": n_purchases,
            "exp_avg_monetary": spend,
            "clv_expected_90d": n_purchases * spend,
        }
        for n_purchases, spend in zip(PURCHASES * 2, basket_values)
    )
    return customers(spark, *rows)


@pytest.mark.parametrize(
    ("shape", "level"), [(0.5, 80), (4.0, 80), (9.0, 95), (20.0, 80)]
)
def test_bounds_match_monte_carlo_quantiles(spark, shape, level):
    settings = ModelSettings(interval_level=level / 100)
    intervals_pdf = frame(
        with_intervals(make_scored_customers(spark, BASKETS[shape]), settings),
        "customer_id",
    )
    assert set(intervals_pdf.gamma_shape) == {shape}
    rng = np.random.default_rng(6)
    for _, row in intervals_pdf.iterrows():
        basket_values = rng.gamma(
            shape, min(row.exp_avg_monetary, 20_000) / shape, 400_000
        )
        clv_samples = (
            rng.poisson(min(row.exp_purchases_90d, 300), 400_000)
            * basket_values
            * 1.01**-1.5
        )
        for side, quantile in (
            ("lower", 0.5 - level / 200),
            ("upper", 0.5 + level / 200),
        ):
            min_expected, max_expected = np.quantile(
                clv_samples, [quantile - 0.003, quantile + 0.003]
            )
            assert (
                min_expected - 0.005
                <= row[f"clv_{side}_{level}pct"]
                <= max_expected + 0.005
            )


def test_small_sample_falls_back_to_default_shape(spark):
    assert estimate_basket_shape(make_scored_customers(spark, BASKETS[9.0][:20])) == 4.0


def test_results_are_independent_of_partitioning(spark):
    customers_df = make_scored_customers(spark, [37.13 * n + 1 for n in range(24)])
    multi_partition_df = with_intervals(customers_df.repartition(7))
    single_partition_df = with_intervals(customers_df.coalesce(1))
    assert sorted(multi_partition_df.collect()) == sorted(single_partition_df.collect())
