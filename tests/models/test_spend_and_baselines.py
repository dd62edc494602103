import numpy as np
import pytest

from tests import textbook
from tests.support import collect_column, customers, frame
from tillwise.models.baselines import RfmBaseline, RunRateBaseline
from tillwise.models.newton import FitError
from tillwise.models.spend import SpendLikelihood, SpendModel, independence_check


def simulate_buyers(spark, parameters, n_customers):
    p, q, v = parameters
    rng = np.random.default_rng(2)
    x = 1 + rng.poisson(3, n_customers)
    mean_spend = rng.gamma(p * x, 1 / (x * rng.gamma(q, 1 / v, n_customers)))
    return customers(
        spark,
        *(
            {"frequency": n, "monetary_value": m}
            for n, m in zip(x.tolist(), mean_spend.tolist())
        ),
    )


def test_unpenalised_fit_recovers_known_parameters(spark):
    true_parameters = (6.0, 4.0, 15.0)
    fit = SpendLikelihood(simulate_buyers(spark, true_parameters, 30_000)).fit([0.0])
    assert fit.parameters == pytest.approx(true_parameters, rel=0.15)


@pytest.mark.parametrize("truth", [(0.7, 9.0, 90_000.0), (20.0, 0.8, 0.002)])
def test_fit_converges_regardless_of_monetary_scale(spark, truth):
    buyers_df = simulate_buyers(spark, truth, 300)
    expected = textbook.fit_spend_model(frame(buyers_df, "customer_id"))
    assert SpendLikelihood(buyers_df).fit([0.01]).parameters == pytest.approx(
        expected, rel=1e-3
    )


def test_fit_requires_repeat_buyers_with_positive_spend(spark):
    with pytest.raises(FitError, match="no customers"):
        SpendLikelihood(
            customers(spark, {"frequency": 0}, {"monetary_value": 0.0})
        ).fit([0.01])


def test_expected_basket_value_is_floored_at_one(spark):
    # The denominator is zero with two purchases (0.3 * 2 + 0.4 - 1) and negative with one.
    customers_df = customers(spark, *({"frequency": x} for x in (0, 1, 2, 3)))
    baskets_df = customers_df.withColumn(
        "basket", SpendModel(0.3, 0.4, 10.0, 100.0).expected_basket()
    )
    assert collect_column(baskets_df, "basket", "customer_id") == pytest.approx(
        [65.0, 1.0, 1.0, 160.0]
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 5.0), (2, 9.0)], (2, None, None, None, None, False, "CAUTION")),
        ([(1, 5.0), (1, 9.0), (1, 7.0)], (3, None, None, None, None, False, "CAUTION")),
        (
            [(1, 0.1), (2, 0.2), (3, 0.3), (7, 0.7)],
            (4, 1.0, 0.0, 1.0, 0.0, False, "CAUTION"),
        ),
        (
            [(1, 5.0), (2, 9.0), (3, 5.0), (0, 4.0)],
            (3, 0.0, 1.0, 0.0, 1.0, True, "PASS"),
        ),
    ],
)
def test_independence_check_in_degenerate_cases(spark, pairs, expected):
    buyers_df = customers(
        spark, *({"frequency": x, "monetary_value": m} for x, m in pairs)
    )
    expected_approx = [
        pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
        for value in expected
    ]
    assert list(independence_check(buyers_df).first()) == expected_approx


def test_fitted_baselines_score_unseen_customers(spark):
    training_rows = [
        {"rfm_segment": "A", "total_revenue": 365.0},
        {"rfm_segment": "B", "total_revenue": 115.0},
    ]
    training_df = customers(spark, *training_rows)
    scored_df = customers(
        spark, {"rfm_segment": "A"}, {"rfm_segment": "never seen"}
    ).withColumns(
        {
            "rfm": RfmBaseline.fit(training_df).forecast(),
            "run_rate": RunRateBaseline.fit(training_df).forecast(days=30),
        }
    )
    assert collect_column(scored_df, "rfm", "customer_id") == [90.0, 59.18]
    assert collect_column(scored_df, "run_rate", "customer_id") == [42.0, 42.0]
