import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import textbook
from tests.support import customers, frame
from tillwise.models.newton import FitError
from tillwise.models.purchase import PurchaseLikelihood, PurchaseModel
from tillwise.models.training import fit_purchase_by_country

HISTORY_COLUMNS = ("frequency", "recency_days", "customer_tenure_days")
HISTORIES = [
    (0, 0.0, 1.0),
    (0, 0.0, 700.0),
    (1, 0.01, 1.0),
    (3, 40.0, 300.0),
    (360, 372.0, 373.0),
    (500, 1.0, 1.0),
    (500, 10.0, 5e3),
]


def simulate_histories(parameters, n_customers, seed=0):
    """Yield customer purchase histories sampled from the BG/NBD model."""
    r, alpha, a, b = parameters
    rng = np.random.default_rng(seed)
    rates = rng.gamma(r, 1 / alpha, n_customers)
    dropout_probs = rng.beta(a, b, n_customers)
    for rate, dropout_prob, tenure in zip(
        rates, dropout_probs, rng.uniform(30, 700, n_customers)
    ):
        purchase_times = np.sort(rng.uniform(0, tenure, rng.poisson(rate * tenure)))[
            : rng.geometric(max(dropout_prob, 1e-9))
        ]
        yield dict(
            zip(
                HISTORY_COLUMNS,
                (
                    len(purchase_times),
                    float(purchase_times.max(initial=0)),
                    float(tenure),
                ),
            )
        )


@pytest.mark.parametrize(
    "parameters",
    [
        pytest.param((0.48, 36.2, 0.45, 3.1), id="a below 1"),
        pytest.param((0.35, 2.0, 2.4, 14.0), id="a above 1"),
        pytest.param((1.0, 20.0, 1.0, 2.0), id="a is 1"),
        pytest.param((1.9, 140.0, 0.08, 0.7), id="a + b below 1"),
        pytest.param((0.05, 9.0, 0.25, 0.75), id="a + b is 1"),
        pytest.param((15.0, 1.0, 0.1, 0.2), id="r far above a + b"),
        pytest.param((0.3, 1.0, 30.0, 0.2), id="a far above b"),
        pytest.param((0.3, 5.0, 3.0, 1_000.0), id="b far above a"),
        pytest.param((60.0, 900.0, 40.0, 3.0), id="large parameters"),
    ],
)
def test_forecasts_match_hypergeometric_formula(spark, parameters):
    model = PurchaseModel(*parameters)
    forecasts = {f"in_{days}": model.expected_purchases(days) for days in (30, 365)}
    customers_df = customers(
        spark, *(dict(zip(HISTORY_COLUMNS, history)) for history in HISTORIES)
    )
    scored_pdf = frame(
        customers_df.withColumns({**forecasts, "alive": model.alive_probability()}),
        "customer_id",
    )
    assert scored_pdf.alive.tolist() == pytest.approx(
        [textbook.alive_probability(parameters, *h) for h in HISTORIES]
    )
    for days in (30, 365):
        expected = [
            textbook.expected_purchases(parameters, *history, days)
            for history in HISTORIES
        ]
        assert scored_pdf[f"in_{days}"].tolist() == pytest.approx(
            expected, rel=1e-9, abs=1e-12
        )


def test_unpenalised_fit_recovers_known_parameters(spark):
    true_parameters = (0.8, 25.0, 0.9, 3.0)
    fit = PurchaseLikelihood(
        customers(spark, *simulate_histories(true_parameters, 20_000))
    ).estimate([0.0])
    log_errors = np.log(np.divide(fit.parameters, true_parameters))
    assert np.abs(log_errors).max() < 0.12
    assert (np.abs(log_errors) < 4 * np.sqrt(np.diag(fit.log_covariance))).all()


@pytest.mark.parametrize(
    "truth", [(0.2, 3.0, 5.0, 2.0), (8.0, 2_000.0, 0.6, 1.0), (3.0, 10.0, 0.3, 30.0)]
)
def test_fit_converges_from_distant_initial_guess(spark, truth):
    customers_df = customers(spark, *simulate_histories(truth, 400))
    fit = PurchaseLikelihood(customers_df.repartition(5)).fit([0.05])
    customers_pdf = frame(customers_df, "customer_id")
    assert fit.parameters == pytest.approx(
        textbook.fit_purchase_model(customers_pdf), rel=1e-3
    )
    assert fit.objective == pytest.approx(
        textbook.purchase_objective(customers_pdf, 0.05)(fit.parameters), abs=1e-10
    )


def test_fit_does_not_converge_without_repeat_purchases(spark):
    with pytest.raises(FitError, match="does not converge"):
        PurchaseLikelihood(customers(spark, {}, {}, frequency=0, recency_days=0.0)).fit(
            [0.05, 0.5]
        )


def test_fit_falls_back_to_next_penalizer_on_failure(spark):
    # With customers this homogeneous, the unpenalised estimates of r and alpha diverge to infinity.
    homogeneous_df = customers(
        spark, *[{"recency_days": 20.0}, {"recency_days": 118.0, "frequency": 12}] * 5
    )
    assert PurchaseLikelihood(homogeneous_df).fit([0.0, 0.1]).penalizer == 0.1


def test_countries_are_fitted_independently(spark):
    histories_by_country = {
        "Big": list(simulate_histories((0.6, 20.0, 0.7, 2.0), 600)),
        "": list(simulate_histories((2.0, 300.0, 1.5, 1.0), 150, seed=1)),
        "big": [{}] * 29,
        "Nobody leaves": [{"recency_days": 120.0}] * 40,
    }
    customers_df = customers(
        spark,
        *(
            row | {"country": country}
            for country, rows in histories_by_country.items()
            for row in rows
        ),
    )
    fits_pdf = frame(fit_purchase_by_country(customers_df), "country")
    assert fits_pdf.customers.to_dict() == {
        country: len(rows) for country, rows in histories_by_country.items()
    }
    assert fits_pdf.loc[["big", "Nobody leaves"], "purchase_r":].isna().all(axis=None)
    for country in ("Big", ""):
        expected = textbook.fit_purchase_model(
            frame(customers_df.filter(col("country") == country), "customer_id")
        )
        assert fits_pdf.loc[
            country, "purchase_r":"purchase_b"
        ].tolist() == pytest.approx(expected, rel=1e-3)
