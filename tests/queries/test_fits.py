"""Test the model-fitting queries against derivative-free optimisation of the published likelihoods."""

from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import textbook
from tests.support import CUTOFF, frame
from tillwise.functions.special import correlation_p_value
from tillwise.models.inactivity import build_survival_targets
from tillwise.operators.features import compute_customer_behaviour
from tillwise.queries import campaigns, evaluation, fitting, inputs


@pytest.fixture(scope="module", params=["small", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def features(tables):
    return tables.frame("customer_features", "customer_id")


def fit_reference_parameters(customers, targets):
    mean_spend = customers.query(
        "frequency > 0 and monetary_value > 0"
    ).monetary_value.mean()
    spend_parameters = (*textbook.fit_spend_model(customers), mean_spend)
    return (
        *textbook.fit_purchase_model(customers),
        *spend_parameters,
        *textbook.best_weibull(targets),
    )


def lines_between(tables, start, end):
    lines = tables.frame("clean_transactions")
    return lines[lines.transaction_date.between(start, end, inclusive="right")]


def test_purchase_model_fit(spark, tables, features):
    *parameters, penalizer, count, loss = fitting.purchase_model_fit(
        spark, tables.data_dir
    ).first()
    objective = textbook.purchase_objective(features, 0.05)
    expected = textbook.fit_purchase_model(features)
    assert (penalizer, count) == (0.05, len(features))
    assert parameters == pytest.approx(expected, rel=1e-3)
    assert [objective(parameters), objective(expected)] == pytest.approx(
        [loss, loss], abs=1e-8
    )


def test_spend_model_fit(spark, tables, features):
    *parameters, penalizer, count, mean_spend, loss = fitting.spend_model_fit(
        spark, tables.data_dir
    ).first()
    spend = features.query("frequency > 0 and monetary_value > 0").monetary_value
    objective = textbook.spend_objective(features, 0.01)
    expected = textbook.fit_spend_model(features)
    assert (penalizer, count, mean_spend) == pytest.approx(
        (0.01, len(spend), spend.mean()), rel=1e-12
    )
    assert parameters == pytest.approx(expected, rel=1e-3)
    assert [objective(parameters), objective(expected)] == pytest.approx(
        [loss, loss], abs=1e-8
    )


def test_weibull_fit(spark, tables):
    targets = tables.frame("survival_target")
    mle = textbook.best_weibull(targets)
    expected = (
        *mle,
        textbook.weibull_log_likelihood(targets, *mle),
        len(targets),
        targets.event_observed.sum(),
    )
    assert tuple(fitting.weibull_fit(spark, tables.data_dir).first()) == pytest.approx(
        expected, rel=1e-5
    )


def test_spend_independence_check(spark, tables, features):
    pairs = features.query("frequency > 0 and monetary_value > 0")[
        ["frequency", "monetary_value"]
    ]
    pearson = pairs.corr().iloc[0, 1]
    spearman = pairs.rank().corr().iloc[0, 1]
    result = fitting.spend_independence_check(spark, tables.data_dir).first()
    expected_stats = [
        stat
        for r in (pearson, spearman)
        for stat in (round(r, 4), correlation_p_value(r, len(pairs)))
    ]
    assert result[:5] == pytest.approx((len(pairs), *expected_stats), rel=1e-9)
    assert result[5:] == ((True, "PASS") if abs(pearson) < 0.2 else (False, "CAUTION"))


def test_train_models(spark, tables, features):
    (version,) = fitting.train_models(spark, tables.data_dir).collect()
    assert version[:2] == (
        tables.frame("stored_models").model_id.max() + 1,
        len(features),
    )
    assert version[2:] == pytest.approx(
        fit_reference_parameters(features, tables.frame("survival_target")), rel=1e-3
    )


def test_drift_triggered_retrain(spark, tables):
    (version,) = fitting.drift_triggered_retrain(spark, tables.data_dir).collect()
    monitoring_date = inputs.CALENDAR.monitoring_date
    targets = frame(
        build_survival_targets(inputs.clean(spark, tables.data_dir), monitoring_date),
        "customer_id",
    )
    assert tables.frame("monitoring_report").overall_status.item() == "ALERT"
    assert version[:3] == (
        tables.frame("stored_models").model_id.max() + 1,
        "ALERT",
        True,
    )
    assert version[3:] == pytest.approx(
        fit_reference_parameters(tables.frame("monitored_customers"), targets), rel=1e-3
    )


def test_purchase_model_by_country(spark, medium):
    fits = frame(fitting.purchase_model_by_country(spark, medium.data_dir), "country")
    customers_by_country = medium.frame("customer_features").groupby("country")
    assert fits.customers.to_dict() == customers_by_country.size().to_dict()
    assert fits.objective.notna().tolist() == (fits.repeat_customers >= 30).tolist()
    for country, fit in fits.dropna().iterrows():
        expected = textbook.fit_purchase_model(customers_by_country.get_group(country))
        assert fit["purchase_r":"purchase_b"].tolist() == pytest.approx(
            expected, rel=1e-3
        )


def test_penalty_validation(spark, tables, features):
    trials = frame(evaluation.penalty_validation(spark, tables.data_dir), "trial_no")
    holdout = lines_between(tables, CUTOFF, datetime(2011, 6, 30))
    actual = (
        holdout.transaction_date.dt.date.groupby(holdout.customer_id)
        .nunique()
        .reindex(features.index, fill_value=0)
    )
    assert trials.penalizer.to_dict() == {1: 0.01, 2: 0.05, 3: 0.1, 4: 0.2, 5: 0.5}
    assert trials.index[trials.is_best].tolist() == [trials.mae.idxmin()]
    for trial in trials.itertuples():
        forecast = textbook.purchase_forecasts(
            textbook.fit_purchase_model(features, trial.penalizer), features, 203
        )
        assert trial.actual_purchases == actual.sum()
        expected = forecast.sum(), abs(forecast - actual).mean()
        assert (trial.predicted_purchases, trial.mae) == pytest.approx(
            expected, rel=1e-3
        )


def test_rolling_backtest(spark, tables):
    folds = frame(evaluation.rolling_backtest(spark, tables.data_dir), "cutoff_date")
    assert list(map(str, folds.index)) == [
        "2010-12-09",
        "2011-03-09",
        "2011-06-07",
        "2011-09-05",
    ]
    for cutoff_date, fold in folds.iterrows():
        cutoff = datetime.combine(cutoff_date, time())
        train = frame(
            compute_customer_behaviour(inputs.clean(spark, tables.data_dir), cutoff),
            "customer_id",
        )
        holdout = lines_between(tables, cutoff, cutoff + timedelta(days=90))
        actual = (
            holdout.groupby("customer_id")
            .revenue.sum()
            .reindex(train.index, fill_value=0)
        )
        purchases = textbook.purchase_forecasts(
            textbook.fit_purchase_model(train), train, 90
        ).round(3)
        forecast = (
            purchases
            * textbook.expected_baskets(textbook.fit_spend_model(train), train)
            * 1.01**-1.5
        )
        assert (fold.customers, fold.actual_total) == pytest.approx(
            (len(train), actual.sum()), rel=1e-12
        )
        expected = forecast.sum(), abs(forecast - actual).mean()
        assert (fold.predicted_total, fold.mae) == pytest.approx(expected, rel=2e-3)


def test_response_model_fit(spark, tables):
    distinct_rows = {tuple(map(repr, row)) for row in tables.rows("campaign_contacts")}
    contacts = pd.DataFrame(distinct_rows, columns=tables.columns("campaign_contacts"))
    contacts = contacts[["discount", "responded"]].apply(pd.to_numeric, errors="coerce")
    contacts = contacts.query("responded in (0, 1) and 0 <= discount <= 1")
    fit = campaigns.response_model_fit(spark, tables.data_dir).first()
    probability = 1 / (
        1 + np.exp(-fit.intercept - fit.discount_slope * contacts.discount)
    )
    residual = contacts.responded - probability
    assert (fit.contacts, fit.responders) == (len(contacts), contacts.responded.sum())
    assert [residual.mean(), (residual * contacts.discount).mean()] == pytest.approx(
        [0, 0], abs=1e-9
    )
    assert fit.log_loss == pytest.approx(-np.log(1 - abs(residual)).mean())
