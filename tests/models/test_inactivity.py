import numpy as np
import pytest

from tests import textbook
from tests.support import (
    CUTOFF,
    MODEL,
    collect_column,
    customers,
    days_before_cutoff,
    frame,
    purchases,
    table,
)
from tillwise.models.inactivity import (
    InactivityModel,
    fit_weibull,
    kaplan_meier,
    survival_curve,
    build_survival_targets,
)
from tillwise.models.newton import FitError
from tillwise.models.value import with_risk


def make_targets(spark, *pairs):
    records = (
        {"id": i, "duration_days": float(duration), "event_observed": bool(event)}
        for i, (duration, event) in enumerate(pairs)
    )
    return table(spark, records)


@pytest.mark.parametrize(
    ("count_open_gap", "silent"), [(False, (200.0, False)), (True, (90.0, True))]
)
def test_open_gap_is_censored_unless_count_open_gap_is_set(
    spark, count_open_gap, silent
):
    purchase_days = {
        "gap": [300, 290, 200, 10],
        "regular": [170, 80.001],
        "silent": [200],
        "today": [0],
    }
    sales = (
        {"customer_id": customer_id, "invoicedate": days_before_cutoff(days)}
        for customer_id in purchase_days
        for days in purchase_days[customer_id]
    )
    lines_df = purchases(spark, *sales)
    actual = sorted(
        build_survival_targets(
            lines_df, CUTOFF, count_open_gap=count_open_gap
        ).collect()
    )
    assert actual == [
        ("gap", 100.0, True),
        ("regular", 170.0, False),
        ("silent", *silent),
        ("today", 1.0, False),
    ]


def test_kaplan_meier_matches_hand_computed_values(spark, many_partitions):
    steps_df = kaplan_meier(
        make_targets(spark, (1, 0), (2, 1), (2, 0), (5, 1), (365, 1))
    )
    assert collect_column(steps_df, "at_risk", "step_no") == [5, 4, 2, 1]
    assert collect_column(steps_df, "survival", "step_no") == pytest.approx(
        [1.0, 0.75, 0.375, 0.0], rel=1e-14, abs=0
    )
    curve = collect_column(
        survival_curve(steps_df, MODEL.inactivity), "kaplan_meier_survival", "point_no"
    )
    assert curve == [1.0, 0.75, *[0.375] * 97, 0.0]


@pytest.mark.parametrize("shape", [0.3, 1.4, 25.0])
def test_weibull_fit_maximises_likelihood(spark, shape):
    rng = np.random.default_rng(4)
    lifetimes = 200 * rng.weibull(shape, 5_000)
    censoring_times = rng.uniform(1, 500, 5_000)
    targets_df = make_targets(
        spark,
        *zip(np.minimum(lifetimes, censoring_times), lifetimes <= censoring_times),
    )
    fit = fit_weibull(targets_df)
    targets_pdf = frame(targets_df, "id")
    assert fit.model == pytest.approx((200, shape), rel=0.15)
    assert fit.model == pytest.approx(textbook.best_weibull(targets_pdf), rel=1e-5)
    assert fit.log_likelihood == pytest.approx(
        textbook.weibull_log_likelihood(targets_pdf, *fit.model), rel=1e-10
    )


@pytest.mark.parametrize(
    ("pairs", "message"),
    [([(5, 0)], "at least one"), ([(5, 0), (90, 1), (90, 0)], "no finite")],
)
def test_weibull_fit_raises_descriptive_error(spark, pairs, message):
    with pytest.raises(FitError, match=message):
        fit_weibull(make_targets(spark, *pairs))


def test_risk_is_one_for_inactive_customers_and_extreme_tenure(spark):
    customers_df = customers(
        spark, {}, {"days_since_last_purchase": 90.0}, {"customer_tenure_days": 5_000.0}
    )
    risks_df = with_risk(customers_df, InactivityModel(300.0, 2.0))
    assert collect_column(risks_df, "inactivity_prob_30d", "customer_id") == [
        0.0861,
        1.0,
        1.0,
    ]
    assert collect_column(risks_df, "inactivity_risk_tier", "customer_id") == [
        "LOW",
        "HIGH",
        "HIGH",
    ]
