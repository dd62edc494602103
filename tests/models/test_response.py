import math

import pytest

from tests.support import table
from tillwise.models.response import fit_response_model


def contacts(spark, *groups):
    """Build a contacts DataFrame from (discount, responded, count) tuples."""
    outcomes = [
        (discount, responded)
        for discount, responded, count in groups
        for _ in range(count)
    ]
    return table(
        spark,
        (
            {"n": n, "discount": discount, "responded": responded}
            for n, (discount, responded) in enumerate(outcomes)
        ),
    )


def test_two_discount_levels_are_fitted_exactly(spark):
    invalid_groups = [(math.nan, 1, 3), (0.2, None, 3), (1.1, 0, 3)]
    contacts_df = contacts(
        spark, (0.1, 1, 1), (0.1, 0, 9), (0.2, 1, 5), (0.2, 0, 5), *invalid_groups
    )
    fit = fit_response_model(contacts_df.union(contacts_df)).first()
    log_loss = -(math.log(0.1) + 9 * math.log(0.9) + 10 * math.log(0.5)) / 20
    assert tuple(fit) == pytest.approx(
        (20, 6, -2 * math.log(9), 10 * math.log(9), log_loss)
    )


def test_fit_recovers_steep_finite_slope(spark):
    contacts_df = contacts(
        spark,
        (0.0, 0, 50),
        (0.5, 1, 1),
        (0.5, 0, 3),
        (0.5001, 1, 3),
        (0.5001, 0, 1),
        (1.0, 1, 50),
    )
    assert fit_response_model(contacts_df).first().discount_slope == pytest.approx(
        2 * math.log(3) / 0.0001, rel=1e-6
    )


@pytest.mark.parametrize(
    "groups",
    [
        pytest.param([(0.1, 0, 3), (0.2, 0, 3)], id="nobody responds"),
        pytest.param([(0.1, 0, 3), (0.1, 1, 3)], id="one discount"),
        pytest.param([(0.1, 1, 3), (0.2, 0, 3)], id="separated"),
        pytest.param([(0.1, 0, 3), (0.2, 0, 3), (0.2, 1, 3)], id="touching"),
    ],
)
def test_fit_returns_nulls_without_unique_finite_mle(spark, groups):
    assert fit_response_model(contacts(spark, *groups)).first()[2:] == (
        None,
        None,
        None,
    )
