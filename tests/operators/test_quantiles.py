import math

import numpy as np
import pytest

from tests.support import table
from tillwise.operators.quantiles import exact_quantiles

QUANTILE_LEVELS = [0, 0.001, 0.25, 0.5, 0.77, 1]
RNG = np.random.default_rng(5)

DISTRIBUTIONS = {
    "skewed money": RNG.lognormal(4, 2, 20_000).round(2),
    "mostly one value": np.where(
        RNG.random(20_000) < 0.6, 0.0, RNG.normal(size=20_000)
    ),
    "a narrow band": 1e9 + RNG.random(20_000) * 1e-3,
    "all magnitudes": RNG.choice([-1, 1], 5_000)
    * 10.0 ** RNG.uniform(-300, 308, 5_000),
    "one row": np.array([7.5]),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_exact_quantiles_match_numpy(spark, shape):
    values = DISTRIBUTIONS[shape]
    quantiles = exact_quantiles(
        table(spark, ({"x": x} for x in values.tolist())), {"x": QUANTILE_LEVELS}
    )["x"]
    assert quantiles.count == len(values)
    assert list(quantiles.at.values()) == pytest.approx(
        np.quantile(values, QUANTILE_LEVELS), rel=1e-12, abs=0
    )


def test_distinguishes_adjacent_doubles(spark):
    values = [1.0 + n * 2.0**-52 for n in range(10_001)]
    quantiles = exact_quantiles(table(spark, ({"x": x} for x in values)), {"x": [0.37]})
    assert quantiles["x"].at[0.37] == values[3_700]


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    assert exact_quantiles(spark.range(101), {"id": [0.07]})["id"].at[0.07] == 7.0


def test_ignores_null_and_non_finite_values(spark):
    df = table(
        spark, ({"x": x, "y": math.nan} for x in [1.0, 2.0, None, math.inf, math.nan])
    )
    x, y = exact_quantiles(df, {"x": [0.5], "y": [0.5]}).values()
    assert (x.count, x.at[0.5], y.count, y.at[0.5]) == (2, 1.5, 0, None)
