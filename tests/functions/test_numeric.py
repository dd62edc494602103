import math
import random
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import collect_column, table
from tillwise.functions.numeric import (
    correlation,
    exact_mean,
    exact_sum,
    finite_or_null,
    round_half_even,
)


def test_product_rounding_matches_decimal(spark):
    rng = random.Random(1)
    pairs = [
        (
            rng.randint(-50_000, 50_000),
            Decimal(rng.randrange(10 ** rng.randint(2, 9))) / 10**5,
        )
        for _ in range(20_000)
    ]
    df = table(
        spark,
        ({"n": n, "quantity": q, "price": float(p)} for n, (q, p) in enumerate(pairs)),
    )
    rounded_df = df.withColumn(
        "rounded", round_half_even(col("quantity") * col("price"), 4)
    )
    expected = [
        float((q * p).quantize(Decimal("1e-4"), ROUND_HALF_EVEN)) for q, p in pairs
    ]
    assert collect_column(rounded_df, "rounded", "n") == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-(10**11), 10**11).map(lambda units: units * 25),
        min_size=1,
        max_size=6,
    )
)
def test_mean_rounding_matches_fraction(spark, units):
    amounts = table(spark, ({"amount": unit / 10**4} for unit in units))
    (mean,) = amounts.agg(round_half_even(exact_mean("amount"), 2)).first()
    assert mean == float(round(Fraction(sum(units), len(units) * 10**4), 2))


def test_small_negative_values_round_to_positive_zero(spark):
    (zero,) = spark.range(1).select(round_half_even(lit(-0.001), 2)).first()
    assert math.copysign(1, zero) == 1


def test_sums_do_not_depend_on_partitioning(spark):
    amounts = spark.range(100_000).select((col("id") % 977 / 100).alias("amount"))
    totals = {
        amounts.repartition(num_partitions).agg(exact_sum("amount")).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert totals == {sum(n % 977 for n in range(100_000)) / 100}


def test_correlation_with_a_constant_is_null(spark):
    assert spark.range(5).agg(
        correlation("id", lit(0.1)), correlation("id", -col("id"))
    ).first() == (None, -1.0)


def test_non_finite_values_become_null(spark):
    df = table(
        spark,
        (
            {"n": n, "x": x}
            for n, x in enumerate([1e308, math.inf, -math.inf, math.nan, None])
        ),
    )
    assert collect_column(df.withColumn("x", finite_or_null("x")), "x", "n") == [
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_sum_stays_exact_beyond_double_precision(spark):
    amount_expr = "case id when 0 then 1e9 when 1001 then -1e9 else 1e-8 end as amount"
    assert (
        spark.range(1_002, numPartitions=1)
        .selectExpr(amount_expr)
        .agg(exact_sum("amount", 8))
        .first()[0]
        == 1e-5
    )
