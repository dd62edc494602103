from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import make_raw_lines
from tillwise.operators.cleaning import clean_lines, normalise_lines
from tillwise.operators.cohorts import compute_cohort_activity, revenue_matrix
from tillwise.settings import CleaningRules


def test_revenue_matrix_covers_all_periods_or_raises(spark):
    rules = CleaningRules(last_valid_date=datetime(2012, 5, 31))
    sales = (
        {"invoicedate": datetime(2009, 12, 5)},
        {"invoicedate": datetime(2012, 5, 5), "quantity": 9},
    )
    activity_df = compute_cohort_activity(
        clean_lines(normalise_lines(make_raw_lines(spark, *sales)), rules)
    )
    assert revenue_matrix(activity_df, rules.last_period).collect() == [
        ("2009-12", 10.0, *[0.0] * 28, 90.0)
    ]
    assert revenue_matrix(activity_df).columns[-1] == "period_24"
    with pytest.raises(PySparkException, match="no column for period_29"):
        revenue_matrix(activity_df).collect()
