from collections import Counter

import pytest

from tillwise.operators.audit import audit_steps, get_rejected_lines, count_anomalies
from tillwise.operators.cleaning import clean_lines
from tillwise.queries import inputs
from tillwise.settings import CleaningRules

CUSTOM_RULES = [
    CleaningRules(
        drop_missing_customer_id=False, min_quantity=-5, max_price_outlier=10
    ),
    CleaningRules(exclude_cancellations=False, deduplicate=False),
]


@pytest.mark.parametrize("rules", CUSTOM_RULES)
def test_clean_and_rejected_lines_reconcile_with_input_and_audit(
    spark, awkward_dir, rules
):
    normalised_df = inputs.typed(spark, awkward_dir)
    clean_rows = clean_lines(normalised_df, rules).collect()
    rejected_rows = get_rejected_lines(normalised_df, rules).collect()
    assert sorted(line.line_id for line in clean_rows + rejected_rows) == sorted(
        line.line_id for line in normalised_df.collect()
    )
    steps_df = audit_steps(count_anomalies(normalised_df, rules), rules)
    dropped_by_step = {
        step.step_name: step.newly_dropped for step in steps_df.collect()
    }
    assert Counter(line.step_name for line in rejected_rows) == Counter(dropped_by_step)
