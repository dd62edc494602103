import random
from datetime import datetime, timedelta

from tests.support import table
from tillwise.operators.gaps import sessionise_spans, compute_purchase_spans

GAP_DAYS = 3


def compute_expected_spells(purchases):
    sessions = []
    for customer_id, timestamp in sorted(purchases):
        if (
            sessions
            and sessions[-1][0] == customer_id
            and timestamp - sessions[-1][2] < timedelta(days=GAP_DAYS)
        ):
            sessions[-1] = (customer_id, sessions[-1][1], timestamp)
        else:
            sessions.append((customer_id, timestamp, timestamp))
    return sessions


def test_incremental_sessionisation_matches_single_batch(spark):
    rng = random.Random(11)
    purchases = [
        (rng.choice("abcd"), datetime(2010, 1, 1) + timedelta(rng.randrange(200) / 2))
        for _ in range(240)
    ]

    def build_spans(batch):
        return compute_purchase_spans(
            table(
                spark,
                (
                    {"customer_id": customer_id, "transaction_date": timestamp}
                    for customer_id, timestamp in batch
                ),
            )
        )

    batch_df = sessionise_spans(build_spans(purchases), GAP_DAYS)
    incremental_df = sessionise_spans(
        sessionise_spans(build_spans(purchases[:150]), GAP_DAYS).union(
            build_spans(purchases[120:])
        ),
        GAP_DAYS,
    )
    assert (
        sorted(batch_df.collect())
        == sorted(incremental_df.collect())
        == compute_expected_spells(purchases)
    )
