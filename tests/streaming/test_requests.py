from datetime import datetime
from functools import partial

from tests.support import MODEL, collect_by_key, customers
from tillwise.functions.literals import local_table
from tillwise.operators.segments import Thresholds
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming.requests import answer_requests, read_responses


def make_requests(spark, *requests):
    rows = [
        (request_id, datetime(2011, 1, 1), customer_id, frequency, *[None] * 6)
        for request_id, customer_id, frequency in requests
    ]
    return local_table(spark, rows, SCHEMAS["score_requests"])


def test_requests_are_answered_independently_and_exactly_once(spark, feed):
    job_factory = partial(
        answer_requests,
        customers=customers(spark, {}),
        model=MODEL,
        thresholds=Thresholds(1, 5, 500, 100),
    )
    feed.deliver(
        job_factory,
        make_requests(spark, (5, "c0000", None), (6, "c0000", 40), (6, "c0000", 40)),
    )
    feed.deliver_with_a_crash(
        job_factory,
        make_requests(spark, (6, "c0000", 40), (1, "c0000", None), (2, "who", 3)),
        after_writes=1,
    )
    responses = collect_by_key(read_responses(spark, feed.folder), "request_id")
    assert sorted(responses) == [1, 2, 5, 6]
    assert responses[1][1:] == responses[5][1:] != responses[6][1:]
    assert responses[2][1:] == ("who", "unknown_customer", None, None, None, None, None)
