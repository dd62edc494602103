"""Recency, frequency and monetary (RFM) scores from 1 to 5, and the standard RFM segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, concat_ws, lit, posexplode, struct

from tillwise.functions.literals import first_match
from tillwise.functions.numeric import count_true
from tillwise.operators.ordering import Ranking
from tillwise.operators.quantiles import exact_quantiles
from tillwise.session import run_concurrently

RECENCY = "days_since_last_purchase"
FREQUENCY = "frequency"
MONEY = "total_revenue"
RFM_COLUMNS = ("r_score", "f_score", "m_score", "rfm_composite", "rfm_segment")

# The segment rules are defined on this score scale.
STANDARD_BANDS = 5

# Per segment: (r score range, minimum f score, minimum m score). The first matching segment is assigned.
SEGMENT_SCORES = {
    "Champions": ((4, 5), 4, 4),
    "Loyal Customers": ((3, 5), 3, 1),
    "Recent / New Customers": ((4, 5), 1, 1),
    "Can't Lose Them": ((1, 5), 3, 3),
    "At Risk": ((1, 2), 2, 1),
    "Promising / Potential": ((3, 3), 1, 1),
    "Hibernating": ((1, 5), 1, 3),
}
OTHER_SEGMENT = "Lost / Dormant"


def with_rfm_scores(customers: DataFrame, bands: int = STANDARD_BANDS) -> DataFrame:
    """Add `RFM_COLUMNS` to a materialised customer DataFrame.

    Frequency and monetary value are binned into equal-sized bands by rank, with ties broken by customer
    id. Recency is binned by quantile, falling back to rank if there are duplicate bin edges.
    """
    recency_band, other_bands = run_concurrently(
        customers.sparkSession,
        lambda: _recency_band(customers, bands),
        lambda: _rank_bands(customers, [FREQUENCY, MONEY], bands),
    )
    return _with_scores(customers, {RECENCY: recency_band, **other_bands}, bands)


def with_approx_rfm_scores(
    customers: DataFrame, bands: int = STANDARD_BANDS, relative_error: float = 0.0005
) -> DataFrame:
    """Add `RFM_COLUMNS` using approximate quantiles, in one scan with no sort. Equal values get equal scores."""
    measures = [RECENCY, FREQUENCY, MONEY]
    quantiles = customers.approxQuantile(
        measures, [step / bands for step in range(1, bands)], relative_error
    )
    band_by_measure = {
        name: _value_band(name, edges)
        for name, edges in zip(measures, quantiles, strict=True)
    }
    return _with_scores(customers, band_by_measure, bands)


def _value_band(measure: str, edges: Sequence[float]) -> Column:
    return 1 + count_true(col(measure) > edge for edge in edges)


def _recency_band(customers: DataFrame, bands: int) -> Column:
    levels = [Fraction(step, bands) for step in range(bands + 1)]
    edges = list(exact_quantiles(customers, {RECENCY: levels})[RECENCY].at.values())
    if len(set(edges)) < len(edges):
        return _rank_bands(customers, [RECENCY], bands)[RECENCY]
    return _value_band(RECENCY, edges[1:-1])


def _rank_bands(
    customers: DataFrame, measures: Sequence[str], bands: int
) -> dict[str, Column]:
    """Return each measure's rank-based band. Looks up only the last row of each band to avoid joining ranks."""
    unpivoted_values = posexplode(
        array(*(col(name).cast("double") for name in measures))
    ).alias("measure", "value")
    # Rank all measures in one sort; each occupies a contiguous range of ranks.
    ranking = Ranking(
        customers.select(unpivoted_values, "customer_id"),
        ["measure", "value", "customer_id"],
    )
    customer_count = ranking.count // len(measures)
    if customer_count <= 1:
        return dict.fromkeys(measures, lit((bands + 1) // 2))
    boundary_ranks = {
        name: [
            index * customer_count + 1 + (customer_count - 1) * band // bands
            for band in range(1, bands)
        ]
        for index, name in enumerate(measures)
    }
    boundary_rows = ranking.rows_at(
        rank for ranks in boundary_ranks.values() for rank in ranks
    )

    def exceeds_boundary(name: str, rank: int) -> Column:
        sort_key = struct(col(name).cast("double"), "customer_id")
        return sort_key > struct(
            lit(boundary_rows[rank].value), lit(boundary_rows[rank].customer_id)
        )

    return {
        name: 1 + count_true(exceeds_boundary(name, rank) for rank in ranks)
        for name, ranks in boundary_ranks.items()
    }


def _with_scores(
    customers: DataFrame, band_by_measure: Mapping[str, Column], bands: int
) -> DataFrame:
    scores = {
        "r_score": bands + 1 - band_by_measure[RECENCY],
        "f_score": band_by_measure[FREQUENCY],
        "m_score": band_by_measure[MONEY],
    }
    r, f, m = (ceil(col(name) * STANDARD_BANDS / bands) for name in scores)
    segment_rules = (
        (r.between(*r_range) & (f >= min_f) & (m >= min_m), name)
        for name, (r_range, min_f, min_m) in SEGMENT_SCORES.items()
    )
    labels = {
        "rfm_composite": concat_ws("", *scores),
        "rfm_segment": first_match(segment_rules, OTHER_SEGMENT),
    }
    return customers.withColumns(scores).withColumns(labels)
