"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Of all document sampling rates that meet each source's target word count, the mix uses those closest
to 1 in relative entropy. They have the form `exp(tilt * size)`, capped at the repeat limit, with one tilt
per source found by minimising the convex dual. No two constraints share a document, so the dual's
Hessian is diagonal and a single aggregation computes the Newton step for all sources.

Sources are never collected to the driver, and a large source is never processed in a single task. Texts
are not shuffled, because a document's copy count depends only on its ID, its size and its source's plan row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    sign,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.frames import materialise
from tillwise.operators.joins import look_up
from tillwise.operators.ordering import sort_into_slices, with_rank, with_running_totals

# Newton iteration stops once every source is within this relative error. Rounding covers the remainder.
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 100

# Number of documents past the round-up cutoff that are considered for filling the remaining word shortfall.
TOP_UP_CANDIDATES = 100


def measure(docs_df: DataFrame) -> DataFrame:
    """Materialise each document's `doc_id`, `source` and `size` (word count, split on ASCII whitespace)."""
    return materialise(docs_df.select("doc_id", "source", _word_count().alias("size")))


def assign_cyclic_weights(sizes_df: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    ranked_df = with_rank(
        sizes_df.select("source").distinct(), "rank", [asc_nulls_last("source")]
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked_df.select(
        "source", weights[(col("rank") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    length_neutral: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Build a sampling plan, one row per source, from which `with_copies` and `apply_mix` derive copy counts.

    `sizes_df` is the output of `measure`. A budget of `share` times the total word count is allocated by
    `weights_df`; sources without a positive weight get nothing. Each target is capped at `max_repeats` times
    the source size, and the excess is redistributed to the other sources. Tilting affects long documents
    most; `length_neutral` measures entropy per word instead, giving all documents in a source the same rate.
    The sampled word count differs from its target by less than one document.

    Null sources and IDs are treated as ordinary values. Rows with the same ID, source and size are all
    counted and get the same number of copies. Null or empty texts have no words and get no copies.
    """
    sizes_df = sizes_df.select(_source_key(), "doc_id", "size")
    bins_df = materialise(
        sizes_df.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    source_weights_df = weights_df.groupBy(_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = (
        bins_df.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights_df, "key", "left")
    )
    options = {
        "max_repeats": lit(max_repeats),
        "length_neutral": lit(length_neutral),
        "seed": lit(seed),
    }
    tilts_df = _solve_tilts(
        bins_df, _with_targets(materialise(sources_df.withColumns(options)), share)
    )
    return _plan_rounding(sizes_df, bins_df, tilts_df)


def with_copies(sizes_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add the per-source `source_size` and `target` and the per-document `rate` and `copies` to `sizes_df`."""
    joined_df = look_up(
        sizes_df.select(_source_key(), "doc_id", "source", "size"),
        plan_df,
        ["key"],
        ["doc_id"],
    )
    sampling_cols = [_sampling_rate().alias("rate"), _copies().alias("copies")]
    return joined_df.select(
        "doc_id", "source", "size", "source_size", "target", *sampling_cols
    )


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the mixed corpus, emitting each row of `docs_df` with all its columns once per planned copy."""
    sized_df = docs_df.select(
        _source_key(), "doc_id", _word_count().alias("size"), struct("*").alias("row")
    )
    joined_df = look_up(sized_df, plan_df, ["key"], ["doc_id"])
    return joined_df.select(inline(array_repeat("row", _copies().cast("int"))))


def _word_count() -> Column:
    return zeroifnull(regexp_count("text", lit(r"\S+"))).cast("long")


def _source_key() -> Column:
    """Return a null-safe join key for `source`. Structs compare equal even when both hold a null."""
    return struct("source").alias("key")


def _with_targets(sources_df: DataFrame, share: float) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = col("source_size") * col("max_repeats")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), level * weight)
            ).drop("weight")
        level = next_level


def _tilt_coefficient() -> Column:
    return when(col("length_neutral"), 1).otherwise(col("size"))


def _sampling_rate() -> Column:
    max_rate = col("max_repeats").cast("double")
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= max_rate * col("source_size"), max_rate)
        .otherwise(least(exp(col("tilt") * _tilt_coefficient()), max_rate))
    )


def _solve_tilts(bins_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Solve for each source's `tilt` by Newton's method, falling back to bisection if a step leaves the bracket."""
    tilt = col("tilt")
    sampled = col("taken")
    target = col("target")
    min_tilt = least(log(try_divide(target, "source_size")), lit(0.0)) - 1
    state_df = sources_df.withColumns(
        {"tilt": lit(0.0), "low": min_tilt, "high": log("max_repeats") + 1}
    )
    expected_words = col("words") * _sampling_rate()
    curvature = when(
        _sampling_rate() < col("max_repeats"), expected_words * _tilt_coefficient()
    )
    # The log of the constraint is nearly linear in the tilt, so solving in log space converges faster.
    newton_tilt = tilt + try_divide(
        log(try_divide(target, sampled)) * sampled, "curvature"
    )
    low = when(sampled < target, tilt).otherwise(col("low"))
    high = when(sampled > target, tilt).otherwise(col("high"))
    # Cast to single precision to mask differences in summation order and keep reruns reproducible.
    next_tilt = (
        when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
        .cast("float")
    )
    converged = F.abs(sampled - target) <= CONVERGENCE_TOLERANCE * target
    for _ in range(MAX_ITERATIONS):
        by_source = bins_df.join(state_df, "key").groupBy(
            *sources_df.columns, "tilt", "low", "high"
        )
        totals_df = by_source.agg(
            F.sum(expected_words).alias("taken"), F.sum(curvature).alias("curvature")
        )
        update = {
            "tilt": when(converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
            "balanced": converged,
        }
        state_df = materialise(totals_df.withColumns(update))
        if state_df.filter(~col("balanced")).isEmpty():
            return state_df.select(*sources_df.columns, "tilt")
    raise ArithmeticError(
        f"the sources are not balanced after {MAX_ITERATIONS} Newton steps"
    )


def _sampling_hash() -> Column:
    return xxhash64("seed", "doc_id", "size")


def _round_up_priority() -> Column:
    """Return the sort key for rounding up sampling rates. Larger fractional parts tend to sort first.

    This is Pareto sampling (Rosén, 1997): the probability of an extra copy is close to the fractional part.
    """
    uniform = (shiftrightunsigned(_sampling_hash(), 12) + 0.5) / 2.0**52
    fraction = _sampling_rate() % 1
    odds = coalesce(
        try_divide(uniform * (1 - fraction), (1 - uniform) * fraction), lit(math.inf)
    )
    return struct(odds.alias("odds"), _sampling_hash().alias("draw"))


def _can_round_up() -> Column:
    return (
        (col("size") > 0)
        & (col("target") > 0)
        & (_sampling_rate() < col("max_repeats"))
    )


def _copies() -> Column:
    is_selected = (_round_up_priority() <= col("last_turn")) | array_contains(
        "top_ups", _sampling_hash()
    )
    return floor(_sampling_rate()) + when(_can_round_up() & is_selected, 1).otherwise(0)


def _plan_rounding(
    sizes_df: DataFrame, bins_df: DataFrame, tilts_df: DataFrame
) -> DataFrame:
    """Add `last_turn`, the priority cutoff for extra copies that fit the target, and the `top_ups` beyond it."""
    base_words = F.sum(floor(_sampling_rate()) * col("words"))
    budgets_df = (
        bins_df.join(tilts_df, "key")
        .groupBy(*tilts_df.columns)
        .agg((col("target") - base_words).alias("room"))
    )
    eligible_df = look_up(sizes_df, budgets_df, ["key"], ["doc_id"]).filter(
        _can_round_up()
    )
    units_df = eligible_df.groupBy(
        "key", "room", _round_up_priority().alias("turn")
    ).agg(F.sum("size").alias("words"))
    increments = {"so_far": col("words"), "place": lit(1)}
    ranked_df = materialise(
        with_running_totals(
            sort_into_slices(units_df, ["key", "turn"]), increments, ["key"]
        )
    )
    within_budget = ranked_df.filter(col("so_far") <= col("room")).groupBy("key")
    cutoffs_df = within_budget.agg(
        F.max("turn").alias("last_turn"), F.max("place").alias("last_place")
    )
    rank_offset = col("place") - zeroifnull("last_place")
    candidates_df = look_up(ranked_df, cutoffs_df, ["key"], ["place"]).filter(
        rank_offset.between(1, TOP_UP_CANDIDATES)
    )
    candidates = sort_array(collect_list(struct("place", "words", "turn.draw")))
    shortfall = F.max(col("room") - col("so_far") + col("words"))
    top_ups_df = candidates_df.groupBy("key").agg(
        _select_top_ups(candidates, shortfall).alias("top_ups")
    )
    return materialise(
        tilts_df.join(cutoffs_df.drop("last_place"), "key", "left").join(
            top_ups_df, "key", "left"
        )
    )


def _select_top_ups(candidates: Column, shortfall: Column) -> Column:
    """Greedily select the candidates that fit within the shortfall and return their sampling hashes.

    The smallest remaining candidate is also selected if it leaves the total at least as close to the target.
    """

    def add_if_fits(slack_factor: int, acc: Column, unit: Column) -> Column:
        should_add = (unit["words"] <= slack_factor * acc["missing"]) & ~array_contains(
            acc["draws"], unit["draw"]
        )
        updated = acc.withField("missing", acc["missing"] - unit["words"])
        return when(
            should_add,
            updated.withField("draws", array_append(acc["draws"], unit["draw"])),
        ).otherwise(acc)

    initial = struct(
        shortfall.alias("missing"), array().cast("array<long>").alias("draws")
    )
    first_pass = aggregate(
        candidates, initial, lambda acc, unit: add_if_fits(1, acc, unit)
    )
    by_size = array_sort(
        candidates, lambda left, right: sign(left["words"] - right["words"]).cast("int")
    )
    return aggregate(by_size, first_pass, lambda acc, unit: add_if_fits(2, acc, unit))[
        "draws"
    ]
