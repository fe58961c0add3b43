"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Per-document sampling rates minimize the relative entropy to a uniform rate, subject to each source reaching its token
target. They have the form ``min(max_copies, base * exp(tilt * size))``, where a source's tilt is the Lagrange
multiplier of its token constraint, so long documents deviate most from the uniform rate. Newton's method solves for the
tilts on the convex dual, whose gradient and Hessian are sums over the documents. Per-source state stays in DataFrames
throughout, so the number of sources is not limited.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgerloom.llm.corpus import temp_column_name, deterministic_uniform
from ledgerloom.llm.scratch import Save, scratch_tables
from ledgerloom.operators.joins import broadcast_if_small, join_group_aggregates
from ledgerloom.operators.ordered import number_rows, add_running_columns
from ledgerloom.parameters import ParameterError

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = number_rows(
        documents.select("source").distinct(), [col("source").asc_nulls_last()]
    ).rows
    weight = lit([float(weight) for weight in cycle])[
        (col("position") - 1) % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute the number of copies of each document from its ``doc_id``, ``source`` and ``size`` in tokens.

    A budget of ``volume`` times the total token count is split across sources by ``weight``. A source without a weight
    gets no tokens, and null is treated as a regular source. Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed. Adds ``source_size``, ``target``, ``rate`` and ``copies``.

    Rates are rounded deterministically so that each source is within half a document of its target. Rows with the same
    id, source and size are rounded together as one document. Rows with a null or zero size get no copies.
    """
    if volume <= 0 or max_copies < 1:
        raise ParameterError(
            f"volume and max_copies must be positive, got {volume} and {max_copies}"
        )
    size = greatest(col("size").cast("bigint"), lit(0))
    draw = deterministic_uniform("doc_id", size)
    with scratch_tables(documents.sparkSession) as save:
        rows = save(documents.select("source", size.alias("size"), draw.alias("draw")))
        histogram = save(
            rows.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
        )
        tilts = _solve_tilts(
            histogram,
            _compute_token_targets(histogram, weights, volume, max_copies, save),
            volume,
            max_copies,
            save,
        )
        cutoffs = _rounding_cutoffs(rows, histogram, tilts, max_copies)
        sources = join_group_aggregates(tilts, cutoffs, ["source"], "left")
        sources = broadcast_if_small(
            sources.select("source", "source_size", "target", "base", "tilt", "cutoff")
        )

    params_col = temp_column_name(documents, "facts")
    params = col(params_col)
    rate = _sampling_rate(size, params["base"], params["tilt"], max_copies)
    rounds_up = coalesce(_pareto_priority(rate, draw) <= params["cutoff"], lit(False))
    planned = documents.join(
        sources.select(struct("*").alias(params_col)),
        col("source").eqNullSafe(params["source"]),
    )
    return planned.withColumns(
        {
            "source_size": params["source_size"],
            "target": params["target"],
            "rate": rate,
            "copies": floor(rate).cast("int") + rounds_up.cast("int"),
        }
    ).drop(params_col)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a 1-based ``copy`` index."""
    return planned.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _sampling_rate(size: Column, base: Column, tilt: Column, max_copies: int) -> Column:
    return when(
        size > 0, least(base * exp(tilt * size), lit(float(max_copies)))
    ).otherwise(0.0)


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling key (Rosén, 1997) that orders rates for rounding up, or null for an integer rate."""
    fraction = rate - floor(rate)
    return when(
        fraction > 0, log(draw) - log1p(-draw) - log(fraction) + log1p(-fraction)
    )


def _compute_token_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, max_copies: int, save: Save
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the tokens per unit weight until no new source is capped."""
    totals = histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = join_group_aggregates(totals, source_weights, ["source"], "left")
    sources = save(sources.withColumn("weight", greatest("weight", lit(0.0))))
    token_cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (volume * total_tokens - capped_tokens) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source",
                "source_size",
                least(token_cap, col("weight") * level).alias("target"),
            )
        level = next_level


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, volume: float, max_copies: int, save: Save
) -> DataFrame:
    """Add each source's ``base`` and ``tilt``. Sources are disjoint, so the Hessian is diagonal.

    The root is bracketed by ``low`` and ``high``, and a Newton step that would leave the bracket falls back to
    bisection. Sources that are excluded or capped at ``max_copies`` start at their solution.
    """
    target = col("target")
    tilt = col("tilt")
    residual = col("gap")
    is_capped = target >= col("source_size") * float(max_copies)
    base = (
        when(target <= 0, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(float(min(volume, max_copies)))
    )
    # At this tilt even a one-token document reaches the source's mean rate, so it bounds the root.
    tilt_bound = when(
        (target > 0) & ~is_capped, log(target / col("source_size") / base)
    )
    initial_tilt = lit(0.0)
    state = targets.withColumns(
        {
            "base": base,
            "tilt": initial_tilt,
            "low": least(tilt_bound, initial_tilt),
            "high": greatest(tilt_bound, initial_tilt),
        }
    )
    columns = state.columns

    rate = _sampling_rate(col("size"), col("base"), tilt, max_copies)
    gradient = F.sum(col("tokens") * rate) - target
    hessian = F.sum(when(rate < max_copies, rate * col("tokens") * col("size")))
    converged = F.abs(residual) <= greatest(target * _RELATIVE_TOLERANCE, lit(0.01))
    low = when(residual < 0, tilt).otherwise(col("low"))
    high = when(residual > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(residual, "curvature")
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = join_group_aggregates(histogram, state, ["source"]).groupBy(
            *columns
        )
        derivatives = derivatives.agg(gradient.alias("gap"), hessian.alias("curvature"))
        state = save(
            derivatives.withColumns({"tilt": next_tilt, "low": low, "high": high})
        )
        if state.filter(~converged).isEmpty():
            return state
    raise ArithmeticError(f"The rates did not converge in {_MAX_NEWTON_STEPS} steps")


def _rounding_cutoffs(
    rows: DataFrame, histogram: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Return the priority cutoff for rounding up that brings each source closest to its target."""
    rate = _sampling_rate(col("size"), col("base"), col("tilt"), max_copies)
    shortfalls = join_group_aggregates(histogram, tilts, ["source"]).groupBy("source")
    shortfalls = shortfalls.agg(
        (F.max("target") - F.sum(floor(rate) * col("tokens"))).alias("short")
    )
    candidates = join_group_aggregates(rows, tilts, ["source"]).withColumn(
        "priority", _pareto_priority(rate, col("draw"))
    )
    candidates = (
        candidates.dropna(subset="priority")
        .groupBy("source", "priority")
        .agg(F.sum("size").alias("size"))
    )
    running_totals = add_running_columns(
        candidates, ["source"], ["priority"], sums={"so_far": col("size")}
    )
    reduces_error = col("so_far") - col("size") / 2 <= col("short")
    rounded_up = join_group_aggregates(running_totals, shortfalls, ["source"]).filter(
        reduces_error
    )
    return rounded_up.groupBy("source").agg(F.max("priority").alias("cutoff"))
