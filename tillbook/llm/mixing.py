"""Resample sources to token targets by entropy balancing (Hainmueller, 2012), using only built-in functions.

Each document gets a sampling rate, its expected number of copies. Among the rates that meet every source's target,
entropy balancing picks those with the lowest relative entropy to sampling each document once. The rate is

    min(max_copies, exp(multiplier * size))

with one multiplier per source, and the multipliers minimise the convex dual. Its gradient is each source's expected
token count minus its target, and its Hessian is diagonal, so each Newton step takes a single aggregation.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.frames import WORD_PATTERN, wrap_rows, unwrap_rows, store
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.skew import join_lookup, make_lookup_joiner
from tillbook.sources.storage import scratch_folder

_TOLERANCE = 1e-7
# Documents with the same source and size form a cell (stratum) and share a sampling rate.
_CELL_KEYS = ["source", "size"]


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("long")


def mix(
    documents: DataFrame,
    size: Column,
    weights: DataFrame | Sequence[float],
    budget_share: float = 1.0,
    max_copies: int = 3,
    per_token: bool = False,
) -> DataFrame:
    """Compute how many times to sample each row of `documents`, which must have `doc_id` and `source` columns.

    `weights` is either a table of `source` and `weight`, where unlisted sources default to 0, or a list assigned
    round-robin to the sources in code point order, nulls last. The budget, `budget_share` of the total size, is split
    by weight. Each source is capped at `max_copies` times its size, and the excess is redistributed to the others.

    Exponential tilting by size upsamples or downsamples a source mostly through its long documents. `per_token`
    measures the entropy over tokens instead, which preserves each source's length distribution.

    Adds or replaces `size`, `source_size`, `target`, `rate`, `copies` and `taken` (copies times size). `copies` is the
    rate rounded down or up, such that a source misses its target by at most half its largest document. The result is
    deterministic regardless of partitioning. Null is treated as an ordinary source. Duplicate rows and rows with a
    null id are counted individually. A null or negative size is treated as 0 and gets no copies.
    """
    size = greatest(size.cast("long"), lit(0))
    rows = wrap_rows(
        documents, source=_source_join_key(), size=size, lot=xxhash64("doc_id")
    )
    with scratch_folder(documents.sparkSession) as folder:
        sample_keys = store(rows.drop("carried"), folder)
        cells = store(
            sample_keys.groupBy(*_CELL_KEYS).agg(count("*").alias("rows")), folder
        )
        sources = store(
            cells.groupBy("source").agg(
                F.sum(col("rows") * col("size")).alias("source_size")
            ),
            folder,
        )
        targets = _compute_capped_targets(
            store(_assign_weights(sources, weights), folder), budget_share, max_copies
        )
        cells = cells.withColumn(
            "tilt", lit(1.0) if per_token else col("size").cast("double")
        )
        multipliers = _solve_dual(cells.where("size > 0"), targets, max_copies, folder)
        cell_rates = join_lookup(cells, multipliers, ["source"]).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        quotas = store(
            cell_rates.select(
                *_CELL_KEYS, "rows", "source_size", "target", "rate", _round_up_quota()
            ),
            folder,
        )
        rows = _assign_copies(rows, sample_keys, quotas, folder)
    return unwrap_rows(
        rows,
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        taken=col("copies") * col("size"),
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row `copies` times, with a zero-based index in `copy`."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed.withColumn("copy", explode(copy_indices))


def _source_join_key() -> Column:
    """Build a null-safe join key for `source` that sorts nulls last."""
    return struct(col("source").isNull().alias("unknown"), col("source").alias("name"))


def _assign_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_join_key().alias("source")).agg(
            F.sum("weight").alias("weight")
        )
        return sources.join(source_weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    ranked = OrderedGroups.of(sources, [], ["source"]).row_number("rank").rows()
    assigned_weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", assigned_weight.alias("weight"))


def _compute_capped_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate tokens by water-filling, until the budget is exhausted or every weighted source reaches its cap."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= tokens_per_weight * weight
        aggregates = (
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, n_capped, capped_tokens, uncapped_weight = sources.agg(
            *aggregates
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(cap, tokens_per_weight * weight).alias("target"),
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (budget_share * total_size - (capped_tokens or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    uncapped_rate = exp(col("multiplier") * col("tilt"))
    return when(col("size") > 0, least(uncapped_rate, lit(max_copies))).otherwise(0)


def _solve_dual(
    cells: DataFrame, targets: DataFrame, max_copies: int, folder: str
) -> DataFrame:
    """Solve for each source's `multiplier` by Newton's method on its log token count, with a bisection fallback.

    A source that is excluded or at its cap needs no iterations, as its multiplier is infinite.
    """
    multiplier = col("multiplier")
    target = col("target")
    low = col("low")
    high = col("high")
    ratio = try_divide(target, "source_size")
    initial_multiplier = (
        when(target <= 0, -math.inf).when(ratio >= max_copies, math.inf).otherwise(0.0)
    )
    bracket = {
        "low": least(log(ratio), lit(0.0)) - 1,
        "high": lit(math.log(max_copies)),
    }
    state = store(
        targets.withColumns(
            {"multiplier": initial_multiplier, **bracket, "done": lit(False)}
        ),
        folder,
    )
    join_state = make_lookup_joiner(
        cells, state.select("source", "multiplier"), ["source"]
    )

    tokens = col("rows") * col("size") * _sampling_rate(max_copies)
    curvature = when(
        multiplier * col("tilt") <= math.log(max_copies), tokens * col("tilt")
    )
    exceeds_target = col("tokens") > target
    has_converged = coalesce(
        F.abs(col("tokens") - target) <= _TOLERANCE * (target + 1), lit(True)
    )
    newton_update = multiplier + log(try_divide(target, "tokens")) * try_divide(
        "tokens", "curvature"
    )
    next_multiplier = when(
        (newton_update > low) & (newton_update < high), newton_update
    ).otherwise((low + high) / 2)
    while not state.where("NOT done").isEmpty():
        moments = join_state(
            state.where("NOT done").select("source", "multiplier")
        ).groupBy("source")
        moments = moments.agg(
            F.sum(tokens).alias("tokens"), F.sum(curvature).alias("curvature")
        )
        bracketed = state.join(moments, "source", "left").withColumns(
            {
                "low": when(exceeds_target, low).otherwise(multiplier),
                "high": when(exceeds_target, multiplier).otherwise(high),
                "done": has_converged,
            }
        )
        next_state = bracketed.withColumn(
            "multiplier", when(col("done"), multiplier).otherwise(next_multiplier)
        )
        state = store(next_state.select(state.columns), folder)
    return state.select("source", "source_size", "target", "multiplier")


def _round_up_quota() -> Column:
    """Compute the number of rows in each cell whose rate is rounded up.

    Uses systematic rounding: fractional rates accumulate per source by descending size, and each whole unit adds a copy.
    """
    expected_extras = col("rows") * (col("rate") % 1)
    preceding_cells = (
        Window.partitionBy("source")
        .orderBy(desc("size"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = coalesce(F.sum(expected_extras % 1).over(preceding_cells), lit(0.0)) + 0.5
    return least(floor(carry + expected_extras) - floor(carry), "rows").alias("extras")


def _assign_copies(
    rows: DataFrame, sample_keys: DataFrame, quotas: DataFrame, folder: str
) -> DataFrame:
    """Assign each cell's `extras` to the rows with the lowest hash-based draws.

    The threshold draw is computed from the stored `sample_keys`, so each row only needs a cell lookup and texts are
    never sorted. Ties at the threshold are broken by a content hash, and then by a unique row id.
    """
    tie_breakers = iter(
        (xxhash64(col("carried").cast("string")), monotonically_increasing_id())
    )
    draw = struct(_draw_bucket(), "lot")
    has_unresolved_tie = col("extras") < col("tied")
    copies = floor("rate") + when(draw <= col("last"), 1).otherwise(0)
    needs_tie_break = has_unresolved_tie & draw.eqNullSafe(col("last"))
    resolved_dfs = []
    while True:
        thresholds = store(
            quotas.drop("extras").join(
                _find_draw_thresholds(sample_keys, quotas, folder), _CELL_KEYS, "left"
            )
        )
        assigned = join_lookup(rows, thresholds, _CELL_KEYS, "left").withColumn(
            "copies", copies.cast("int")
        )
        quotas = (
            thresholds.where(has_unresolved_tie)
            .withColumn("rows", col("tied"))
            .drop("tied", "last")
        )
        if quotas.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs, assigned)
        resolved_dfs.append(assigned.where(~needs_tie_break))
        rows = store(
            assigned.where(needs_tie_break)
            .select(rows.columns)
            .withColumn("lot", next(tie_breakers))
        )
        sample_keys = rows.drop("carried")


def _draw_bucket() -> Column:
    """Hash a cell of n rows into about sqrt(n) buckets, so that no task ranks more than about sqrt(n) of its rows."""
    return pmod("lot", ceil(sqrt("rows"))).alias("piece")


def _find_draw_thresholds(
    sample_keys: DataFrame, quotas: DataFrame, folder: str
) -> DataFrame:
    """For each cell with extras, find the threshold draw (`last`), its `tied` row count and the remaining `extras`."""
    eligible = join_lookup(
        sample_keys,
        quotas.where("extras > 0").select(*_CELL_KEYS, "rows", "extras"),
        _CELL_KEYS,
    )
    cutoff_buckets = store(
        _find_quota_cutoff(
            eligible.select("*", _draw_bucket()), [*_CELL_KEYS, "rows"], "piece"
        ),
        folder,
    )
    candidates = join_lookup(sample_keys, cutoff_buckets, _CELL_KEYS).where(
        _draw_bucket() == col("piece")
    )
    thresholds = _find_quota_cutoff(candidates, [*_CELL_KEYS, "piece"], "lot")
    return thresholds.select(
        *_CELL_KEYS, struct("piece", "lot").alias("last"), "tied", "extras"
    )


def _find_quota_cutoff(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Find the value of `order_col` at which each group's cumulative row count reaches its `extras` quota."""
    counts = df.groupBy(*group_cols, "extras", order_col).agg(count("*").alias("tied"))
    preceding_count = F.sum("tied").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - col("tied")
    return counts.withColumn("extras", col("extras") - preceding_count).where(
        "extras BETWEEN 1 AND tied"
    )
