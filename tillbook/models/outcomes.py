"""Hitting probabilities of order statuses, from a Markov chain of each store's status transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from tillbook.functions import history
from tillbook.schemas import STATUSES

_TARGETS = {"p_completed": "COMPLETED", "p_refunded": "REFUNDED"}
# Transition matrix columns: one per status, then two absorbing states (end of history and target reached).
_END_INDEX = len(STATUSES)
_TARGET_REACHED_INDEX = _END_INDEX + 1


def outcome_probabilities(silver: DataFrame) -> DataFrame:
    """Return the probabilities of eventual completion and of eventual refund, per store and status.

    The chain is solved by state elimination: each status is removed in turn and its incoming transitions are
    redistributed to its successors (Grassmann, Taksar and Heyman, 1985). The method is direct and subtraction-free,
    so an unreachable status has a probability of exactly 0.
    """
    chains = _count_transitions(silver).withColumn(
        "target", explode(lit(list(_TARGETS.values())))
    )
    target_index = _status_index(col("target"))
    chains = chains.withColumn(
        "flows",
        transform(
            "counts",
            lambda row: array_append(
                transform(
                    row, lambda count, j: when(j == target_index, 0.0).otherwise(count)
                ),
                row[target_index].cast("double"),
            ),
        ),
    )
    chains = chains.withColumn(
        "flows",
        aggregate(sequence(lit(0), lit(_END_INDEX - 1)), "flows", _eliminate_status),
    )

    row = col("row")
    probability = when(col("status") == col("target"), 1.0).otherwise(
        try_divide(row[_TARGET_REACHED_INDEX], _row_sum(row))
    )
    return (
        chains.select(
            "store", "target", "counts", posexplode("flows").alias("index", "row")
        )
        .withColumn("status", lit(list(STATUSES))[col("index")])
        .withColumn("departures", _row_sum(col("counts")[col("index")]).cast("bigint"))
        .where(col("departures") > 0)
        .groupBy("store", "status", "departures")
        .agg(
            *(
                F.max(when(col("target") == status, probability)).alias(name)
                for name, status in _TARGETS.items()
            )
        )
    )


def _status_index(status: Column) -> Column:
    return (array_position(lit(list(STATUSES)), status) - 1).cast("int")


def _row_sum(row: Column) -> Column:
    return aggregate(row, lit(0.0), lambda acc, x: acc + x)


def _count_transitions(silver: DataFrame) -> DataFrame:
    """Build a transition `counts` matrix per store, with a row and column per status plus an end-of-history column."""
    source, target = (
        _status_index(history.unpack_status(col(name)))
        for name in ("entry", "following")
    )
    cell_index = source * (_END_INDEX + 1) + coalesce(target, lit(_END_INDEX))
    cells = (
        silver.select(
            "store",
            history.pack_sorted_distinct(col("status_history")).alias("ordered"),
        )
        .select("store", inline_outer(history.steps(col("ordered"))))
        .where(col("entry").isNotNull())
        .groupBy("store", cell_index.alias("cell"))
        .count()
        .groupBy("store")
        .agg(map_from_entries(collect_list(struct("cell", "count"))).alias("cells"))
    )

    def build_row(status_index: Column) -> Column:
        start = status_index * (_END_INDEX + 1)
        return transform(
            sequence(start, start + _END_INDEX),
            lambda i: coalesce(col("cells")[i], lit(0)),
        )

    return cells.select(
        "store",
        transform(sequence(lit(0), lit(_END_INDEX - 1)), build_row).alias("counts"),
    )


def _eliminate_status(flows: Column, removed: Column) -> Column:
    """Redistribute each flow into the `removed` status proportionally across that status's outgoing transitions."""
    outflows = transform(
        flows[removed], lambda flow, j: when(j == removed, 0.0).otherwise(flow)
    )

    def redistribute_row(row: Column) -> Column:
        scale = coalesce(try_divide(row[removed], _row_sum(outflows)), lit(0.0))
        return transform(
            row,
            lambda flow, j: when(j == removed, 0.0).otherwise(
                flow + scale * outflows[j]
            ),
        )

    return transform(flows, redistribute_row)
