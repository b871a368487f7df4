"""DataFrame size estimation for broadcast and repartitioning decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_BYTES_PER_FIELD = 24
# Spark's minimum input split size, although parsing justifies a separate task on much smaller inputs.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 64 << 10


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.tillbook.broadcastBytes", str(64 << 20)))


def shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def row_bytes(df: DataFrame) -> Column:
    return _estimate_value_bytes(struct("*"), df.schema)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. This scans the data, so it should be cheap to read.

    Spark's own estimate is unreliable here: it uses compressed file sizes, which can hide any number of duplicate rows.
    """
    size_bytes = df.agg(F.sum(row_bytes(df))).first()[0]
    return (size_bytes or 0) <= broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an expensive-to-parse table only if it is too small to give every core an input split."""
    size_bytes = _estimate_plan_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        num_cores * _MIN_TASK_BYTES < size_bytes < num_cores * _MIN_SPLIT_BYTES / 2
        and len(df.inputFiles()) < num_cores / 2
    ):
        return df.repartition(num_cores)
    return df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, erring on the high side."""
    match data_type:
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case StructType():
            content_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        case ArrayType():
            content_bytes = aggregate(
                value,
                expr("0L"),
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            content_bytes = _estimate_value_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            return lit(_BYTES_PER_FIELD)
    return coalesce(content_bytes, expr("0L")) + _BYTES_PER_FIELD


def _estimate_plan_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
