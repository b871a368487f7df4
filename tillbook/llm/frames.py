"""Shared DataFrame utilities for the operators: intermediate tables, keys and passthrough columns."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from tillbook.sources.storage import make_temp_path

# In Spark regular expressions, whitespace is only the space and the ASCII control characters tab to carriage return.
WORD_PATTERN = r"\S+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(
    rows: DataFrame, folder: str | None = None, name: str | None = None
) -> DataFrame:
    """Materialize `rows` as a new Parquet table that survives executor loss, and read it back.

    The table is written under `folder` if given. Otherwise it goes directly in the shared folder, where it is retained
    for the lazily evaluated results that depend on it.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{name or uuid.uuid4().hex}"
        if folder
        else make_temp_path(spark, "corpus")
    )
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a job's shuffle files when it ends, rather than waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key() -> Column:
    """Return a non-null 64-bit hash key that identifies a document by its id and text."""
    return xxhash64("doc_id", "text")


def wrap_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the working `columns`, nesting each original row in a `carried` struct to avoid name collisions."""
    working_columns = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
    return rows.select(struct("*").alias("carried"), *working_columns)


def unwrap_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the columns nested in `carried` and append the result columns, which replace any with the same name."""
    result_columns = {name: col(name) for name in names} | columns
    passthrough_names = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("carried")[name].alias(name) for name in passthrough_names),
        *(value.alias(name) for name, value in result_columns.items()),
    )
