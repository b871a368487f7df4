"""An archive of silver, partitioned by sale month and currency so that reports can use partition pruning.

Rows are rebalanced before the write: a small partition gets one file, and a large one is split across
many tasks into files of Spark's advisory partition size.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    lit,
    size,
)

from tillbook import schemas
from tillbook.functions import history
from tillbook.sources.storage import write_table

UNDATED = "undated"


def write_archive(silver: DataFrame, output_dir: str) -> None:
    """Overwrite the entire archive at `output_dir/archive`."""
    partition_cols = ("sale_month", "currency")
    write_table(
        _with_partition_columns(silver).hint("rebalance", *partition_cols),
        f"{output_dir}/archive",
        *partition_cols,
    )


def rewrite_month(silver: DataFrame, output_dir: str, sale_month: str) -> None:
    """Overwrite one month's partition, given as yyyy-MM or 'undated', leaving the others unchanged."""
    if not re.fullmatch(rf"\d{{4}}-\d\d|{UNDATED}", sale_month):
        raise ValueError(f"Not a month: {sale_month!r}")
    month_sales = (
        _with_partition_columns(silver)
        .where(col("sale_month") == sale_month)
        .drop("sale_month")
    )
    write_table(
        month_sales.hint("rebalance", "currency"),
        f"{output_dir}/archive/sale_month={sale_month}",
        "currency",
    )


def read_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(
        f"{schemas.SILVER_SCHEMA}, sale_month string, currency string"
    ).parquet(f"{output_dir}/archive")


def describe_archive(archive: DataFrame) -> DataFrame:
    """Compute control totals for each partition."""
    return archive.groupBy("sale_month", "currency").agg(
        count("*").alias("sales"),
        F.sum(size("status_history")).alias("history_entries"),
        count_distinct("metadata.batch_id").alias("batches"),
        F.sum("financials.raw_amount").alias("total_amount"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def _with_partition_columns(silver: DataFrame) -> DataFrame:
    sale_date = history.first_date(col("status_history"), "CREATED").cast("date")
    sale_month = coalesce(date_format(sale_date, "yyyy-MM"), lit(UNDATED))
    return silver.withColumns(
        {"sale_month": sale_month, "currency": col("financials.currency")}
    )
