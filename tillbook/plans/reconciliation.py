"""Reconcile sales counts and amounts per currency across the source files, silver and gold."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.functions import money
from tillbook.operators.validation import deduplicate_sales_lines
from tillbook.plans.ingest import read_silver
from tillbook.plans.marts import SALES_FACT
from tillbook.sources.warehouse import Warehouse


def reconcile(valid_sales: DataFrame, output: str, warehouse: Warehouse) -> DataFrame:
    """Reconcile a load's valid sales lines against its silver table in `output` and its published gold table.

    The expected duplicates are computed from the source lines, not inferred from the difference between
    the source and silver, so a record missing from silver shows up as an imbalance.
    """
    silver = read_silver(warehouse.spark, output)
    gold = warehouse.table(SALES_FACT)
    lines = valid_sales.select(
        "transaction_id", "file_name", "line_no", "currency", "amount"
    )
    deduplicated = deduplicate_sales_lines(lines).withColumn("sign", lit(-1))
    lines = lines.withColumn("sign", lit(1))
    silver_sales = silver.select(
        "financials.*", lit(1).alias("sign")
    ).withColumnRenamed("raw_amount", "amount")
    gold_totals = gold.groupBy("currency").agg(
        F.sum("total_transactions").alias("gold_transactions"),
        F.sum(when(col("sale_date").isNull(), col("total_transactions"))).alias(
            "undated_transactions"
        ),
        money.to_unrounded_double(money.total(money.of(col("total_sales_usd")))).alias(
            "gold_usd"
        ),
    )
    layer_totals = (
        _totals_by_currency(lines, "valid_sales", "valid_amount"),
        _totals_by_currency(
            lines.unionByName(deduplicated), "dropped_sales", "dropped_amount"
        ),
        _totals_by_currency(silver_sales, "silver_count", "silver_amount"),
        gold_totals,
    )
    report = reduce(
        lambda left, right: left.join(right, "currency", "left"), layer_totals
    )
    is_balanced = (col("valid_sales") == col("dropped_sales") + col("silver_count")) & (
        col("silver_count") == col("gold_transactions")
    )
    return report.fillna(
        0, [name for name in report.columns if name != "gold_usd"]
    ).withColumn("balanced", is_balanced)


def _totals_by_currency(sales: DataFrame, count_col: str, amount_col: str) -> DataFrame:
    total = money.total(money.of(col("sign") * col("amount")))
    return sales.groupBy("currency").agg(
        F.sum("sign").alias(count_col),
        money.to_unrounded_double(total).alias(amount_col),
    )
