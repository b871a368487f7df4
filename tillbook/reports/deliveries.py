"""Line-level reconciliation and data quality reports for delivered CSV files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from tillbook.functions.text import trim
from tillbook.operators import validation
from tillbook.operators.validation import (
    LOGS,
    SALES,
    Source,
    validate_lines,
    is_valid,
    skip_headers,
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def line_accounting(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Count skipped, valid and rejected lines per file, and report whether the skipped line was the expected header."""
    is_first_line = col("line_no") == 1

    def classify_lines(lines: DataFrame, source: Source) -> DataFrame:
        is_header = col("line").isin(source.header, _BYTE_ORDER_MARK + source.header)
        validated = validate_lines(lines.withColumn("is_header", is_header), source)
        return validated.select("source", "file_name", "line_no", "reason", "is_header")

    return (
        classify_lines(sales_lines, SALES)
        .union(classify_lines(status_lines, LOGS))
        .groupBy("source", "file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(is_first_line).alias("skipped_lines"),
            count_if(~is_first_line & is_valid()).alias("valid_lines"),
            count_if(~is_first_line & ~is_valid()).alias("rejected_lines"),
            bool_or(is_first_line & col("is_header")).alias("header_ok"),
        )
    )


def reject_trend(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Return rejection counts and rates per source, delivery date and rule, with the previous day's count."""

    def label_failed_rules(lines: DataFrame, source: Source) -> DataFrame:
        validated = validate_lines(skip_headers(lines), source)
        return validated.select(
            "source", "drop_date", validation.rule_name().alias("rule")
        )

    previous_day_window = (
        Window.partitionBy("source", "rule")
        .orderBy(unix_date("drop_date"))
        .rangeBetween(-1, -1)
    )
    return (
        label_failed_rules(sales_lines, SALES)
        .union(label_failed_rules(status_lines, LOGS))
        .groupBy("source", "drop_date", "rule")
        .agg(count("*").alias("rejected_lines"))
        .withColumn(
            "checked_lines",
            F.sum("rejected_lines").over(Window.partitionBy("source", "drop_date")),
        )
        .where(col("rule").isNotNull())
        .withColumn("reject_share", col("rejected_lines") / col("checked_lines"))
        .withColumn(
            "previous_rejected",
            coalesce(F.sum("rejected_lines").over(previous_day_window), lit(0)),
        )
    )


def find_orphan_transactions(
    sales_lines: DataFrame, status_lines: DataFrame
) -> DataFrame:
    """Find transactions whose valid statuses are dropped from silver, with the cause: a rejected or missing sale."""
    parsed = validation.parse_lines(skip_headers(sales_lines), SALES)
    delivered_sales = (
        validation.validate_records(
            parsed.withColumn("sent_id", trim(col("transaction_id"))), SALES
        )
        .groupBy(col("sent_id").alias("transaction_id"))
        .agg(bool_or(is_valid()).alias("accepted"))
    )
    statuses = (
        validation.filter_valid(validate_lines(skip_headers(status_lines), LOGS))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("statuses"),
            F.min("status_date").alias("first_date"),
            F.max("status_date").alias("last_date"),
        )
    )
    cause = when(col("accepted").isNull(), "no_sale").when(
        ~col("accepted"), "sale_rejected"
    )
    return (
        statuses.join(delivered_sales, "transaction_id", "left")
        .select(
            "transaction_id",
            cause.alias("cause"),
            "statuses",
            "first_date",
            "last_date",
        )
        .where(col("cause").isNotNull())
    )


def statuses_across_drops(sales_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Count valid statuses per delivery date, broken down by when the matching sale was first delivered.

    Loading each day in isolation drops statuses whose sale arrived earlier or later; a merge retains them.
    """
    sales, statuses = (
        validation.filter_valid(validate_lines(skip_headers(lines), source))
        for lines, source in ((sales_lines, SALES), (status_lines, LOGS))
    )
    sale_drop_date = col("sold_on")
    drop_date = col("drop_date")
    conditions = {
        "same_day_sale": sale_drop_date == drop_date,
        "earlier_sale": sale_drop_date < drop_date,
        "later_sale": sale_drop_date > drop_date,
        "no_sale": sale_drop_date.isNull(),
    }
    return (
        statuses.groupBy("transaction_id", "drop_date")
        .count()
        .join(
            sales.groupBy("transaction_id").agg(F.min(drop_date).alias("sold_on")),
            "transaction_id",
            "left",
        )
        .groupBy(drop_date)
        .agg(
            F.sum("count").alias("statuses"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def find_duplicate_sales(sales_lines: DataFrame) -> DataFrame:
    """Find transactions with multiple valid lines, with the number of distinct versions and the line kept in silver."""
    versions = (
        validation.filter_valid(validate_lines(skip_headers(sales_lines), SALES))
        .groupBy(*SALES.fields)
        .agg(
            count("*").alias("copies"),
            F.min(struct("file_name", "line_no")).alias("place"),
        )
    )
    first_record = F.min(struct("place", "store_id", "amount"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            first_record["place"]["file_name"].alias("kept_file"),
            first_record["place"]["line_no"].alias("kept_line_no"),
            first_record["store_id"].alias("kept_store_id"),
            first_record["amount"].alias("kept_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(col("copies") > 1)
    )
