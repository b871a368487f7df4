"""Reprocess quarantined sales lines after correcting minor formatting errors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, translate, when

from tillbook.functions.text import trim
from tillbook.operators import validation
from tillbook.operators.matching import semi_join
from tillbook.operators.validation import SALES, is_valid
from tillbook.session import run_concurrently
from tillbook.sources.storage import materialize, write_table

_DECIMAL_COMMA = r"\A([0-9]++),([0-9]{1,2})\z"
_LINE_KEYS = ["file_name", "line_no"]


def revalidate_rejects(quarantined: DataFrame) -> DataFrame:
    """Revalidate rejected lines after uppercasing the currency and converting decimal commas to points."""
    parsed = validation.parse_lines(
        quarantined.select(*_LINE_KEYS, col("raw").alias("line")), SALES
    )
    corrected = parsed.withColumns(
        {
            "currency": translate("currency", ascii_lowercase, ascii_uppercase),
            "amount": regexp_replace(trim(col("amount")), _DECIMAL_COMMA, "$1.$2"),
        }
    )
    return validation.validate_records(corrected, SALES).withColumnRenamed(
        "line", "raw"
    )


def replay_rejects(validated_sales: DataFrame, output: str) -> DataFrame:
    """Write recovered sales to `output/recovered` and all remaining rejects to `output/quarantine`.

    A corrected line stays quarantined as a duplicate if its transaction already has a valid line or an
    earlier corrected one. Returns every rejected line with its `outcome`, read back from storage.
    """
    validated = materialize(
        validated_sales.select(*_LINE_KEYS, "reason", "raw", "transaction_id")
    )
    revalidated = materialize(revalidate_rejects(validation.filter_rejected(validated)))

    corrected = revalidated.where(is_valid()).select("transaction_id", *_LINE_KEYS)
    loaded_ids = semi_join(
        validated.where(is_valid()).select("transaction_id"),
        corrected.select("transaction_id"),
    )
    recovered = validation.deduplicate_sales_lines(corrected).join(
        loaded_ids.distinct(), "transaction_id", "left_anti"
    )
    outcome = (
        when(col("won"), "recovered")
        .when(is_valid(), "duplicate")
        .otherwise("rejected")
    )
    classified = materialize(
        revalidated.join(
            recovered.select(*_LINE_KEYS, lit(True).alias("won")), _LINE_KEYS, "left"
        )
        .withColumn("outcome", outcome)
        .drop("won")
    )

    is_recovered = col("outcome") == "recovered"
    recovered_sales, quarantined = run_concurrently(
        classified.sparkSession,
        lambda: write_table(
            classified.where(is_recovered).select(*_LINE_KEYS, *SALES.fields),
            f"{output}/recovered",
        ),
        lambda: write_table(classified.where(~is_recovered), f"{output}/quarantine"),
    )
    return quarantined.unionByName(
        recovered_sales.withColumn("outcome", lit("recovered")),
        allowMissingColumns=True,
    )
