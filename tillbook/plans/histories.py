"""Status history tables: entries recovered from the landing table, and validity intervals from the status feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, posexplode, struct, when

from tillbook.operators import staging
from tillbook.operators.ordered import OrderedGroups
from tillbook.schemas import STATUS_FIELDS, STATUSES
from tillbook.sources.storage import write_table


def repair_histories(landing: DataFrame, output: str) -> DataFrame:
    """Parse each stored history once and return one row per entry, with its 1-based position.

    Rows with an unparseable history are quarantined, with their raw text, in `output/histories/state=unreadable`.
    """
    is_parsed = col("entries").isNotNull()
    parsed = staging.parse_histories(landing).select(
        "id",
        "entries",
        "repaired",
        when(~is_parsed, struct(*landing.columns)).alias("landed"),
        when(is_parsed, "readable").otherwise("unreadable").alias("state"),
    )
    return (
        write_table(parsed, f"{output}/histories", "state")
        .where(col("state") == "readable")
        .select("id", "repaired", posexplode("entries").alias("index", "entry"))
        .select(
            col("id").alias("transaction_id"),
            (col("index") + 1).alias("position"),
            "entry.status",
            col("entry.date").alias("status_date"),
            "repaired",
        )
    )


def build_status_intervals(statuses: DataFrame) -> DataFrame:
    """Build SCD Type 2 status intervals per transaction, merging consecutive events with the same status."""
    status = col("status_name")
    events = statuses.select(*STATUS_FIELDS).distinct()
    events = events.withColumn("stage", array_position(lit(list(STATUSES)), status))
    return (
        OrderedGroups.of(events, ["transaction_id"], ["status_date", "stage"])
        .lag("previous", status)
        .where(~status.eqNullSafe(col("previous")))
        .row_number("version")
        .lead("valid_to", col("status_date"))
        .rows()
        .select(
            "transaction_id",
            "version",
            "status_name",
            col("status_date").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )
