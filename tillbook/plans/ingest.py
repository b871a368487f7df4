"""Ingest the stores' CSV files into the silver layer and write an audit of rejected lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, posexplode_outer, when

from tillbook import schemas
from tillbook.operators import validation
from tillbook.operators.silver import build_silver, default_batch_id, build_metadata
from tillbook.operators.validation import (
    LOGS,
    SALES,
    Source,
    validate_lines,
    skip_headers,
    filter_valid,
)
from tillbook.session import run_concurrently
from tillbook.sources import storage, text_files

UNREAD_FILE = "Unread file: its name starts with an underscore or a dot"


@dataclass(frozen=True)
class CheckedDrop:
    """The validated data lines of a batch, each either parsed into typed columns or tagged with a reject reason."""

    sales: DataFrame
    statuses: DataFrame

    @classmethod
    def of_lines(cls, sales_lines: DataFrame, status_lines: DataFrame) -> "CheckedDrop":
        return cls(
            validate_lines(skip_headers(sales_lines), SALES),
            validate_lines(skip_headers(status_lines), LOGS),
        )

    def silver(self, batch_id: str | None = None) -> DataFrame:
        return build_silver(
            filter_valid(self.sales),
            filter_valid(self.statuses),
            build_metadata(batch_id or default_batch_id()),
        )

    def rejects(self) -> DataFrame:
        return validation.filter_rejected(self.sales).unionByName(
            validation.filter_rejected(self.statuses)
        )


@contextmanager
def checked_files(
    spark: SparkSession,
    sales_path: str | list[str],
    status_path: str | list[str],
    unused: Sequence[str] = ("sku",),
    **per_file: Column,
) -> Iterator[CheckedDrop]:
    """Read and validate the CSV files once, for reuse by all writes inside the `with` block.

    The `unused` fields are validated and then dropped. `per_file` adds columns derived from `file_name`.
    Files that Spark treats as hidden are not read; each is reported as a single reject with line number 0.
    """

    def read_source(path: str | list[str], source: Source, temp_dir: str) -> DataFrame:
        validated = validate_lines(text_files.scan_lines(spark, path), source).drop(
            *unused
        )
        lines, hidden_files = run_concurrently(
            spark,
            lambda: skip_headers(
                text_files.add_line_numbers(
                    validated, f"{temp_dir}/{source.name}", **per_file
                )
            ),
            lambda: text_files.list_hidden_files(spark, path),
        )
        if not hidden_files:
            return lines
        reject_cols = {
            "line_no": lit(0),
            "source": lit(source.name),
            "reason": lit(UNREAD_FILE),
            "raw": lit(""),
        }
        file_rejects = spark.createDataFrame(
            pa.table({"file_name": hidden_files})
        ).withColumns(reject_cols | per_file)
        return lines.unionByName(file_rejects, allowMissingColumns=True)

    with storage.scratch_folder(spark) as scratch:
        readers = partial(read_source, sales_path, SALES, scratch), partial(
            read_source, status_path, LOGS, scratch
        )
        yield CheckedDrop(*run_concurrently(spark, *readers))


def ingest(
    spark: SparkSession,
    sales_path: str,
    status_path: str,
    output: str,
    batch_id: str | None = None,
) -> str:
    """Ingest the files, overwriting `output/silver` and `output/audit`. Invalid lines never fail the job.

    Returns the batch id, which defaults to the UTC time as yyyyMMddHHmmss.
    """
    batch_id = batch_id or default_batch_id()
    with checked_files(spark, sales_path, status_path) as validated:
        run_concurrently(
            spark,
            lambda: storage.write_table(
                validated.silver(batch_id), silver_path(output)
            ),
            lambda: write_audit(validated.rejects(), output),
        )
    return batch_id


def audit(spark: SparkSession, sales_path: str, status_path: str, output: str) -> None:
    """Validate a batch without loading it, overwriting only `output/audit`."""
    with checked_files(
        spark, sales_path, status_path, unused=(*SALES.fields, *LOGS.fields)
    ) as validated:
        write_audit(validated.rejects(), output)


def write_audit(rejects: DataFrame, output: str) -> None:
    """Write the rejects as a table, and as headerless text for manual review."""
    audit_rows = rejects.select("source", "reason", "raw", "file_name", "line_no")
    audit_table = storage.write_table(audit_rows, f"{output}/audit/table")
    with_audit_line(audit_table).select("audit_line").write.mode("overwrite").text(
        f"{output}/audit/lines"
    )


def with_audit_line(rejects: DataFrame) -> DataFrame:
    """Add `audit_line` as unquoted `source,reason,raw` text. The raw line is omitted for single-value errors."""
    is_line_error = (col("reason") == validation.PARSE_ERROR) | col(
        "reason"
    ).startswith(validation.MISSING_FIELD.format(""))
    detail = when(is_line_error, col("raw")).when(
        col("reason") == UNREAD_FILE, col("file_name")
    )
    return rejects.withColumn(
        "audit_line", concat_ws(",", "source", "reason", detail.otherwise(""))
    )


def silver_path(output: str) -> str:
    return f"{output}/silver"


def read_silver(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER_SCHEMA).parquet(silver_path(output))


def read_audit(spark: SparkSession, output: str) -> DataFrame:
    return with_audit_line(
        spark.read.schema(validation.REJECTED_LINES_SCHEMA).parquet(
            f"{output}/audit/table"
        )
    )


def explode_history(silver: DataFrame) -> DataFrame:
    """Flatten silver to one row per history entry, numbered from 1. An empty history yields one row at position 0."""
    return silver.select(
        "*", posexplode_outer("status_history").alias("index", "entry")
    ).select(
        "id",
        coalesce(col("index") + 1, lit(0)).alias("position"),
        "store",
        "financials.*",
        "entry.status",
        col("entry.date").alias("status_date"),
        "metadata.batch_id",
    )
