"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import definitions
from tillbook.schemas import TABLE_SCHEMAS

DEFINITIONS = definitions.load()


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_sorted(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    return sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=repr)


def collect_with_shuffle_count(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a query and return its rows and the total number of shuffle records written."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = collect_rows(query())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return rows, sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(DEFINITIONS[name], data_dir).to_pandas()


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first mismatch, or return an empty string. Ignores row order and floating-point error."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} instead of {schemas[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if not all(map(_values_match, actual_row, expected_row)):
            return f"{actual_row} instead of {expected_row}, among {len(actual)} rows for {len(expected)}"
    return (
        ""
        if len(actual) == len(expected)
        else f"{len(actual)} rows instead of {len(expected)}"
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return repr(exact_values), [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
