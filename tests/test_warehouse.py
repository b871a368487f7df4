"""Test staging and warehouse persistence across sessions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    DEFINITIONS,
    diff_tables,
    make_df,
    run_sql,
    collect_rows,
    collect_sorted,
)
from tillbook import schemas
from tillbook.operators import staging
from tillbook.plans import dictionary, histories, marts
from tillbook.sources.tables import create_warehouse
from tillbook.sources.warehouse import TableDescription, Warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a new session by opening the same location under a database name that is not yet in the catalog."""
    return Warehouse(
        warehouse.spark, warehouse.location, f"{warehouse.database}_reopened"
    )


def test_staging_ignores_utc_offsets_and_nulls_malformed_json(spark):
    timestamps = [
        f"2025-08-01 00:10:39{offset}"
        for offset in ("+00", "-0400", " +05:30", "Z", " UTC", "+soon")
    ]
    # All documents except the last are deliberately malformed.
    price = '{"raw_amount":5,"currency":"CLP"}'
    prices = [
        f"{price},null] junk",
        f"{price},{price}]",
        f"{price}]",
        f"{price} x",
        price[:-1],
        f" {price}\n",
    ]
    rows = [
        (str(i), "S", prices[i], None, f'{{"processed_at": "{ts}"}}')
        for i, ts in enumerate(timestamps)
    ]
    expected = [(None, None, datetime(2025, 8, 1, 0, 10, 39))] * 5 + [
        (5.0, "CLP", None)
    ]

    warehouse = Warehouse.private(spark)
    landing = warehouse.replace(
        marts.LANDING, make_df(spark, rows, schemas.LANDING_SCHEMA)
    )
    marts.create_views(warehouse)
    for staged in (staging.stage_sales(landing), warehouse.table(marts.STAGED)):
        assert (
            collect_rows(
                staged.orderBy("transaction_id").select(
                    "raw_amount", "currency", "processed_at"
                )
            )
            == expected
        )


def test_rows_with_unparseable_histories_are_quarantined_unchanged(spark, tmp_path):
    raw_histories = {"cut": '[{"status"', "empty": "[]", "null": None}
    rows = [(key, "S", "{}", history, None) for key, history in raw_histories.items()]
    assert (
        collect_rows(
            histories.repair_histories(
                make_df(spark, rows, schemas.LANDING_SCHEMA), str(tmp_path)
            )
        )
        == []
    )
    quarantined = spark.read.parquet(str(tmp_path / "histories/state=unreadable"))
    assert collect_sorted(quarantined.select("landed.*")) == [rows[0], rows[2]]


def test_reopened_warehouse_restores_views_and_stays_isolated(spark, awkward_dir):
    warehouse = create_warehouse(spark, awkward_dir, marts.LANDING)
    other = Warehouse.private(spark)
    other.replace(
        marts.LANDING, make_df(spark, [("only",) * 5], schemas.LANDING_SCHEMA)
    )
    for wh in (warehouse, other):
        marts.create_views(wh)
    database = reopen_warehouse(warehouse).database
    for name in (marts.STAGED, marts.ENRICHED):
        assert not diff_tables(
            spark.sql(f"FROM {database}.{name}").toArrow(),
            run_sql(DEFINITIONS[name], awkward_dir),
        )
        assert other.table(name).count() == 1


def test_table_stays_readable_until_next_version_is_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    original_df = warehouse.replace("gold", spark.range(2))
    warehouse.describe(
        "gold", TableDescription("It's \\ ${described}.", {"id": "A number."})
    )
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error("made-up outage")).otherwise(col("id"))
    )
    with pytest.raises(Exception, match="made-up outage"):
        warehouse.replace("gold", failing_df.toDF("id"))
    warehouse.publish("gold")
    warehouse.stage("gold", spark.range(5))
    reopened = reopen_warehouse(warehouse)
    assert reopened.table("gold").count() == 2
    reopened.publish("gold")
    reopened.publish("gold")
    assert (warehouse.table("gold").count(), original_df.count()) == (5, 2)
    assert (
        spark.catalog.getTable(reopened.qualified("gold")).description
        == "It's \\ ${described}."
    )


def test_data_dictionary_covers_all_columns_and_persists_after_rebuild(
    spark, awkward_dir
):
    warehouse = create_warehouse(spark, awkward_dir, marts.LANDING, marts.RATES)
    marts.stage_gold(warehouse)
    marts.publish_gold(warehouse)
    entries = dictionary.build_data_dictionary(warehouse).toArrow().to_pandas()
    marts.build_sales_fact(warehouse)
    reopened = reopen_warehouse(warehouse)

    assert (
        len(entries) == 36
        and sum(len(tests.split(",")) for tests in entries["tests"] if tests) == 17
    )
    for name, group in entries.sort_values("position").groupby("relation"):
        expected = run_sql(
            DEFINITIONS.get(name) or DEFINITIONS.get(f"{name}_job") or f"FROM {name}",
            awkward_dir,
        )
        assert list(group["column_name"]) == expected.column_names and set(
            group["row_count"]
        ) == {len(expected)}
        assert list(group["null_rows"]) == [
            column.null_count for column in expected.columns
        ]
        assert list(group["column_description"]) == [
            field.metadata["comment"] for field in reopened.table(name).schema
        ]
        assert group["column_description"].is_unique and all(
            group["column_description"]
        )
        assert all(group["relation_description"])
