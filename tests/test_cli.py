from tests import delivery
from tests.support import DEFINITIONS, diff_tables, run_sql, collect_sorted
from tillbook import cli
from tillbook.catalog import QUERIES
from tillbook.plans import marts
from tillbook.plans.refresh import GoldTable
from tillbook.plans.upsert import read_latest_merge
from tillbook.sources.tables import read_table, table_path
from tillbook.sources.warehouse import Warehouse


def run(command: str, **options) -> int:
    return cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_daily_load_commands_end_to_end(spark, tmp_path, capsys):
    sales_path, statuses_path, rates_path = delivery.write_files(tmp_path)
    warehouse_dir = tmp_path / "warehouse"
    assert run("seed-rates", rates=rates_path, warehouse=warehouse_dir) == 0
    assert (
        run(
            "ingest",
            sales=sales_path,
            statuses=statuses_path,
            output=tmp_path,
            batch_id="20260302000000",
        )
        == 0
    )
    assert run("load", silver=tmp_path / "silver", warehouse=warehouse_dir) == 0
    assert run("build-gold", warehouse=warehouse_dir) == 0
    assert run("test", warehouse=warehouse_dir) == cli.DATA_TESTS_FAILED
    warehouse = Warehouse(spark, str(warehouse_dir))
    assert collect_sorted(warehouse.table(marts.SALES_FACT)) == collect_sorted(
        delivery.GOLD
    )
    assert (
        run(
            "sql",
            warehouse=warehouse_dir,
            sql="SELECT transaction_id FROM int_sales_enriched WHERE is_refunded",
        )
        == 0
    )
    assert "|A2 " in capsys.readouterr().out

    reconcile_options = {
        "sales": sales_path,
        "statuses": statuses_path,
        "output": tmp_path,
        "warehouse": warehouse_dir,
    }
    assert run("reconcile", **reconcile_options) == 0
    warehouse.replace(marts.LANDING, warehouse.table(marts.LANDING).where("id != 'A2'"))
    marts.build_sales_fact(warehouse)
    assert run("reconcile", **reconcile_options) == cli.DATA_TESTS_FAILED


def test_gold_refresh_matches_full_rebuild_after_merge(spark, awkward_dir, tmp_path):
    tables = {
        "silver": "silver_sales",
        "sales_feed": "sales_feed",
        "status_feed": "status_feed",
    }
    inputs = {option: table_path(awkward_dir, name) for option, name in tables.items()}
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rates_df = warehouse.replace(
        marts.RATES, read_table(spark, awkward_dir, marts.RATES)
    )
    assert run("merge", **inputs, output=tmp_path / "out") == 0
    assert (
        run("merge", **inputs | {"silver": tmp_path / "out"}, output=tmp_path / "out")
        == 0
    )
    assert (
        run(
            "refresh-gold",
            **inputs,
            warehouse=warehouse.location,
            output=tmp_path / "gold",
            batch_id=1,
        )
        == 0
    )

    rebuilt_df = marts.build_sales_fact_from_silver(
        warehouse, read_latest_merge(spark, str(tmp_path / "out")).silver
    )
    assert collect_sorted(
        GoldTable(str(tmp_path / "gold"), rates_df).read()
    ) == collect_sorted(rebuilt_df)


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    assert (
        run("run", query="status_funnel", data=awkward_dir, output=tmp_path / "funnel")
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "funnel"))
    assert not diff_tables(
        output_df.toArrow(), run_sql(DEFINITIONS["status_funnel"], awkward_dir)
    )


def test_lists_all_queries_with_descriptions(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        description.endswith(".") for description in descriptions.values()
    )
