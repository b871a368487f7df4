"""Command-line interface for running jobs manually or from a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillbook import catalog, schemas
from tillbook.operators.silver import default_batch_id
from tillbook.operators.validation import filter_valid
from tillbook.plans import archive, dictionary, ingest, marts, upsert
from tillbook.plans.backfill import backfill
from tillbook.plans.consolidation import Patience, consolidate
from tillbook.plans.daily_batches import DailyBatches
from tillbook.plans.data_tests import Verdict, run_data_tests
from tillbook.plans.reconciliation import reconcile
from tillbook.plans.refresh import IncrementalGold
from tillbook.session import build_session
from tillbook.sources.storage import materialize
from tillbook.sources.warehouse import Warehouse

DATA_TESTS_FAILED = 3

_ARGUMENTS = {
    "sales": {"help": "file, folder or pattern of the sales CSV files"},
    "statuses": {"help": "file, folder or pattern of the status CSV files"},
    "rates": {"help": "CSV file with the columns currency,rate_to_usd"},
    "silver": {"help": "folder of a silver table, or the output folder of a merge"},
    "sales_feed": {"help": "Parquet file or folder of sales records"},
    "status_feed": {"help": "Parquet file or folder of status records"},
    "sql": {"help": "a Spark SQL query over the warehouse's tables and views"},
    "warehouse": {"help": "folder of the warehouse's tables"},
    "data": {"help": "folder of the input tables, each as NAME.parquet"},
    "output": {"help": "folder to write to"},
    "batch_id": {"help": "the run's id, as yyyyMMddHHmmss"},
    "day": {
        "help": "run just this day, as YYYY-MM-DD, even if it is finished",
        "type": date.fromisoformat,
    },
    "month": {"help": "rewrite just this month, as YYYY-MM or 'undated'"},
    "retry_delay": {
        "help": "seconds to wait before a failed stage is tried again",
        "type": float,
    },
    "query": {
        "help": "one of the names that `list` prints",
        "choices": catalog.QUERIES,
        "metavar": "NAME",
    },
    "stream": {
        "help": "one of the stream_ names that `list` prints",
        "choices": catalog.STREAMS,
        "metavar": "NAME",
    },
}


def _seed_rates(rates: str, warehouse: str) -> None:
    """Load the exchange rates into the warehouse."""
    marts.seed_rates(_open(warehouse), rates).show()


def _consolidate(
    sales: str,
    statuses: str,
    output: str,
    warehouse: str,
    batch_id: str | None = None,
    retry_delay: float = Patience.retry_delay,
) -> int:
    """Run the full daily pipeline, from CSV files to tested gold tables."""
    retry_policy = Patience(retry_delay=retry_delay)
    return _report_test_results(
        consolidate(
            _open(warehouse), sales, statuses, output, batch_id, retry_policy
        ).tests
    )


def _ingest(
    sales: str, statuses: str, output: str, batch_id: str | None = None
) -> None:
    """Ingest CSV files into silver and write an audit of the rejected lines."""
    print(
        "Wrote batch", ingest.ingest(build_session(), sales, statuses, output, batch_id)
    )


def _audit(sales: str, statuses: str, output: str) -> None:
    """Validate the input files and write the audit without loading them."""
    ingest.audit(build_session(), sales, statuses, output)


def _load(silver: str, warehouse: str) -> None:
    """Overwrite the warehouse's landing table with a silver table."""
    marts.load_landing(_open(warehouse), _open_silver(silver)[0])


def _build_gold(warehouse: str) -> None:
    """Rebuild both gold tables from the landing table."""
    wh = _open(warehouse)
    marts.stage_gold(wh)
    marts.publish_gold(wh)


def _test(warehouse: str) -> int:
    """Run the data tests on the warehouse."""
    return _report_test_results(run_data_tests(_open(warehouse)))


def _document(warehouse: str) -> None:
    """Add descriptions to the warehouse's tables and views, and write its data dictionary."""
    dictionary.build_data_dictionary(_open(warehouse)).orderBy(
        "relation", "position"
    ).show(100)


def _sql(warehouse: str, sql: str) -> None:
    """Run a SQL query against the warehouse and print the first rows."""
    wh = _open(warehouse)
    previous_database = wh.spark.catalog.currentDatabase()
    wh.spark.catalog.setCurrentDatabase(wh.database)
    try:
        wh.spark.sql(sql).show(truncate=False)
    finally:
        wh.spark.catalog.setCurrentDatabase(previous_database)


def _reconcile(sales: str, statuses: str, output: str, warehouse: str) -> int:
    """Reconcile a completed load across source files, silver and gold to detect missing sales."""
    wh = _open(warehouse)
    with ingest.checked_files(wh.spark, sales, statuses) as validated:
        report = materialize(reconcile(filter_valid(validated.sales), output, wh))
    report.show()
    return 0 if report.where("NOT balanced").isEmpty() else DATA_TESTS_FAILED


def _daily_batches(
    sales: str, statuses: str, output: str, day: date | None = None
) -> None:
    """Ingest each pending drop_date=YYYY-MM-DD partition as a separate batch."""
    batches = DailyBatches(build_session(), sales, statuses, output)
    if day:
        batches.run([day])
    else:
        batches.catch_up()
    batches.finished().orderBy("batch_id", ascending=False).show()


def _merge(
    silver: str,
    sales_feed: str,
    status_feed: str,
    output: str,
    batch_id: str | None = None,
) -> None:
    """Upsert both feeds into the next version of silver. The output directory may be the same as the input."""
    silver_df, pending_df = _open_silver(silver)
    upsert.merge_feeds(
        silver_df,
        *_read_feeds(sales_feed, status_feed),
        output,
        batch_id or default_batch_id(),
        pending_df,
    )


def _backfill(
    silver: str, warehouse: str, output: str, batch_id: str | None = None
) -> None:
    """Backfill sales found only in the warehouse's landing table into the next version of silver."""
    silver_df, pending_df = _open_silver(silver)
    backfill(
        silver_df,
        _open(warehouse).table(marts.LANDING),
        output,
        batch_id or default_batch_id(),
        pending_df,
    )


def _refresh_gold(
    silver: str,
    sales_feed: str,
    status_feed: str,
    warehouse: str,
    output: str,
    batch_id: str,
) -> None:
    """Incrementally refresh the gold groups affected by merging the feeds. Only the initial build reads silver."""
    gold = IncrementalGold(output, _open(warehouse).table(marts.RATES))
    if not gold.is_built():
        gold.build(*_open_silver(silver))
    gold.refresh(*_read_feeds(sales_feed, status_feed), batch_id)
    gold.restatements(int(batch_id)).show()


def _archive(silver: str, output: str, month: str | None = None) -> None:
    """Archive silver, partitioned by sale month and currency."""
    if month:
        archive.rewrite_month(_open_silver(silver)[0], output, month)
    else:
        archive.write_archive(_open_silver(silver)[0], output)


def _list() -> None:
    """List the built-in queries."""
    for name, query in catalog.QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _run(query: str, data: str, output: str | None = None) -> None:
    """Run a built-in query. Write the result to a new directory, or print the first rows if no output is given."""
    result = catalog.QUERIES[query](build_session(), data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _follow(stream: str, data: str, output: str) -> None:
    """Run a streaming job on the files that arrived since its last run with the same output directory."""
    catalog.STREAMS[stream](build_session(), data, output)


_COMMANDS = {
    "seed-rates": _seed_rates,
    "consolidate": _consolidate,
    "ingest": _ingest,
    "audit": _audit,
    "load": _load,
    "build-gold": _build_gold,
    "test": _test,
    "document": _document,
    "sql": _sql,
    "reconcile": _reconcile,
    "daily-batches": _daily_batches,
    "merge": _merge,
    "backfill": _backfill,
    "refresh-gold": _refresh_gold,
    "archive": _archive,
    "list": _list,
    "run": _run,
    "follow": _follow,
}


def _open(warehouse: str) -> Warehouse:
    return Warehouse(build_session(), warehouse)


def _read(path: str, schema: str) -> DataFrame:
    return build_session().read.schema(schema).parquet(path)


def _open_silver(path: str) -> tuple[DataFrame, DataFrame | None]:
    """Read the latest merged silver version and its pending statuses, falling back to a plain silver table."""
    merge = upsert.read_latest_merge(build_session(), path)
    return (
        (merge.silver.drop("change"), merge.waiting)
        if merge
        else (_read(path, schemas.SILVER_SCHEMA), None)
    )


def _read_feeds(sales_feed: str, status_feed: str) -> tuple[DataFrame, DataFrame]:
    return _read(sales_feed, schemas.SALES_FEED_SCHEMA), _read(
        status_feed, schemas.STATUS_FEED_SCHEMA
    )


def _report_test_results(result: Verdict) -> int:
    result.report.orderBy("passed", "model", "column_name", "test").show(
        100, truncate=False
    )
    return 0 if result.passed else DATA_TESTS_FAILED


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run a command. Each command's options are derived from its handler's signature."""
    parser = argparse.ArgumentParser("tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                option,
                required=required,
                default=argparse.SUPPRESS,
                **_ARGUMENTS[parameter.name],
            )
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    return _COMMANDS[args.pop("command")](**args) or 0
