"""Entry points for running the streaming jobs on a data directory.

Each function processes all available input files and returns the current result. Pass the `output` of a
previous call to resume from its checkpoint; by default, a job starts from scratch in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.storage import make_temp_path
from tillbook.sources.tables import read_table, stream_table
from tillbook.streaming import files, joins, monitors, transactions
from tillbook.streaming.job import StreamJob


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming lines, write valid and rejected rows exactly once, and return counts per file."""
    return _run_stream_job(
        files.FileIngest, output, *_stream_csv_lines(spark, data_dir)
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into the nested silver table as lines arrive."""
    return _run_stream_job(
        files.SilverUpsert, output, *_stream_csv_lines(spark, data_dir)
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly totals of the sales records received from each store."""
    return _run_stream_job(
        monitors.HourlySales,
        output,
        _stream_sales_feed(spark, data_dir),
        _read_exchange_rates(spark, data_dir),
    )


def stream_reject_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the reject rate of both feeds over sliding one-hour windows."""
    return _run_stream_job(monitors.RejectRate, output, *_stream_feeds(spark, data_dir))


def stream_late_statuses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count on-time, late and future-dated statuses by event date."""
    return _run_stream_job(
        monitors.LateStatuses, output, _stream_status_feed(spark, data_dir)
    )


def stream_status_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once status feed into a log of unique events."""
    return _run_stream_job(
        transactions.StatusLog, output, _stream_status_feed(spark, data_dir)
    )


def stream_transaction_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each transaction's current status and lifecycle facts."""
    return _run_stream_job(
        transactions.Lifecycles, output, _stream_status_feed(spark, data_dir)
    )


def stream_stalled_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert for each transaction that is not completed or refunded within 48 hours."""
    return _run_stream_job(
        transactions.StalledTransactions, output, _stream_status_feed(spark, data_dir)
    )


def stream_retry_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of PENDING retries, a sign of stuck terminals."""
    return _run_stream_job(
        transactions.RetryBursts, output, _stream_status_feed(spark, data_dir)
    )


def stream_sale_completion_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each sales record to the completion events that arrive within one day."""
    return _run_stream_job(
        joins.CompletionJoin, output, *_stream_feeds(spark, data_dir)
    )


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the gold KPIs from the sales and status feeds."""
    return _run_stream_job(
        joins.GoldUpsert,
        output,
        *_stream_feeds(spark, data_dir),
        _read_exchange_rates(spark, data_dir)
    )


def _run_stream_job(
    job_cls: type[StreamJob], output: str | None, *inputs: DataFrame
) -> DataFrame:
    return (
        job_cls(
            *inputs, output or make_temp_path(inputs[0].sparkSession, job_cls.__name__)
        )
        .catch_up()
        .result()
    )


def _stream_csv_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name)
        for name in ("sales_csv_lines", "status_csv_lines")
    ]


def _stream_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_stream_sales_feed(spark, data_dir), _stream_status_feed(spark, data_dir)]


def _stream_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sales_feed")


def _stream_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "status_feed")


def _read_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ref_exchange_rates")
