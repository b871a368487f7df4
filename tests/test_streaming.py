"""Streaming results match batch results regardless of input order, micro-batch boundaries and restarts."""

import itertools
import os
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, delivery
from tests.support import (
    DEFINITIONS,
    make_arrow_table,
    diff_tables,
    run_sql,
    collect_rows,
    collect_sorted,
)
from tillbook import schemas
from tillbook.catalog import STREAMS
from tillbook.sources.tables import read_table, stream_table
from tillbook.sources.text_files import stream_lines
from tillbook.sources.versioned import BatchLog
from tillbook.streaming import files, joins, monitors, state
from tillbook.streaming.job import StreamJob


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_between_output_writes(
    spark, tmp_path, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(state, "MOST_VALUES", 4)
    tables = awkward.tables()
    data_dir = tmp_path / "data"
    original_append = BatchLog.append
    write_counter = itertools.count()

    def write_part_and_run(part: int):
        awkward.write_tables(data_dir, tables, range(part, part + 1))
        return STREAMS[name](spark, str(data_dir), str(tmp_path / "output"))

    def crash_after_one_write(*args):
        if next(write_counter) == 0:
            original_append(*args)
        raise OSError("made-up outage")

    write_part_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(BatchLog, "append", crash_after_one_write)
        write_part_and_run(1)
    result = write_part_and_run(2)

    expected = run_sql(DEFINITIONS[name], data_dir)
    assert len(expected) > 0
    assert not diff_tables(result.toArrow(), expected)


def test_silver_upsert_handles_out_of_order_files(spark, tmp_path, as_if_large):
    def catch_up() -> files.SilverUpsert:
        lines = (
            stream_lines(spark, str(tmp_path / folder))
            for folder in ("sales", "statuses")
        )
        return files.SilverUpsert(*lines, str(tmp_path / "output")).catch_up()

    delivery.write(tmp_path / "statuses/a.csv", delivery.STATUSES)
    delivery.write(tmp_path / "sales/b.csv", "header\nA1,TACNA,tea,1,PEN\n")
    assert collect_rows(catch_up().result().select("id", "store", "entries")) == [
        ("A1", "TACNA", 3)
    ]

    delivery.write(tmp_path / "sales/a.csv", delivery.SALES)
    job = catch_up()
    expected = [("A1", "LIMA", 3), ("A2", "LIMA", 4), ("A3", "", 1), ("A6", "SALTA", 0)]
    assert collect_sorted(job.result().select("id", "store", "entries")) == expected
    assert sorted(collect_rows(job.ingest.rejects().select("source", "line_no"))) == [
        ("logs", 10),
        *(("sales", line_no) for line_no in (6, 7, 8, 10)),
    ]


def test_alerts_are_raised_and_retracted_as_periods_update(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.tillbook.bytesPerTrigger": 1})
    feeds = (
        stream_table(spark, awkward_dir, name) for name in ("sales_feed", "status_feed")
    )
    job = monitors.RejectRate(*feeds, str(tmp_path)).catch_up()
    assert job.periods.changes.versions() == list(range(awkward.NUM_PARTS))
    assert (
        collect_sorted(job.alerts.read())
        == collect_sorted(job.result().where("alert"))
        != []
    )


def test_late_and_early_records_are_written_to_side_output_once(
    spark, awkward_dir, tmp_path
):
    job = monitors.LateStatuses(
        stream_table(spark, awkward_dir, "status_feed"), str(tmp_path)
    ).catch_up()
    expected_sql = f"""
        SELECT record_id, received_at, transaction_id, status_name, status_date FROM ({DEFINITIONS["feed_statuses"]})
        WHERE received_at NOT BETWEEN status_date - INTERVAL 1 DAY AND status_date + INTERVAL 1 DAY
    """
    assert not diff_tables(
        job.untimely.read().drop("timing").toArrow(), run_sql(expected_sql, awkward_dir)
    )


def test_invalid_records_are_quarantined_without_deduplication(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.tillbook.bytesPerTrigger": 1})
    feeds = (
        stream_table(spark, awkward_dir, name) for name in ("sales_feed", "status_feed")
    )
    job = joins.GoldUpsert(
        *feeds, read_table(spark, awkward_dir, "ref_exchange_rates"), str(tmp_path)
    ).catch_up()
    invalid = " UNION ALL ".join(
        f"SELECT record_id, reason FROM ({DEFINITIONS[feed]}) WHERE reason IS NOT NULL"
        for feed in ("checked_sales_feed", "checked_status_feed")
    )
    assert not diff_tables(
        job.quarantine.read().select("record_id", "reason").toArrow(),
        run_sql(invalid, awkward_dir),
    )
    assert not diff_tables(
        job.result().toArrow(), run_sql(DEFINITIONS["stream_gold_upsert"], awkward_dir)
    )


def write_day(folder: Path, day: int) -> None:
    """Write one day of synthetic data: 50 sales whose final status arrives a day later."""
    now = datetime(2026, 1, 1 + day)
    ids = range(50 * day, 50 * day + 50)
    sales = [(f"T{sale_id}", "LIMA", "tea", "5", "PEN") for sale_id in ids]
    id_lags = {"CREATED": 0, "PENDING": 0, "COMPLETED": 50}
    statuses = [
        (f"T{sale_id - lag}", status, now.isoformat())
        for sale_id in ids
        for status, lag in id_lags.items()
    ]
    for source, records in {"sales": sales, "status": statuses}.items():
        feed = [
            (1000 * day + index, now, *record) for index, record in enumerate(records)
        ]
        lines = [
            (str(day), line_no, None, ",".join(record))
            for line_no, record in enumerate(records, 2)
        ]
        for name, rows in {
            f"{source}_feed": feed,
            f"{source}_csv_lines": lines,
        }.items():
            (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
                file := folder / f"{name}.parquet/{day}.parquet",
            )
            os.utime(file, (now.timestamp(), now.timestamp()))


def count_records_read(spark, after_stage_id: int) -> tuple[int, int]:
    """Return the number of records read from files after the given stage, and the latest stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_desc = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    stages = []
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > after_stage_id
        and len(stages) < 100
    ):
        stages.append(stage)
    return sum(stage.inputRecords() for stage in stages), stages[0].stageId()


@pytest.mark.parametrize(
    "name",
    [
        "stream_status_dedup",
        "stream_hourly_sales",
        "stream_late_statuses",
        "stream_retry_bursts",
        "stream_sale_completion_join",
        "stream_silver_upsert",
        "stream_gold_upsert",
    ],
)
def test_records_read_per_batch_do_not_grow_with_history(
    spark, awkward_dir, tmp_path, monkeypatch, configure, name
):
    configure({"spark.tillbook.bytesPerTrigger": 1, "spark.sql.shuffle.partitions": 1})
    days = int(os.environ.get("TEST_STREAM_DAYS", "6"))
    for day in range(days):
        write_day(tmp_path, day)
    shutil.copytree(
        f"{awkward_dir}/ref_exchange_rates.parquet",
        tmp_path / "ref_exchange_rates.parquet",
    )
    original_start, reads = StreamJob.start, [(0, -1)]

    def start_with_read_metrics(job: StreamJob, every: None = None):
        write_batch = job.write_batch
        job.write_batch = lambda *args: (
            write_batch(*args),
            reads.append(count_records_read(spark, reads[-1][1])),
        )
        return original_start(job, every)

    monkeypatch.setattr(StreamJob, "start", start_with_read_metrics)
    STREAMS[name](spark, str(tmp_path))
    _, _, *steady_state = (record_count for record_count, _ in reads[-days:])
    # Compare pairs of batches, since sales and statuses may arrive in alternating batches. Gold gains one group per
    # day, which a batch may read; a scan that grew with the record count would add at least 50 per day.
    assert len(reads) > days and 0 < sum(steady_state[-2:]) <= sum(
        steady_state[:2]
    ) + 4 * len(steady_state), steady_state
