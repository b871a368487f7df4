"""Test the daily load, from CSV ingestion to the gold layer and its data tests."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tests import delivery
from tests.support import collect_rows, collect_sorted
from tillbook import schemas
from tillbook.functions.times import utc_now
from tillbook.plans import ingest, marts, queries
from tillbook.plans.consolidation import Patience, consolidate
from tillbook.plans.daily_batches import DailyBatches
from tillbook.sources import storage
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def read_audit_lines(output_dir) -> list[str]:
    return sorted(
        line
        for file in (output_dir / "audit/lines").glob("part-*")
        for line in file.read_text().splitlines()
    )


def test_ingest_nests_sorted_histories_and_rerun_overwrites_silver_and_audit(
    spark, tmp_path
):
    sales_path, statuses_path, _ = delivery.write_files(tmp_path)
    output_dir = tmp_path / "out"
    started_at = utc_now().replace(microsecond=0)
    batch_id = ingest.ingest(spark, sales_path, statuses_path, str(output_dir))

    silver_df = spark.read.parquet(str(output_dir / "silver"))
    assert silver_df.schema == StructType.fromDDL(schemas.SILVER_SCHEMA)
    assert collect_sorted(
        silver_df.select(
            "id", "store", "financials.raw_amount", "status_history.status"
        )
    ) == [
        ("A1", "LIMA", 10.02, ["CREATED", "PENDING", "COMPLETED"]),
        ("A2", "LIMA", 30.0, ["CREATED", "COMPLETED", "REFUNDED", "REFUNDED"]),
        ("A3", "", 4500.0, ["CREATED"]),
        ("A6", "SALTA", 2500.0, []),
    ]
    [(processed_at, stored_batch_id)] = set(
        collect_rows(silver_df.select("metadata.*"))
    )
    assert stored_batch_id == batch_id
    assert (
        started_at
        <= datetime.strptime(batch_id, "%Y%m%d%H%M%S")
        <= processed_at
        <= utc_now()
    )
    assert read_audit_lines(output_dir) == delivery.AUDIT_LINES

    delivery.write(
        tmp_path / "sales.csv", "B0,first line,skipped,1,PEN\nB1,LIMA,tea,1,PEN\n"
    )
    ingest.ingest(spark, sales_path, statuses_path, str(output_dir), "again")
    assert collect_rows(
        ingest.read_silver(spark, str(output_dir)).select("id", "metadata.batch_id")
    ) == [("B1", "again")]
    assert read_audit_lines(output_dir) == delivery.AUDIT_LINES[:1]
    rejected_df = ingest.read_audit(spark, str(output_dir))
    assert collect_rows(rejected_df.select("line_no", "raw")) == [
        (10, "A3,SHIPPED,2026-03-01 09:00")
    ]


def test_ingest_orders_files_by_literal_name_and_reports_hidden_files(spark, tmp_path):
    files = {
        "sales.csv": "A,first",
        "sales[1].csv": "A,later",
        "a b.csv": "B,first",
        "a!+.csv": "B,later",
    }
    files |= dict.fromkeys(["_late.csv", "sub/.late.csv", "_SUCCESS"], "C,hidden")
    for name, sale in files.items():
        delivery.write(tmp_path / "sales" / name, f"header\n{sale},tea,1,PEN\n")
    ingest.ingest(
        spark,
        str(tmp_path / "sales"),
        delivery.write(tmp_path / "none.csv", "header\n"),
        str(tmp_path),
    )

    assert collect_sorted(
        ingest.read_silver(spark, str(tmp_path)).select("id", "store")
    ) == [("A", "first"), ("B", "first")]
    expected_audit_lines = [
        f"sales,{ingest.UNREAD_FILE},file:{tmp_path}/sales/{name}"
        for name in ("_late.csv", "sub/.late.csv")
    ]
    assert read_audit_lines(tmp_path) == expected_audit_lines


def test_audit_lists_rejected_records_without_writing_silver(spark, tmp_path):
    ingest.audit(spark, *delivery.write_files(tmp_path)[:2], str(tmp_path))
    assert (
        read_audit_lines(tmp_path) == delivery.AUDIT_LINES
        and not (tmp_path / "silver").exists()
    )


def test_oversized_status_history_raises_with_sale_id_before_writing_silver(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.tillbook.longestHistory": 50})
    sales_path, statuses_path, _ = delivery.write_files(tmp_path)
    delivery.write(
        tmp_path / "statuses.csv", delivery.STATUSES + "A6,PENDING,2026-03-02\n" * 51
    )
    with pytest.raises(ValueError, match="Sale A6 has 51 statuses"):
        ingest.ingest(spark, sales_path, statuses_path, str(tmp_path))
    assert not (tmp_path / "silver").exists()


def test_daily_load_retries_stage_and_keeps_gold_when_data_test_fails(
    spark, tmp_path, monkeypatch
):
    sales_path, statuses_path, rates_path = delivery.write_files(tmp_path)
    warehouse = Warehouse.private(spark)
    load_landing = marts.load_landing
    attempts = []

    def fail_after_first_write(*args):
        attempts.append(load_landing(*args))
        if len(attempts) == 1:
            raise OSError("made-up outage")

    monkeypatch.setattr(marts, "load_landing", fail_after_first_write)
    marts.seed_rates(warehouse, rates_path)
    result = consolidate(
        warehouse,
        sales_path,
        statuses_path,
        str(tmp_path / "out"),
        patience=Patience(retry_delay=0),
    )

    assert len(attempts) == 2
    assert collect_rows(result.gold) == delivery.GOLD
    assert collect_rows(marts.build_sales_metrics(warehouse)) == delivery.LOCAL_REVENUE
    assert collect_rows(
        warehouse.table(marts.ENRICHED).where("is_refunded").select("transaction_id")
    ) == [("A2",)]
    assert result.tests.report.count() == 18 and not result.tests.passed
    assert collect_rows(result.tests.report.where("NOT passed")) == [
        ("fct_sales", "sale_date", "not_null", 1, False)
    ]


def test_daily_load_fails_fast_without_rates(spark, tmp_path):
    sales_path, statuses_path, _ = delivery.write_files(tmp_path)
    with pytest.raises(LookupError, match="seed them first"):
        consolidate(
            Warehouse.private(spark), sales_path, statuses_path, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_retry_policy_raises_after_three_retries():
    attempts = []

    def failing_stage():
        attempts.append(1)
        raise OSError("made-up outage")

    with pytest.raises(OSError):
        Patience(retry_delay=0).attempt(failing_stage)
    assert len(attempts) == 4


def test_waiting_for_incomplete_table_times_out(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(TimeoutError):
        storage.await_complete(spark, str(tmp_path), timeout=0.1, poll=0.02)


def test_landing_json_round_trips_to_silver_values(spark, awkward_dir):
    def parse_timestamps(fields: dict) -> dict:
        return fields | {
            key: datetime.fromisoformat(fields[key])
            for key in {"date", "processed_at"} & set(fields)
        }

    silver_by_id = {
        row[0]: row
        for row in collect_rows(read_table(spark, awkward_dir, "silver_sales"))
    }
    for (
        sale_id,
        store,
        *json_strings,
        amount,
        currency,
        entry_count,
        last_date,
        processed_at,
        batch_id,
    ) in collect_rows(queries.warehouse_load_job(spark, awkward_dir)):
        financials, history, metadata = (
            json.loads(text, object_hook=parse_timestamps) for text in json_strings
        )
        assert (sale_id, store, financials, history, metadata) == silver_by_id.pop(
            sale_id
        )
        assert (amount, currency, processed_at, batch_id) == (
            *financials.values(),
            *metadata.values(),
        )
        assert (entry_count, last_date) == (
            len(history),
            max((entry["date"] for entry in history), default=None),
        )
    assert not silver_by_id


def test_daily_batches_resume_after_failure_and_rerun_overwrites_one_partition(
    spark, tmp_path, monkeypatch
):
    first_day, second_day, third_day = (date(2026, 3, day) for day in (2, 3, 5))
    for day in (first_day, second_day):
        delivery.write(tmp_path / f"sales/drop_date={day}/a.csv", delivery.SALES)
    for day in (first_day, third_day):
        delivery.write(tmp_path / f"statuses/drop_date={day}/a.csv", delivery.STATUSES)
    batches = DailyBatches(
        spark, *(str(tmp_path / name) for name in ("sales", "statuses", "out"))
    )

    def simulate_outage(*args):
        raise OSError("made-up outage between the data and its ledger entry")

    batches.run([first_day])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batches, "_count", simulate_outage)
        batches.catch_up()
    assert batches.catch_up() == [second_day, third_day]
    expected_counts = [
        ("20260302000000", 4, 8, 1, 5, 1),
        ("20260303000000", 4, 0, 4, 4, 0),
        ("20260305000000", 0, 0, 0, 1, 9),
    ]
    assert collect_sorted(batches.finished()) == expected_counts

    first_day_files = set(tmp_path.glob("out/*/batch_id=20260302000000/*"))
    delivery.write(tmp_path / f"sales/drop_date={second_day}/a.csv", "only a header\n")
    batches.run([second_day])
    assert collect_sorted(batches.finished()) == [
        expected_counts[0],
        ("20260303000000", 0, 0, 0, 0, 0),
        expected_counts[2],
    ]
    assert set(tmp_path.glob("out/*/batch_id=20260302000000/*")) == first_day_files
    assert batches.silver().count() == 4 and batches.catch_up() == []
