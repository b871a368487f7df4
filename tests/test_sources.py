import gzip
import tempfile
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, substring_index

from tests.support import make_df, collect_rows, collect_sorted
from tillbook.plans import marts
from tillbook.sources import storage, text_files
from tillbook.sources.versioned import BatchLog, KeyedTable
from tillbook.sources.warehouse import Warehouse


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 0}
    )
    long_file_lines = [
        "" if line_no % 9 == 0 else f"línea {line_no}" for line_no in range(1, 600)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/long.csv").write_bytes("\n".join(long_file_lines).encode())
    (tmp_path / "in/windows.csv").write_bytes(b"a\r\n\r\nb\rc\r\n")
    (tmp_path / "in/zipped.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    (tmp_path / "in/empty.csv").touch()

    lines_df = text_files.add_line_numbers(
        text_files.scan_lines(spark, str(tmp_path / "in")), str(tmp_path / "stored")
    )

    lines_by_file = {
        "long.csv": long_file_lines,
        "windows.csv": ["a", "", "b\rc"],
        "zipped.csv.gz": ["x", "y"],
    }
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert (
        sorted(
            collect_rows(
                lines_df.select(
                    substring_index("file_name", "/", -1), "line_no", "line"
                )
            )
        )
        == expected
    )


def test_batch_log_is_idempotent_per_version_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert collect_rows(log.read()) == []
    log.append(0, spark.range(2))
    log.append(0, spark.range(9))
    log.append(1, spark.range(5, 6))
    (tmp_path / "version=1/_SUCCESS").unlink()
    assert collect_sorted(log.read()) == [(0,), (1,)]
    log.append(1, spark.range(7, 8))
    assert collect_sorted(log.read()) == [(0,), (1,), (7,)]


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], first_snapshot=2)
    batches = [
        {"a": 1, "b": 2, None: 3},
        {"a": 0, None: 4},
        {"a": 5, "b": 0},
        {},
        {None: 0, "c": 6},
    ]
    expected = {}
    for version, batch in enumerate(batches):
        table.upsert(
            version,
            make_df(spark, list(batch.items()), schema),
            delete=col("value") == 0,
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert dict(collect_rows(table.read())) == expected
    assert table.snapshots.versions() == [1, 3]
    assert collect_rows(
        table.read(before=3, matching=make_df(spark, [(None,), ("b",)], "key string"))
    ) == [(None, 4)]


def test_keyed_table_rejects_out_of_order_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(5, spark.range(1))
    with pytest.raises(ValueError, match="too late"):
        table.upsert(3, spark.range(2))


def test_scratch_folder_is_created_under_checkpoint_dir_and_removed_on_failure(spark):
    parent_dir = f"{storage.get_checkpoint_dir(spark)}/tillbook"
    existing_dirs = set(storage.list_subdirs(spark, parent_dir))
    with pytest.raises(ZeroDivisionError), storage.scratch_folder(spark) as scratch_dir:
        assert set(storage.list_subdirs(spark, parent_dir)) - existing_dirs == {
            scratch_dir.removeprefix(f"{parent_dir}/")
        }
        raise ZeroDivisionError
    assert set(storage.list_subdirs(spark, parent_dir)) == existing_dirs


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert (
        storage.get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    assert (
        Path(storage.get_checkpoint_dir(make_stub_session("local[8]", {}))).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_stub_session("yarn", {}))


def test_seed_rates_overwrites_table_unless_file_is_malformed(spark, tmp_path):
    warehouse = Warehouse.private(spark)
    rates_file = tmp_path / "rates.csv"
    for rows in ("CLP,900\nARS,1000", "pen ,3.123456\nXXX,-1"):
        rates_file.write_text(f"currency,rate_to_usd\n{rows}\n")
        marts.seed_rates(warehouse, str(rates_file))
    rates_file.write_text("currency,rate_to_usd\nCLP,many\n")
    with pytest.raises(Py4JJavaError):
        marts.seed_rates(warehouse, str(rates_file))

    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_reopened")
    assert collect_sorted(reopened.table(marts.RATES)) == [
        ("XXX", Decimal(-1)),
        ("pen ", Decimal("3.123456")),
    ]
