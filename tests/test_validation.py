"""Test validation rules and their precedence on synthetic lines."""

from datetime import datetime

from tests.support import make_df, collect_rows
from tillbook.operators.validation import (
    LOGS,
    MAX_FIELD_LENGTH,
    SALES,
    check_feed,
    validate_lines,
)
from tillbook.schemas import SALES_FEED_SCHEMA


def run_line_checks(spark, lines, source, *columns) -> list[tuple]:
    return collect_rows(
        validate_lines(
            make_df(spark, [(line,) for line in lines], "line string"), source
        ).select(*columns)
    )


def test_sale_reject_reason_is_first_failed_rule(spark):
    reasons = {
        "": "CSV parse error: ",
        "A,S,K\r,1,CLP": "CSV parse error: ",
        "A,S,K,1,CLP," + "ñ" * (MAX_FIELD_LENGTH + 1): "CSV parse error: ",
        "A,S,K,1,CLP," + "ñ" * MAX_FIELD_LENGTH: None,
        "\t,S,,x,EUR": "Missing required field: transaction_id",
        "A,S": "Missing required field: sku",
        "A,S,K": "Invalid currency: ",
        "A,S,K,x, clp": "Invalid currency:  clp",
        "A,S,K, nan,PEN": "Financial anomaly: could not convert string to float: ' nan'",
        "A,S,K,,PEN": "Financial anomaly: could not convert string to float: ''",
        "A,S,K,-0.0,ARS": "Financial anomaly: Amount debe ser positivo",
    }
    assert run_line_checks(spark, reasons, SALES, "reason") == [
        (reason,) for reason in reasons.values()
    ]


def test_status_reject_reason_is_first_failed_rule(spark):
    reasons = {
        ",,": "Missing required field: transaction_id",
        "A": "Missing required field: status_name",
        "A,LOST, ": "Missing required field: status_date",
        "A,created ,never": "Invalid status: created ",
        "A,CREATED, 2026-02-30": "Invalid date:  2026-02-30",
    }
    assert run_line_checks(spark, reasons, LOGS, "reason") == [
        (reason,) for reason in reasons.values()
    ]


def test_valid_lines_are_trimmed_and_cast_and_only_rejects_keep_raw_text(spark):
    lines = [' A ,,"K, ""big""",\t1.5e2 , PEN,extra', "A,S,K,0,PEN"]
    assert run_line_checks(spark, lines, SALES, "raw", *SALES.fields) == [
        (None, "A", "", 'K, "big"', 150.0, "PEN"),
        ("A,S,K,0,PEN", None, None, None, None, None),
    ]
    assert run_line_checks(
        spark, ["A, PENDING,2026-03-01 10:00-04:00"], LOGS, *LOGS.fields
    ) == [("A", "PENDING", datetime(2026, 3, 1, 10))]


def test_rejected_feed_record_preserves_raw_fields(spark):
    feed = make_df(
        spark,
        [(1, datetime(2026, 3, 1), " A", None, "K", "5", None)],
        SALES_FEED_SCHEMA,
    )
    assert collect_rows(
        check_feed(feed, SALES).select("record_id", "reason", "raw")
    ) == [(1, "Invalid currency: ", '{"transaction_id":" A","sku":"K","amount":"5"}')]
