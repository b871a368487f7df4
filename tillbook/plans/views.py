"""Spark SQL definitions of the staged and enriched sales views, since a catalog can only persist views as SQL.

They use the same regex patterns and return the same rows as `staging.stage_sales` and `staging.enrich_sales`, and can be
queried without Tillbook installed.
"""

from itertools import chain

from tillbook.functions import history, text, times
from tillbook.functions.text import sql_literal

_STRICT_JSON_OPTIONS_SQL = "map({})".format(
    ", ".join(map(sql_literal, chain.from_iterable(text.STRICT_JSON_OPTIONS.items())))
)


def staged_sales_sql(landing_table: str) -> str:
    financials = _parse_json_sql(
        "financials",
        "struct<raw_amount: string, currency: string>",
        '{"currency":"?"}',
        ".currency",
    )
    metadata = _parse_json_sql(
        "metadata",
        "struct<processed_at: string, batch_id: string>",
        '{"batch_id":"?"}',
        ".batch_id",
    )
    return f"""
        SELECT id AS transaction_id, store AS store_id,
            CASE WHEN amount RLIKE {sql_literal(text.DECIMAL_PATTERN)}
                AND abs(try_cast(amount AS double)) < double('inf') THEN try_cast(amount AS double) END AS raw_amount,
            price.currency, {_parse_timestamp_sql("run.processed_at", times.LENIENT_TIMESTAMP_PATTERN)} AS processed_at, run.batch_id,
            status_history
        FROM (
            SELECT *, {_trim_sql("price.raw_amount")} AS amount
            FROM (SELECT id, store, status_history, {financials} AS price, {metadata} AS run FROM {landing_table})
        )
    """


def enriched_sales_sql(staged_view: str) -> str:
    """Build the query that enriches staged sales with metrics from their status history.

    Metrics are partially aggregated per ID before the shuffle. The REBALANCE hint lets Spark split a hot key in the join.
    """
    is_python_repr = "status_history RLIKE " + sql_literal(r'\A\s*+"')
    repr_history = _parse_json_sql("status_history", "string", '"?"', "")
    json_history = _parse_json_sql(
        "status_history",
        "array<struct<status: string, date: string>>",
        '[{"date":"?"}]',
        ".date",
    )
    json_date = _parse_timestamp_sql("entry.date", times.ISO_TIMESTAMP_PATTERN)
    repr_status = f"get(regexp_extract_all(entry, {sql_literal(history.REPR_STATUS_PATTERN)}, 2), 0)"
    repr_date = f"try_cast(regexp_replace(entry, {sql_literal(history.REPR_DATE_PATTERN)}, '$1-$2-$3 $4:$5') AS timestamp_ntz)"
    return f"""
        WITH documents AS (
            SELECT transaction_id, CASE WHEN {is_python_repr} THEN {repr_history} END AS printed, {json_history} AS written
            FROM {staged_view}
        ), entries AS (
            SELECT transaction_id, inline_outer(
                CASE WHEN printed RLIKE {sql_literal(history.REPR_LIST_PATTERN)} THEN transform(
                    regexp_extract_all(printed, {sql_literal(history.REPR_ENTRY_PATTERN)}, 0),
                    entry -> named_struct('status', {repr_status}, 'date', {repr_date})
                ) ELSE transform(
                    written, entry -> named_struct('status', entry.status, 'date', {json_date})
                ) END
            )
            FROM documents
        ), facts AS (
            SELECT /*+ REBALANCE */ transaction_id,
                min(date) FILTER (WHERE status = 'CREATED') AS created_at,
                min(date) FILTER (WHERE status = 'COMPLETED') AS completed_at,
                bool_or(status = 'REFUNDED') AS refunded
            FROM entries GROUP BY transaction_id
        )
        SELECT transaction_id, store_id, raw_amount, currency, processed_at, batch_id, created_at, completed_at,
            double(round(((completed_at - created_at) DIV INTERVAL '0.000001' SECOND) / {times.HOUR}.0, 2))
                AS conversion_time_hours,
            coalesce(refunded, false) AS is_refunded
        FROM {staged_view} LEFT JOIN facts USING (transaction_id)
    """


def _parse_json_sql(
    column: str, schema: str, sentinel_template: str, field_path: str
) -> str:
    """Build the SQL equivalent of `text.parse_json`.

    `sentinel_template` is JSON matching `schema`, with a "?" placeholder for the checksum at `field_path`.
    """
    prefix, suffix = sentinel_template.split("?")
    checksum = f"string(xxhash64({column}))"
    wrapped_json = f"concat('[', {column}, {sql_literal(',' + prefix)}, {checksum}, {sql_literal(suffix + ']')})"
    validated = f"CASE WHEN contains(string(get(pair, 1){field_path}), {checksum}) THEN get(pair, 0) END"
    return f"transform(array(from_json({wrapped_json}, 'array<{schema}>', {_STRICT_JSON_OPTIONS_SQL})), pair -> {validated})[0]"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {sql_literal(text.WHITE_SPACE)})"


def _parse_timestamp_sql(expr: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({_trim_sql(expr)}, {sql_literal(pattern)}, 0) AS timestamp_ntz)"
