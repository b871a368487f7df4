"""Sales domain constants and explicit schemas for all input tables."""

# Currencies supported by the retail chain.
CURRENCIES = ("CLP", "PEN", "ARS")

# Order statuses in lifecycle order, which also breaks ties between equal dates.
STATUSES = ("CREATED", "PENDING", "COMPLETED", "REFUNDED")

# Columns of the sales and status CSV files, in positional order.
SALES_FIELDS = ("transaction_id", "store_id", "sku", "amount", "currency")
STATUS_FIELDS = ("transaction_id", "status_name", "status_date")

LINES_SCHEMA = "file_name string, line_no bigint, drop_date date, line string"

RECORD_SCHEMA = "record_id bigint, received_at timestamp_ntz"
SALES_FEED_SCHEMA = f"{RECORD_SCHEMA}, transaction_id string, store_id string, sku string, amount string, currency string"
STATUS_FEED_SCHEMA = (
    f"{RECORD_SCHEMA}, transaction_id string, status_name string, status_date string"
)

EVENTS_SCHEMA = "transaction_id string, status_name string, status_date timestamp_ntz"

FINANCIALS_TYPE = "struct<raw_amount: double, currency: string>"
STATUS_HISTORY_TYPE = "array<struct<status: string, date: timestamp_ntz>>"
METADATA_TYPE = "struct<processed_at: timestamp_ntz, batch_id: string>"

SILVER_SCHEMA = f"id string, store string, financials {FINANCIALS_TYPE}, status_history {STATUS_HISTORY_TYPE}, metadata {METADATA_TYPE}"

LANDING_SCHEMA = (
    "id string, store string, financials string, status_history string, metadata string"
)

RATES_SCHEMA = "currency string, rate_to_usd decimal(18,6)"

RATE_HISTORY_SCHEMA = (
    "revision_id bigint, currency string, valid_from date, rate_to_usd decimal(18,6)"
)

TABLE_SCHEMAS = {
    "sales_csv_lines": LINES_SCHEMA,
    "status_csv_lines": LINES_SCHEMA,
    "sales_feed": SALES_FEED_SCHEMA,
    "status_feed": STATUS_FEED_SCHEMA,
    "silver_sales": SILVER_SCHEMA,
    "raw_sales": LANDING_SCHEMA,
    "ref_exchange_rates": RATES_SCHEMA,
    "exchange_rate_history": RATE_HISTORY_SCHEMA,
}
