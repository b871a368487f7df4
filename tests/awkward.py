"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic.

The data is skewed: one ID, one store and one amount each account for about a third of the rows. Timestamps are
coarse-grained, so ties and exact boundary values are common, and some fall in Santiago's daylight saving time gap.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillbook.schemas import (
    CURRENCIES,
    SALES_FIELDS,
    STATUS_FIELDS,
    STATUSES,
    TABLE_SCHEMAS,
)

NUM_PARTS = 3

STORES = [
    "WEB",
    "WEB",
    "WEB",
    "",
    "north",
    "North",
    'Ñandú, "sur"',
    "back\\room",
    "\N{GRINNING FACE}",
]
AMOUNTS = [
    4.0,
    4.0,
    4.0,
    4.0,
    12.0,
    0.37,
    19.99,
    1.0185,
    250.0,
    99_000.5,
    1e-3,
    123_456_789.25,
]
INVALID_AMOUNTS = [
    "0",
    "-3",
    "",
    "7d",
    "nan",
    "inf",
    "1E400",
    "1e-400",
    "12,50",
    "3,5",
    "1,234",
    "1_0",
    "٣",
    "0x10",
]
EDGE_CASE_AMOUNTS = ["+5", ".5", "5.", "1.2E+03", "004"]
INVALID_DATES = [
    "2026-02-30",
    "2026-01-05T24:00",
    "2026-1-5",
    "20260105",
    "2026-01-05Z",
    "0000-01-01",
    "soon",
    "",
]
EDGE_CASE_DATES = [
    "1970-01-01",
    "1969-12-31T23:59:59.5",
    "2062-01-01 07Z",
    "2025-09-07T00:30:00-04:00",
]
RATES = {"CLP": "800", "PEN": "3.7", "ARS": "0", "BRL": "-5"}
PADDING = [" ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x85"]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 18, 120, 120.000001, 1800, 3600, 86_400, 172_800, 700_000)
]


class _DataGenerator(random.Random):
    def rarely(self, default, *alternatives):
        return self.choice(alternatives) if self.random() < 0.08 else default

    def dirty(self, text: str) -> str | None:
        padding = self.choice(PADDING)
        return self.rarely(
            text, padding + text, text + padding, text.lower(), padding, None
        )

    def transaction(self, *hot_keys: str) -> str:
        return (
            self.choice(hot_keys) if self.random() < 0.33 else f"T{self.randrange(120)}"
        )

    def arrival(self) -> datetime:
        return datetime(2026, 1, 24) + timedelta(
            days=self.randrange(5), minutes=30 * self.randrange(8)
        )

    def sale(self) -> list:
        amount = self.rarely(
            self.rarely(str(self.choice(AMOUNTS)), *EDGE_CASE_AMOUNTS), *INVALID_AMOUNTS
        )
        currency = self.rarely(self.choice(CURRENCIES), "USD", "pen")
        sku = f"K{self.randrange(self.choice([2, 40]))}"
        return [
            self.dirty(field)
            for field in (
                self.transaction("T7"),
                self.choice(STORES),
                sku,
                amount,
                currency,
            )
        ]

    def status(self, arrival_time: datetime) -> list:
        event_time = arrival_time - self.choice(DELAYS) * self.rarely(1, -1)
        date_str = event_time.isoformat(self.choice("T ")) + self.choice(
            ["Z", "", "-03:00"]
        )
        date_str = self.rarely(
            date_str,
            *INVALID_DATES,
            *EDGE_CASE_DATES,
            f"{event_time:%Y-%m-%dT%H:%M:%S}.1234567",
        )
        status_name = self.rarely(self.choice([*STATUSES, "PENDING"]), "LOST")
        return [
            self.dirty(field)
            for field in (self.transaction("T7", "NO-SALE"), status_name, date_str)
        ]

    def lines(self, prefix: str, header: tuple, records: list[list]) -> list[tuple]:
        files = [
            ["\N{BYTE ORDER MARK}" + ",".join(header)],
            [",".join(header)],
            [],
            [",".join(header)],
        ]
        for fields in records:
            cells = [
                (
                    _quote_csv_field(field or "")
                    if set(field or "") & set(',"')
                    else field or ""
                )
                for field in fields
            ]
            line = ",".join(cells)
            malformed_lines = [
                "",
                " ",
                line + ",extra",
                cells[0],
                '"' + line.replace('"', ""),
                f"# {line}",
                ",".join(header),
            ]
            self.choice(files).append(
                self.rarely(
                    line,
                    *malformed_lines,
                    f"{line}\r",
                    f"a\n{line}",
                    line.replace(",", ";"),
                )
            )
        files[0] += [f"{line},{'x' * 131_072}", f"{line},{'x' * 131_073}"]
        files.append([",".join(header)])
        return [
            (
                f"{prefix} {'ñ' * file_index}.csv",
                line_number,
                date(2026, 2, 2 + file_index * 2 // 3),
                line,
            )
            for file_index, file in enumerate(files)
            for line_number, line in enumerate(file, 1)
        ]

    def feed(self, count: int, make_record) -> list[tuple]:
        arrivals = [self.arrival() for _ in range(count)]
        rows = [
            (index, arrival, *make_record(arrival))
            for index, arrival in enumerate(arrivals)
        ]
        return rows + self.choices(rows, k=count // 10) + rows[:3] * (count // 10)

    def history(self) -> list[dict]:
        day_offset = self.choice(
            [0, 0, 0, 84, 85, self.randrange(125), self.randrange(125)]
        )
        start = datetime(2025, 9, 7) + timedelta(
            days=day_offset, minutes=self.choice([0, 2, 4, 30, 1140])
        )
        statuses = ["CREATED"] * self.rarely(1, 0) + self.choices(
            STATUSES, [1, 4, 4, 2], k=self.randrange(5)
        )
        delays = [timedelta(0)] + [
            self.choice(DELAYS) * self.rarely(1, -1) for _ in statuses
        ]
        entries = [
            {"status": status, "date": start + delay}
            for status, delay in zip(statuses, delays)
        ]
        return sorted(
            self.sample(entries, len(entries)), key=lambda entry: entry["date"]
        )

    def stored_sale(self, index: int) -> tuple:
        financials = {
            "raw_amount": self.choice(AMOUNTS),
            "currency": self.choice(CURRENCIES),
        }
        metadata = {
            "processed_at": datetime(2025, 9, 7, 0, 30, 0, index),
            "batch_id": f"2025090700300{index % 4}",
        }
        return f"T{index}", self.choice(STORES), financials, self.history(), metadata

    def landed_sale(self) -> tuple:
        _, store, financials, history, metadata = self.stored_sale(self.randrange(10))
        financials["raw_amount"] = self.rarely(
            financials["raw_amount"], 0, -4, "12.5", "s/d", None, [1], True
        )
        financials["currency"] = self.rarely(
            financials["currency"], "USD", "BRL", "EUR", "CLP ", "", None
        )
        overrides = [
            {"status": None},
            {"date": None},
            {"date": "soon"},
            {"status": "created"},
            {"note": "}"},
        ]
        raw_history = [entry | self.rarely({}, *overrides) for entry in history]
        if self.random() < 0.33:
            raw_history = (
                "["
                + "\n ".join(
                    str(entry).replace(")", ", tzinfo=<UTC>)") for entry in history
                )
                + "]"
            )
            raw_history = self.rarely(raw_history, raw_history[:-9], "lost")
        json_fields = map(self.json_text, (financials, raw_history, metadata))
        return (
            self.rarely(self.transaction("T7"), None, ""),
            self.rarely(store, None),
            *json_fields,
        )

    def json_text(self, value: object) -> str | None:
        text = json.dumps(value, default=str, indent=self.rarely(None, 1))
        return self.rarely(
            text, None, "", "null", "{}", text[:-1], text[:-9], text + "]", text * 2
        )


def _quote_csv_field(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _DataGenerator(seed)
    raw_sales = [generator.landed_sale() for _ in range(250)]
    rates = [
        None,
        Decimal(0),
        Decimal(-1),
        Decimal("3.7"),
        Decimal(800),
        Decimal("912.345678"),
    ]
    rate_dates = [
        None,
        date(2025, 9, 8),
        date(2025, 10, 1),
        date(2025, 11, 30),
        date(2025, 12, 1),
    ]
    rows_by_table = {
        "sales_csv_lines": generator.lines(
            "sales", SALES_FIELDS, [generator.sale() for _ in range(220)]
        ),
        "status_csv_lines": generator.lines(
            "status",
            STATUS_FIELDS,
            [generator.status(generator.arrival()) for _ in range(600)],
        ),
        "sales_feed": generator.feed(220, lambda arrival: generator.sale()),
        "status_feed": generator.feed(700, generator.status),
        "silver_sales": [generator.stored_sale(index) for index in range(60, 460)],
        "raw_sales": raw_sales + raw_sales[:20] + [(None,) * 5],
        "ref_exchange_rates": [
            (currency, Decimal(rate)) for currency, rate in RATES.items()
        ],
        "exchange_rate_history": [
            (
                index,
                generator.choice(["CLP", "PEN", "pen", None]),
                generator.choice(rate_dates),
                generator.choice(rates),
            )
            for index in range(80)
        ],
    }
    return {
        name: generator.sample(rows, len(rows)) for name, rows in rows_by_table.items()
    }


def write_tables(
    folder: Path, rows_by_table: dict[str, list[tuple]], parts: range = range(NUM_PARTS)
) -> None:
    """Write the given Parquet part files for every table. All reference exchange rates go in part 0."""
    for name, schema in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        num_parts = 1 if name == "ref_exchange_rates" else NUM_PARTS
        for part in parts:
            part_rows = [
                row
                for index, row in enumerate(rows_by_table.get(name, []))
                if index % num_parts == part
            ]
            pq.write_table(
                make_arrow_table(part_rows, schema),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
