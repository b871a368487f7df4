"""Synthetic input files for one daily batch, with hand-calculated expected results."""

from datetime import date
from pathlib import Path

SALES = """\
transaction_id,store_id,sku,amount,currency
A1,LIMA,tea,10.02,PEN
A2,LIMA,rice,30,PEN
A2,CUSCO,rice,999,PEN
A3,,salt,4500,CLP
A4,SALTA,,100,ARS
A5,SALTA,oil,free,ARS

A6,SALTA,oil,2500,ARS
A7,SALTA,oil,-1,ARS
"""

STATUSES = """\
transaction_id,status_name,status_date
A1,COMPLETED,2026-03-02T09:00:18Z
A1,PENDING,2026-03-02T09:00:18Z
A1,CREATED,2026-03-02T09:00:00-05:00
A2,CREATED,2026-03-02T23:00:00Z
A2,COMPLETED,2026-03-03T01:00:00Z
A2,REFUNDED,2026-03-04
A2,REFUNDED,2026-03-04
A3,CREATED,2026-03-01 08:00
A3,SHIPPED,2026-03-01 09:00
A4,CREATED,2026-03-02T10:00:00Z
"""

RATES = "currency,rate_to_usd\nPEN,4\nCLP,900\nARS,1000\n"

AUDIT_LINES = [
    "logs,Invalid status: SHIPPED,",
    "sales,CSV parse error: ,",
    "sales,Financial anomaly: Amount debe ser positivo,",
    "sales,Financial anomaly: could not convert string to float: 'free',",
    "sales,Missing required field: sku,A4,SALTA,,100,ARS",
]

# Lima's revenue (10.005 USD) and mean duration (1.005 hours) are both exact rounding ties.
GOLD = [
    ("SALTA", None, "ARS", 1, 2.5, None, 0.0, 2.5),
    ("LIMA", date(2026, 3, 2), "PEN", 2, 10.01, 1.01, 50.0, 5.0),
    ("", date(2026, 3, 1), "CLP", 1, 5.0, None, 0.0, 5.0),
]

LOCAL_REVENUE = [
    ("", "CLP", 1, 4500.0),
    ("SALTA", "ARS", 1, 2500.0),
    ("LIMA", "PEN", 2, 40.02),
]


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def write_files(folder: Path) -> tuple[str, str, str]:
    """Write the sales, status and exchange rate CSV files and return their paths."""
    files = {"sales.csv": SALES, "statuses.csv": STATUSES, "rates.csv": RATES}
    return tuple(write(folder / name, text) for name, text in files.items())
