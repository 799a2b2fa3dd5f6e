"""Random raw tables for tests: each cell is sampled independently from a few edge-case values, or is null.

This produces combinations of ties, duplicates, orphan records and boundary values absent from real sales samples.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RECEIPTS = [-(2**63), *range(-2, 150), 2**63 - 1]
_ITEMS = [-1, 0, *range(8, 22), 2**63 - 1]
_RECEIPTS_WITH_LINES = _RECEIPTS[:-20] + _RECEIPTS[-5:]
_ITEMS_SOLD = _ITEMS + [8, 9, 10] * 3
_PERSON_IDS = [-1, *range(12)]
_CODES = [0, 1, 2, 3, 4]
_MOVEMENTS = [1, 1, 2, 2, 91, 92, 7]
_SEQUENCES = [-1, 0, 1, 2, 10]
_NAMES = [
    "",
    " ",
    "a",
    "B",
    "b ",
    'x,"y"\n\\',
    "～",
    "\U0001f375",
    "Velmo Oat Latte Large",
]
_QUANTITIES = ["0", "1", "1", "-1", "0.001", "7", "30", "150", "-2.5"]
_AMOUNTS = ["0", "0.01", "-0.01", "-0.50", "5", "5", "12.30", "999.99"]
_PRICES = ["0", "-0.004", "-0.005", "0.005", "1.25", "5", "5.015", "12.3", "-7"]
_SECONDS = [
    -86_401,
    -61,
    -1,
    0,
    18,
    3_599,
    3_600,
    10_800,
    12_600,
    14_400,
    43_200,
    86_399,
    86_400,
    90_061,
    360_000,
]

# Covers a year boundary, a leap day, both DST transitions in the shop's time zone, and the sales window boundaries.
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-06-30",
    "2024-10-27",
    "2025-03-30",
    "2025-05-02",
    "2025-05-31",
]
_DAYS += [
    "2025-06-01",
    "2025-06-02",
    "2025-06-23",
    "2025-06-24",
    "2025-06-30",
    "2025-07-01",
    "2025-07-02",
]
_EXTRACT_DATES = [
    "2025-05-30",
    "2025-05-31",
    "2025-06-01",
    "2025-06-03",
    "2025-06-29",
    "2025-06-30",
]
_CLOCK_TIMES = [
    "00:00:00",
    "02:59:59.5",
    "03:00:00",
    "03:30:00",
    "04:00:00",
    "04:00:18",
    "23:59:59.499999",
]

_BUSINESS_DAYS = _DAYS * 3 + [f"{day} 23:59:59.5" for day in _DAYS]
_TIMESTAMPS = [f"{day} {time}" for day in _DAYS for time in _CLOCK_TIMES]
_PAYLOADS = [
    f"{day} 00:00:00,{seconds},1,{total},{sequence}"
    for day in (*_DAYS, "2025-02-30")
    for seconds in ("", -1, 90_061)
    for total in ("", "-0.005", "5", "1,5", "x")
    for sequence in ("", *_SEQUENCES)
]
_STOCK = (_ITEMS, _QUANTITIES, _QUANTITIES, _QUANTITIES, [11, 11, 11, 12], [3, 3, 3, 4])

# Maps each table to its row count and the candidate values for each column, in schema order.
_TABLES = {
    "pos_creditcardstypes": (6, (_CODES, _NAMES)),
    "pos_document_feed": (
        200,
        (range(-5, 900), ["2025-07-01", "2025-07-02"], _RECEIPTS, _PAYLOADS),
    ),
    "pos_documentlines": (
        600,
        (_RECEIPTS_WITH_LINES, _ITEMS_SOLD, _NAMES, _QUANTITIES, _AMOUNTS),
    ),
    "pos_documents": (
        130,
        (_RECEIPTS, _BUSINESS_DAYS, _SECONDS, _CODES, _PRICES, _SEQUENCES),
    ),
    "pos_employees": (12, (_PERSON_IDS, _NAMES)),
    "pos_employeesattendance": (
        500,
        (_PERSON_IDS, _BUSINESS_DAYS, _SECONDS, _MOVEMENTS, *[_CODES] * 4, _SEQUENCES),
    ),
    "pos_fact_attendance_event": (
        500,
        (_PERSON_IDS, _NAMES, _MOVEMENTS, _TIMESTAMPS, _SEQUENCES),
    ),
    "pos_inventory": (50, _STOCK),
    "pos_inventory_nightly": (250, (_EXTRACT_DATES, *_STOCK)),
    "pos_items": (14, (_ITEMS, _NAMES, _CODES, _PRICES, _PRICES)),
    "pos_itemtypes": (6, (_CODES, _NAMES)),
    "pos_receiptlines": (350, (_RECEIPTS, _CODES, _CODES, ["2", "2", " 2", "02", ""])),
    "pos_split_payments": (300, (_RECEIPTS, [1, 1, 3], _AMOUNTS)),
    "pos_cash_receipts": (40, (_RECEIPTS, [1, 2], _DAYS, _AMOUNTS)),
    "pos_dailypossum": (60, (range(-5, 90), [1, 2], _DAYS, _AMOUNTS)),
}

# The source guarantees that the first column of these tables is unique and non-null, and extract_date is non-null.
_KEYED_TABLES = ("pos_document_feed", "pos_documents", "pos_items", "pos_dailypossum")
_NEVER_NULL = "extract_date"


def write_random_tables(
    schema_dir: str, target_dir: Path, seed: int, null_fraction: float = 0.1
) -> str:
    """Write random data for every raw table, using the schema of the matching table in ``schema_dir``."""
    rng = random.Random(seed)
    for table, (n_rows, domains) in _TABLES.items():
        schema = pq.read_schema(Path(schema_dir, f"{table}.parquet"))
        columns = []
        for name, values in zip(schema.names, domains, strict=True):
            null_prob = 0 if name == _NEVER_NULL else null_fraction
            columns.append(
                [
                    None if rng.random() < null_prob else str(rng.choice(values))
                    for _ in range(n_rows)
                ]
            )
        if table in _KEYED_TABLES:
            columns[0] = list(map(str, rng.sample(domains[0], n_rows)))
        string_table = pa.table(
            [pa.array(column, pa.string()) for column in columns], schema.names
        )
        pq.write_table(string_table.cast(schema), target_dir / f"{table}.parquet")
    return str(target_dir)
