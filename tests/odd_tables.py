"""Small source tables covering edge cases. All names and values are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.functions.dates import to_date_key
from tallystar.sources.schemas import SOURCE_SCHEMAS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# These two key sets have the same count, minimum, maximum, sum and checksum.
COLLIDING_MODEL_KEYS = (1, 2, 6, 7, 9)
COLLIDING_COLOR_KEYS = (1, 3, 4, 8, 9)

COLORS = ["Black", "Grey", "Grey ", "black", "", None, "c", "b-c", "Crème", "Crème"]
MODELS = ["a", "a-b", "", None, "Everyday", "Everyday", 'it\'s\n"odd"', "6:a"]
LINES = ["Home", "Pro", "", None]
COUNTRIES = ["North", "North ", "NORTH", "", None]


def write_source_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the source table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_source_tables(source_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables to a directory. Omitted tables are written with no rows."""
    for name in SOURCE_SCHEMAS:
        write_source_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all source tables with nulls, duplicates, orphan keys and boundary key values."""
    rng = random.Random(seed)
    choice = rng.choice
    product_keys = [*range(-2, 30), 377, 4635, 2**31, LARGEST - 1, LARGEST, SMALLEST]
    store_keys = [-5, 0, 1, 2, 3, 7, 2**40, LARGEST, SMALLEST, -92233720369]

    def generate_attributes(key: int) -> tuple:
        return (
            choice([f"P{key}", f"P{key}", "SHARED", None]),
            choice(["Widget", "", None, "long\r\nname " * 300]),
            choice([True, True, False, None]),
            (
                "Twin"
                if key in COLLIDING_COLOR_KEYS
                else choice([*COLORS, "Black", "Grey"])
            ),
            choice([0, 19, 20, 500, None]),
            choice(["S", "L", "", None]),
            choice(LINES),
            "Twin" if key in COLLIDING_MODEL_KEYS else choice(MODELS),
            choice([1, 1, 2, 3, 4, 5, 6, 404, None]),
        )

    updates = []
    for update_id in range(30):
        key, is_deleted = choice([*product_keys[10:], 500, 501]), rng.random() < 0.3
        changed_at = datetime(2018, 12, choice([18, 19, 20]))
        new_attributes = () if is_deleted else generate_attributes(key)
        updates.append((update_id, key, changed_at, is_deleted, *new_attributes))
    updates += updates[::5]
    rng.shuffle(updates)

    return {
        "categories": [
            (1, 1, "Garden"),
            (2, None, "Kitchen"),
            (3, 3, None),
            (4, -4, "Unused"),
        ],
        "subcategories": [
            (1, 10, "Pots", 1),
            (2, 10, "pots ", 2),
            (3, None, "Unknown", 1),
            (4, -3, None, 404),
            (5, 0, "Pots", 3),
            (6, 2**31 - 1, "", None),
            (7, 70, "Without products", 1),
        ],
        "products": [(key, *generate_attributes(key)) for key in product_keys],
        "product_updates": updates,
        "stores": [
            (
                key,
                choice(["S1", "S2", f"N{key}", None]),
                choice(COUNTRIES),
                choice(["z", None]),
            )
            + (
                choice(["d1", "d2", "\U0001d4b1", None]),
                choice([True, True, False, None]),
            )
            for key in store_keys
        ],
        "territories": [
            (1, 500, "Coast", "North", "West"),
            (2, 500, "Coast", "South", "West"),
            (3, None, None, None, None),
            (4, 501, "Hills", "North", "East"),
        ],
        "fact_sales": _sales(
            rng, [*store_keys, 7, 7, 7, 404], [*product_keys, 404, 500]
        ),
        "report_cells": _generate_cell_rows(rng, product_keys),
        "web_customers": [
            (
                key,
                choice(["C1", "", None]),
                choice([1, 2, 3, 404, None]),
                choice(["F", "M", None]),
            )
            + (choice(["Ana", "", " x", "\U0001d4b1el", None]), choice([0, 3, 4, None]))
            for key in (-1, 0, 1, 2, 3, 9, 10, 2**40)
        ],
        "geographies": [
            (1, "Town", "XA", "North"),
            (2, None, None, "South"),
            (3, "", "", None),
        ],
        "web_order_lines": [
            ("W1", 20180101, 1, 377, 1, 1, Decimal("9.9999")),
            ("W1", 20180101, 1, 377, 1, 1, Decimal("9.9999")),
            ("W2", 0, 9, 4635, None, -3, Decimal("0.0001")),
            ("W3", 20130101, 2**40, 5, 4, 2**31 - 1, Decimal("999999999999999.9999")),
            ("W4", 20130101, 404, 404, 4, None, Decimal("5")),
            ("W5", 20130101, 0, 12, 4, 2, None),
        ],
        "part": [
            (1, "Brand#1"),
            (2, "Brand#1"),
            (3, None),
            (4, "brand#1"),
            (5, "Unsold"),
        ],
        "orders": [
            (key, choice([1, 2, 3, None]), choice([None, *_ORDER_TIMES]))
            for key in range(40)
        ],
        "lineitem": [
            (rng.randrange(45), choice([1, 2, 3, 4, 404, None])) for _ in range(150)
        ],
    }


_ORDER_TIMES = [
    datetime(year, month, day, hour)
    for year in (1998, 1999, 2000)
    for month, day in ((1, 1), (12, 17), (12, 18))
    for hour in (0, 23)
]


def _sales(
    rng: random.Random, store_keys: list[int], product_keys: list[int]
) -> list[tuple]:
    choice = rng.choice
    boundaries = [
        (1, 1),
        (2, 28),
        (8, 31),
        (9, 1),
        (9, 30),
        (10, 31),
        (11, 30),
        (12, 17),
        (12, 18),
    ]
    boundary_dates = [
        date(year, *month_day)
        for year in (2016, 2017, 2017, 2018, 2018)
        for month_day in boundaries
    ]
    boundary_dates += [
        date(2013, 1, 1),
        date(2016, 2, 29),
        date(2017, 12, 31),
        date(2018, 12, 31),
    ]
    invalid_date_keys = [
        0,
        -20180101,
        20180931,
        20170229,
        20181200,
        20171301,
        20121231,
        20190101,
        99991231,
    ]
    amounts = [None, "0", "-0.004", "0.005", "-12.345", "19.99", "1234567.8951"]
    rows = []
    for _ in range(900):
        is_boundary = rng.random() < 0.7
        day = (
            choice(boundary_dates)
            if is_boundary
            else date(2017, 1, 1) + timedelta(choice(range(730)))
        )
        load_delay = timedelta(days=choice([0, 0, 1, 2, 400]), hours=choice([0, 23]))
        amount = choice(amounts)
        rows.append(
            (
                choice(store_keys),
                to_date_key(day) if rng.random() < 0.93 else choice(invalid_date_keys),
            )
            + (
                choice(product_keys),
                choice([1, 2, 3, 4, 404, None]),
                choice([1, 2, 0, -1, 2**31 - 1, None]),
            )
            + (
                amount and Decimal(amount),
                datetime(day.year, day.month, day.day) + load_delay,
            )
        )
    redelivered_rows = [(*row[:-1], datetime(2018, 12, 18)) for row in rows[::15]]
    return rows + rows[::20] + redelivered_rows


def _generate_cell_rows(rng: random.Random, product_keys: list[int]) -> list[tuple]:
    choice = rng.choice
    stored_ranges = [
        (date(2018, 1, 1), date(2018, 12, 17)),
        (date(2017, 9, 1), date(2017, 9, 30)),
    ]
    date_ranges = [
        *stored_ranges * 5,
        (None, None),
        (None, date(2013, 1, 3)),
        (date(2018, 12, 17), None),
        (date(2018, 12, 17), date(9999, 12, 31)),
        (date(2018, 12, 17), date(2018, 1, 1)),
        (date(2019, 1, 1), date(2019, 3, 31)),
        (date(2018, 8, 31), date(2018, 9, 3)),
        (date(2016, 4, 7), date(2018, 12, 31)),
        (date(2016, 4, 6), date(2018, 12, 31)),
    ]
    weekdays = [
        *[None] * 10,
        [],
        [None],
        [1, 7],
        [7, 1, 1, None, 0, 8],
        [2],
        [*range(1, 8)],
    ]

    def sample_filter(values: list, probability: float) -> list | None:
        is_filtered = rng.random() < probability
        return (
            rng.choices(values, k=choice([0, 1, 1, 1, 2, 3])) if is_filtered else None
        )

    rows = []
    for _ in range(200):
        rows.append(
            (
                *choice(date_ranges),
                choice(weekdays),
                sample_filter([1, 3, 99, -4, None], 0.2),
            )
            + (
                sample_filter([10, 99, -3, 0, 70, None], 0.2),
                sample_filter([*COLORS, "Twin"], 0.2),
            )
            + (sample_filter([*MODELS, "Twin"], 0.3), sample_filter(LINES, 0.1))
            + (
                sample_filter(
                    [f"P{key}" for key in product_keys] + ["SHARED", None], 0.15
                ),
            )
            + (choice([None, None, None, True, False]), choice([None] * 8 + COUNTRIES))
            + (choice([None] * 8 + ["West", "East", "Nowhere"]),)
        )
    colliding_filters = [(None, ["Twin"]), (["Twin"], None)]
    rows += [
        (*date_range, None, None, None, *product_filters)
        for date_range in date_ranges[9:11]
        for product_filters in colliding_filters
    ]
    rows += rows[::4]
    return [
        (cell_id - 3, choice(["Board", "board", "Card", None]))
        + (datetime(2018, 12, 18) + timedelta(minutes=rng.randrange(20_000)),)
        + (choice([None, 0, 30, 900, 2**31 - 1]), *filters)
        for cell_id, filters in enumerate(rows)
    ]
