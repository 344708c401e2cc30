"""Test column expressions against Python's arbitrary-precision arithmetic and known values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from tallystar import DateRange, retail
from tallystar.functions import arithmetic, dates, day_masks, formats, keys, signatures
from tallystar.operators import day_tables
from tallystar.session import create_local_df
from tests.odd_tables import (
    LARGEST,
    SMALLEST,
    COLLIDING_COLOR_KEYS,
    COLLIDING_MODEL_KEYS,
)


@pytest.fixture
def evaluate(spark):
    def evaluate_column(schema: str, rows: list[tuple], column: Column) -> list:
        return [
            value
            for (value,) in create_local_df(spark, rows, schema)
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_checksum_never_overflows(evaluate):
    product_keys = [0, 1, -1, 76, 4635, 2**31 - 1, LARGEST, SMALLEST]
    checksums = evaluate(
        "k BIGINT", [(key,) for key in product_keys], keys.key_checksum("k")
    )
    assert checksums == [key * key * 100 % 77 for key in product_keys]


def test_store_day_key_is_null_only_on_overflow(evaluate):
    store_keys = [
        7,
        -7,
        92233720368,
        92233720369,
        -92233720368,
        -92233720369,
        LARGEST,
        SMALLEST,
    ]
    pairs = [
        (store, day)
        for store in store_keys
        for day in (20181217, 99991231, 2**31 - 1, -(2**31))
    ]
    packed_keys = [store * 10**8 + day for store, day in pairs]
    expected = [key if SMALLEST <= key <= LARGEST else None for key in packed_keys]
    assert (
        evaluate("store_key BIGINT, date_key INT", pairs, keys.store_day_key())
        == expected
    )


def test_date_key_validation_matches_python(evaluate):
    def is_valid_date(key: int) -> bool:
        try:
            return bool(dates.day_of_key(key))
        except ValueError:
            return False

    candidates = [
        year * 10000 + month_day
        for year in (1900, 2000, 2016, 2017)
        for month_day in range(1340)
    ]
    actual = evaluate(
        "date_key INT", [(key,) for key in candidates], dates.is_valid_date_key()
    )
    assert actual == [is_valid_date(key) for key in candidates]


def test_day_table_round_trips_date_keys(spark):
    days = DateRange(date(2015, 12, 1), date(2017, 1, 31)).date_keys()[::2]
    df = create_local_df(spark, [(1, day) for day in days * 2], "k INT, date_key INT")
    day_table = day_tables.build_day_table(df, "k")
    assert {
        row.day_block: row.day_mask for row in day_table.collect()
    } == day_masks.build_day_masks(days)
    assert (
        sorted(row.date_key for row in day_tables.explode_days(day_table).collect())
        == days
    )


def test_find_new_days_excludes_known_days(spark):
    def make_day_table(*days: int):
        df = create_local_df(spark, [(1, day) for day in days], "k INT, date_key INT")
        return day_tables.build_day_table(df, "k")

    known_df = make_day_table(20180101).unionByName(make_day_table(20180102, 20180601))
    new_df = day_tables.find_new_days(
        make_day_table(20180101, 20180102, 20180228, 20181231), known_df
    )
    new_date_keys = sorted(
        row.date_key for row in day_tables.explode_days(new_df).collect()
    )
    assert new_date_keys == [20180228, 20181231]


def test_digest_distinguishes_sets_with_colliding_stats(spark):
    members = [("a", key) for key in COLLIDING_MODEL_KEYS] + [
        ("b", key) for key in COLLIDING_COLOR_KEYS
    ]
    df = create_local_df(spark, members, "name STRING, product_key BIGINT")
    first, second = (
        df.groupBy("name")
        .agg(*signatures.signature_aggregates())
        .drop("name")
        .collect()
    )
    assert first[:5] == second[:5] == (5, 1, 9, 25, 160)
    assert (
        first.digest_high != second.digest_high
        and first.digest_low != second.digest_low
    )


def test_merged_partial_signatures_match_full_signature(spark):
    members = [(key % 3, key) for key in (LARGEST, LARGEST - 1, LARGEST - 3, -4, 0, 5)]
    df = create_local_df(spark, members, "part INT, product_key BIGINT")
    full_signature = df.agg(*signatures.signature_aggregates()).first()
    partial_df = df.groupBy("part").agg(*signatures.signature_aggregates())
    assert partial_df.agg(*signatures.merge_signatures()).first() == full_signature
    assert full_signature.key_sum == sum(key for _, key in members)


def test_null_operand_is_treated_as_zero_unless_both_are_null(evaluate):
    pairs = [(12.0, 10.0), (None, 10.0), (12.0, None), (12.0, 0.0), (None, None)]
    schema = "a DOUBLE, b DOUBLE"
    operands = (col("a"), col("b"))
    assert evaluate(schema, pairs, arithmetic.blank_subtract(*operands)) == [
        2,
        -10,
        12,
        12,
        None,
    ]
    changes = evaluate(schema, pairs, arithmetic.relative_change(*operands))
    assert changes == [0.2, -1, None, None, None]


def test_currency_rounds_half_away_from_zero(evaluate):
    cases = {
        "1234.5": "$1,234.50",
        "0.125": "$0.13",
        "-1234.565": "($1,234.57)",
        "-0.004": "$0.00",
        "123456789012345678901.005": "$123,456,789,012,345,678,901.01",
    }
    rows = [*((Decimal(amount),) for amount in cases), (None,)]
    formatted = evaluate("a DECIMAL(38,4)", rows, formats.currency(col("a")))
    assert formatted == [*cases.values(), None]


def test_percentage_rounding_is_exact_at_and_near_ties(evaluate):
    cases = {
        ("-0.2469", "2"): "-12.35%",
        ("12.345", "1"): "1234.50%",
        ("-1", "-8"): "12.50%",
        ("-1", "1000000"): "0.00%",
        ("4999999999.9999", "100000000000000"): "0.00%",
        ("5000000000", "-100000000000000"): "-0.01%",
        ("1", "0"): None,
    }
    rows = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in cases
    ]
    column = formats.format_percentage(col("a"), col("b"))
    assert evaluate("a DECIMAL(38,4), b DECIMAL(38,4)", rows, column) == list(
        cases.values()
    )


def test_format_columns_applies_each_measure_format(spark):
    schema = "color STRING, store_day_count BIGINT, yoy_delta DOUBLE, yoy_change DOUBLE"
    df = create_local_df(
        spark, [("Red", 12345, -1234.5, -0.12345), (None, None, 0.0, 2.0)], schema
    )
    assert formats.format_columns(df, retail.FORMATS).collect() == [
        ("Red", "12,345", "($1,234.50)", "-12.35%"),
        (None, None, "$0.00", "200.00%"),
    ]
    assert retail.MEASURES.keys() <= retail.FORMATS.keys()
