"""Packed keys, checksums and content hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sha2, struct, substring, to_json, when

# A store-day key encodes the date key in its last eight digits, and a range key encodes the day
# count in its last three.
STORE_DAY_FACTOR = 100_000_000
RANGE_KEY_FACTOR = 1000

# The checksum of a key k is (k * k * 100) mod 77.
CHECKSUM_FACTOR = 100
CHECKSUM_MODULUS = 77

_MAX_SAFE_STORE_KEY = (2**63 - 2**31) // STORE_DAY_FACTOR


def store_day_key(store_key: str = "store_key", date_key: str = "date_key") -> Column:
    """Pack a store key and a date key into one 64-bit integer, returning null on overflow."""
    store = col(store_key).cast("bigint")
    day = col(date_key)
    is_in_safe_range = store.between(-_MAX_SAFE_STORE_KEY, _MAX_SAFE_STORE_KEY)
    decimal_key = store.cast("decimal(20,0)") * STORE_DAY_FACTOR + day
    return when(is_in_safe_range, store * STORE_DAY_FACTOR + day).otherwise(
        decimal_key.try_cast("bigint")
    )


def range_key(
    max_date_key: str = "max_date_key", day_count: str = "day_count"
) -> Column:
    """Return the key of a contiguous date range: its end date key followed by its day count."""
    return col(max_date_key).cast("bigint") * RANGE_KEY_FACTOR + col(day_count)


def key_checksum(key: str) -> Column:
    """Compute a key's checksum, applying the modulus before squaring to avoid 64-bit overflow."""
    residue = f"pmod(CAST({key} AS BIGINT), {CHECKSUM_MODULUS})"
    return expr(f"{residue} * {residue} * {CHECKSUM_FACTOR} % {CHECKSUM_MODULUS}")


def content_hash(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the column values, for use as a join key instead of long arrays."""
    return substring(sha2(to_json(struct(*columns)), 256), 1, 32)
