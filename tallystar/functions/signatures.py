"""Order-independent signatures that identify a product set by its members.

Five human-readable statistics describe a set: the count, minimum, maximum, sum and checksum of its
keys. Different sets can collide on all five, e.g. {1, 2, 6, 7, 9} and {1, 3, 4, 8, 9}, so sets are
also compared on a 128-bit digest: two 64-bit hashes per key, each XORed across the set. Every
component is a fixed-size aggregate, so a set's members never need to be collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallystar.functions.keys import key_checksum

SIGNATURE_STAT_COLUMNS = ("key_count", "key_min", "key_max", "key_sum", "checksum_sum")
SIGNATURE_COLUMNS = (*SIGNATURE_STAT_COLUMNS, "digest_high", "digest_low")


def signature_aggregates(key: str = "product_key") -> list[Column]:
    """Return aggregates that compute a group's signature. Keys must be distinct and non-null."""
    bigint_key = f"CAST({key} AS BIGINT)"
    return [
        expr("count(*) AS key_count"),
        expr(f"min({bigint_key}) AS key_min"),
        expr(f"max({bigint_key}) AS key_max"),
        expr(f"sum(CAST({key} AS DECIMAL(28,0))) AS key_sum"),
        F.sum(key_checksum(key)).alias("checksum_sum"),
        expr(f"bit_xor(xxhash64({bigint_key})) AS digest_high"),
        expr(f"bit_xor(xxhash64({bigint_key}, {bigint_key})) AS digest_low"),
    ]


def merge_signatures() -> list[Column]:
    """Return aggregates that merge signatures of disjoint sets into their union's signature."""
    agg_functions = ("sum", "min", "max", "sum", "sum", "bit_xor", "bit_xor")
    return [
        expr(f"{func}({name}) AS {name}")
        for func, name in zip(agg_functions, SIGNATURE_COLUMNS)
    ]
