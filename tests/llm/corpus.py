"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Two\u00a0words?  no,\u2003three \u3000 or\x1cfour \n\n five\x85 six  ",
    "ÉCOLE école İstanbul ß 日本語のテキスト 👩\u200d👩\u200d👧 é \ufeff \x00 ١٢٣ \U00011de0",
    "it's  we'll <|endoftext|> a<|endoftext|>  <|endoftext|>'re 1234,5 $$$",
    "again " * 300,
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, varied enough that multi-word sequences do not repeat by chance."""
    letters = "aeioubdgklmnrst"
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_replacements`` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [f"new{pos}" if pos in positions else word for pos, word in enumerate(words)]


def create_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
