"""Source directory fixtures with edge-case and empty text tables. All data is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit

from tallystar.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Column names that collide with the ones the operators create.
CONFLICTING_COLUMNS = [
    "row_key",
    "row",
    "label",
    "kept",
    "n_words",
    "count",
    "gaps",
    "seeds",
    "language",
]


def write_text_tables(
    spark: SparkSession, output_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    for name, schema in SCHEMAS.items():
        df = create_local_df(spark, tables.get(name, []), schema).coalesce(2)
        df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        if "text" in df.columns:
            # Deliberately inject an invalid UTF-8 byte into the only text that contains a NUL.
            df = df.withColumn("text", expr("replace(text, chr(0), STRING(X'FF'))"))
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_texts_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(14)
    first, second, third, item = (" ".join(generate_words(rng, 80)) for _ in range(4))
    texts = [
        (1, first),
        (1, first),
        (2, f"{first} more"),
        (3, second),
        (3, third),
        (None, second),
    ]
    texts += [
        (4, " ".join(generate_words(rng, 400_000))),
        (5, f"{' '.join(generate_words(rng, 40))} {item}"),
    ]
    texts += [
        (6, " ".join([*generate_words(rng, 60), "password=made-up-1"])),
        (None, None),
        (None, None),
    ]
    documents = [(*row, "en", "site", None) for row in texts]
    documents += [
        (doc_id, text, None, None, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=10)
    ]
    tables = {
        "documents": documents,
        "labels": [
            (1, 1, 0),
            (1, 0, 1),
            (3, 1, 0),
            (10, 0, 1),
            (5, None, None),
            (None, 1, 1),
        ],
        "benchmark": [(None, item), (1, None), (1, "")],
        "pages": [(doc_id, source, text) for doc_id, text, _, source, _ in documents],
    }
    return write_text_tables(spark, tmp_path_factory.mktemp("awkward-texts"), tables)


@pytest.fixture(scope="session")
def no_texts_dir(spark, tmp_path_factory) -> str:
    return write_text_tables(spark, tmp_path_factory.mktemp("no-texts"), {})
