"""Tests for the predefined queries on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tallystar.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql

PER_ROW_QUERIES = [
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.toxicity_grades,
    queries.bpe_round_trip,
    queries.benchmark_overlaps,
    queries.secret_spans,
    queries.passage_dedup,
    queries.quality_verdicts,
]

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.passage_dedup: queries_sql.PASSAGE_DEDUP,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql(sample_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize("query", PER_ROW_QUERIES, ids=lambda query: query.__name__)
def test_returns_one_row_per_edge_case_document(
    spark, awkward_texts_dir, no_texts_dir, query
):
    documents_df = queries.read_table(spark, awkward_texts_dir, "documents").select(
        "doc_id"
    )
    result_df = query(spark, awkward_texts_dir)
    empty_df = query(spark, no_texts_dir)
    assert Counter(row[:1] for row in result_df.collect()) == Counter(
        map(tuple, documents_df.collect())
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_assigns_language_to_every_edge_case_document_and_page(
    spark, awkward_texts_dir, no_texts_dir
):
    documents_df = queries.read_table(spark, awkward_texts_dir, "documents").select(
        "doc_id"
    )
    expected_ids = [
        id_pair
        for (doc_id,) in documents_df.collect()
        for id_pair in ((doc_id, None), (None, doc_id))
    ]
    rows = queries.identify_text_languages(spark, awkward_texts_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(expected_ids)
    assert {row.language for row in rows} == {"en", "und"}
    assert queries.identify_text_languages(spark, no_texts_dir).isEmpty()
