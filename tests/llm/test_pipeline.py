"""End-to-end tests that the tokenized output reflects every pipeline stage."""

from __future__ import annotations

import corpus_pipeline
from tallystar.llm.queries import read_table, get_tokenizer_path
from tallystar.llm.tables import checkpoint_step
from tests.llm.brute_force import load_tiktoken_encoding, sha256


def test_each_stage_filters_expected_content_and_preserves_schema(
    spark, awkward_texts_dir
):
    documents_df = original_df = read_table(spark, awkward_texts_dir, "documents")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    ids_by_stage = {}
    for name, stage in filters:
        documents_df = checkpoint_step(
            stage(spark, documents_df, awkward_texts_dir), name
        )
        assert documents_df.dtypes == original_df.dtypes
        ids = [doc_id or 0 for (doc_id,) in documents_df.select("doc_id").collect()]
        # IDs above 12 are snippets that may or may not be classified as the corpus language.
        ids_by_stage[name] = sorted(doc_id for doc_id in ids if doc_id <= 12)
    assert ids_by_stage == {
        "language_id": [0, 1, 1, 2, 3, 3, 4, 5, 6],
        "near_duplicates": [1, 3, 3, 4, 5, 6],
        "decontamination": [1, 3, 3, 4, 6],
        "secret_scan": [1, 3, 3, 4, 6],
    }
    redacted = documents_df.filter("doc_id = 6").first()
    assert redacted.text.endswith(" [REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert redacted.row_key == "extra"

    reference = load_tiktoken_encoding(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = tokenize(spark, documents_df, awkward_texts_dir).collect()
    decoded = {row.decoded_sha256: reference.decode(row.token_ids) for row in encoded}
    assert decoded == {sha256(row.text): row.text for row in documents_df.collect()}


def test_empty_corpus_produces_no_tokens(spark, no_texts_dir):
    tokens_df = corpus_pipeline.run(spark, no_texts_dir)
    assert tokens_df.isEmpty() and tokens_df.columns[:3] == [
        "doc_id",
        "n_tokens",
        "token_ids",
    ]
