"""Tests that token counts match the tokenizer libraries and caching avoids recomputation."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallystar.llm.queries import get_tokenizer_path
from tallystar.llm.token_counts import CACHE_TABLE, TokenCounter, count_tokens
from tallystar.llm.words import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df

BYTE_BPE = "byte_bpe_50k.json"


def make_reference_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_shared_cache_keeps_separate_counts_per_tokenizer(spark, warehouse):
    documents = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 2))
    for name in (BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"):
        reference_count = make_reference_counter(name)
        expected = [
            (len((text or "").encode()), reference_count(text or ""))
            for text in EDGE_CASE_TEXTS * 2
        ]
        counts = count_tokens(documents, get_tokenizer_path(name), warehouse)
        assert collect_by_id(counts, "n_bytes", "n_tokens") == dict(enumerate(expected))


def test_per_word_counting_matches_full_text_tokenization():
    counter = TokenCounter(get_tokenizer_path(BYTE_BPE))
    reference_count = make_reference_counter(BYTE_BPE)
    fragments = st.sampled_from([*" \n\t\u00a0\u2028à'sx1.", "  ", "<|endoftext|>"])
    fragments |= st.text(max_size=2)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_counts_match(texts):
        assert list(counter.count(pa.array(texts))) == [
            reference_count(text) for text in texts
        ]

    assert_counts_match()


def test_appends_only_distinct_cache_misses(spark, warehouse):
    def count_cached_rows_after(*texts: str | None) -> int:
        count_tokens(
            create_documents_df(spark, enumerate(texts)),
            get_tokenizer_path(BYTE_BPE),
            warehouse,
        )
        return warehouse.latest().read(CACHE_TABLE).count()

    assert count_cached_rows_after("a b", "a b", None, "") == 2
    assert count_cached_rows_after("a b", "c", "c") == 3
    version_before = warehouse.latest().number
    assert (
        count_cached_rows_after("c", "") == 3
        and warehouse.latest().number == version_before
    )


def test_cache_lookup_uses_normalised_text(spark, warehouse):
    count_tokens(
        create_documents_df(spark, {1: "a b"}), get_tokenizer_path(BYTE_BPE), warehouse
    )
    draft = warehouse.latest().draft()
    sentinel_counts = draft.read(CACHE_TABLE).withColumn("n_tokens", lit(99))
    draft.drop_partitions(
        CACHE_TABLE, [TokenCounter(get_tokenizer_path(BYTE_BPE)).digest]
    )
    draft.append(CACHE_TABLE, sentinel_counts)
    draft.publish()
    documents = create_documents_df(spark, {1: " a b  ", 2: "c"})
    counts = count_tokens(
        documents, get_tokenizer_path(BYTE_BPE), warehouse, normalise=trim
    )
    assert collect_by_id(counts, "n_tokens") == {1: (99,), 2: (1,)}


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="ends in none of"):
        TokenCounter("vocabulary.txt")


def test_full_word_cache_retains_entries_and_computes_misses():
    computed_words = []

    def compute_lengths(words: list[str]) -> list[int]:
        computed_words.extend(words)
        return [len(word) for word in words]

    cache = WordCache(compute_lengths, pa.int64(), capacity=60)
    for words in (["a", "bb"], ["x" * 99, "bb"], [], ["a", "x" * 99]):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            len(word) for word in words
        ]
    assert computed_words == ["a", "bb", "x" * 99, "x" * 99]
