"""Tests that byte-level BPE matches tiktoken's token IDs and decodes back to the original text."""

from __future__ import annotations

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.bpe import Vocabulary
from tallystar.llm.perfect_hash import PerfectHash
from tallystar.llm.queries import load_standard_codec, get_tokenizer_path
from tallystar.llm.words import split_around_letters
from tests.comparing import get_physical_plan
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize("size", [1, 2, 3, 5000])
def test_perfect_hash_fills_every_slot_once(size):
    keys = [str(number).encode() for number in range(size)]
    assert sorted(map(PerfectHash(keys).slot, keys)) == list(range(size))


@pytest.mark.parametrize("name", RANK_FILES)
def test_token_ids_match_tiktoken_for_arbitrary_text(name):
    path = get_tokenizer_path(name)
    vocabulary = Vocabulary.from_rank_file(path)
    reference = load_tiktoken_encoding(path)
    fragments = st.sampled_from([*" \n\u00a0à'st1.", "  ", "aaaa", " the"]) | st.text(
        max_size=3
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def check_encode_decode(texts):
        ids = vocabulary.encode(pa.array(texts))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_encode_decode()


def test_short_texts_split_only_at_pre_token_boundaries():
    path = get_tokenizer_path(RANK_FILES[0])
    vocabulary = Vocabulary.from_rank_file(path)
    reference = load_tiktoken_encoding(path)
    texts = ["".join(chars) for chars in product(" \n\u00a0\u2029'sé1.", repeat=5)]
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert ids == [reference.encode_ordinary(text) for text in texts]


def test_split_separates_words_from_punctuation_and_newlines():
    words = split_around_letters(pa.array(["go on, on.\ngo on"]))
    assert words.vocabulary.to_pylist() == ["go", " on", ",", ".", "\n"]


def test_exact_vocabulary_match_needs_no_merge_path():
    vocabulary = Vocabulary(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    assert vocabulary.encode_pre_token(b"xyz") == [257]
    assert vocabulary.encode_pre_token(b"aaaxyz") == [256, *b"axyz"]


def test_unknown_ids_decode_to_null():
    vocabulary = Vocabulary(SINGLE_BYTES | {b"aa": 300})
    token_ids = pa.array(
        [[300, 98], [], None, [299], [301], [-1], [None]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [b"aab", b"", *[None] * 5]
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_dataframe_round_trips_without_shuffle(spark):
    long_word = "".join(random.Random(1).choices("abcde", k=100_000))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, long_word]))
    codec = load_standard_codec(spark)
    reference = load_tiktoken_encoding(get_tokenizer_path(RANK_FILES[0]))
    result_df = codec.encode(create_documents_df(spark, texts)).withColumns(
        {"packed": codec.pack("token_ids"), "decoded": codec.decode("token_ids")}
    )
    assert "Exchange" not in get_physical_plan(result_df)
    for doc_id, (ids, packed, decoded) in collect_by_id(
        result_df, "token_ids", "packed", "decoded"
    ).items():
        text = texts.pop(doc_id) or ""
        assert ids == reference.encode_ordinary(text)
        assert (packed, decoded) == (struct.pack(f"<{len(ids)}I", *ids), text.encode())
    assert not texts


def test_fused_round_trip_matches_separate_encode_and_decode(spark):
    codec = load_standard_codec(spark)
    documents_df = create_documents_df(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    fused_df = codec.round_trip(documents_df)
    two_step_df = codec.encode(documents_df).withColumn(
        "decoded", codec.decode("token_ids")
    )
    assert "EvalPython" not in get_physical_plan(fused_df)
    assert collect_by_id(fused_df, "token_ids", "decoded") == collect_by_id(
        two_step_df, "token_ids", "decoded"
    )
