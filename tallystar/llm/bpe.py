"""Byte-level BPE with a two-tier lookup: match whole pre-tokens, then fall back to merging."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallystar.llm.batches import map_batches, prepare_executors
from tallystar.llm.perfect_hash import PerfectHash
from tallystar.llm.tables import select_doc_texts
from tallystar.llm.words import (
    WordCache,
    to_list_array,
    counts_to_offsets,
    split_around_letters,
)

# Pre-tokenization pattern for the byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each heap entry is a packed integer: merge rank in the high bits, position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._hash = PerfectHash(list(ranks))
        self._ids_by_slot = [0] * len(ranks)
        # The last entry is a sentinel for unknown ids.
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 2)
        self._merges: list[dict[int, int]] = [{} for _ in self._tokens]
        for token, rank in ranks.items():
            self._tokens[rank] = token
            self._ids_by_slot[self._hash.slot(token)] = rank
            for split_idx in range(1, len(token)):
                if token[:split_idx] in ranks and token[split_idx:] in ranks:
                    self._merges[ranks[token[:split_idx]]][
                        ranks[token[split_idx:]]
                    ] = rank

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = split_around_letters(texts)
        ids_by_word = self._memo(words.vocabulary).take(words.codes)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if the list is null or has an unknown id."""
        unk_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        tokens = self._token_array.take(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(tokens, offsets), b""),
            None,
        )

    def encode_pre_token(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token as one id via the perfect hash, falling back to BPE merges."""
        candidate_id = self._ids_by_slot[self._hash.slot(pre_token)]
        return (
            [candidate_id]
            if self._tokens[candidate_id] == pre_token
            else self._merge(pre_token)
        )

    def _merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges over a linked list in ``O(n log n)``, by lowest rank, then leftmost."""
        merges = self._merges
        # The id -1 never merges. It marks positions consumed by a merge, and the sentinel node
        # that both follows the last byte and precedes the first.
        ids = [*map(self._byte_ids.__getitem__, pre_token), -1]
        next_positions = [*range(1, len(ids)), -1]
        prev_positions = list(range(-1, len(pre_token)))
        heap = [
            rank << _POSITION_BITS | left
            for left in range(len(pre_token) - 1)
            if (rank := merges[ids[left]].get(ids[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry >> _POSITION_BITS, entry & _POSITION_MASK
            right = next_positions[left]
            if merges[ids[left]].get(ids[right]) != rank:
                continue
            prev_pos = prev_positions[left]
            next_pos = next_positions[right]
            ids[left], ids[right] = rank, -1
            next_positions[left], prev_positions[next_pos] = next_pos, left
            if (merge_rank := merges[ids[prev_pos]].get(rank)) is not None:
                heappush(heap, merge_rank << _POSITION_BITS | prev_pos)
            if (merge_rank := merges[rank].get(ids[next_pos])) is not None:
                heappush(heap, merge_rank << _POSITION_BITS | left)
        return [token_id for token_id in ids if token_id >= 0]

    @cached_property
    def _memo(self) -> WordCache:
        # This regex engine matches the tokenizer libraries on which code points are letters.
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

        def encode_word(word: str) -> list[int]:
            if word.removeprefix(" ").isalpha():
                return self.encode_pre_token(word.encode())
            id_lists = (
                self.encode_pre_token(piece.encode()) for piece, _ in pre_tokenize(word)
            )
            return [token_id for ids in id_lists for token_id in ids]

        return WordCache(
            lambda words: [encode_word(word) for word in words], pa.list_(pa.int32())
        )

    @cached_property
    def _token_array(self) -> pa.BinaryArray:
        return pa.array(self._tokens, pa.binary())


class Codec:
    """Encodes and decodes on the executors using a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        prepare_executors(spark)
        self._shared = spark.sparkContext.broadcast(vocabulary)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each row, in one pass and without a shuffle.

        Strings that look like special tokens are encoded as ordinary text. Null or empty text
        yields no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded normally.
        """
        broadcast_vocab = self._shared
        return map_batches(
            select_doc_texts(documents),
            lambda doc_ids, texts: (doc_ids, broadcast_vocab.value.encode(texts)),
            "doc_id BIGINT, token_ids ARRAY<INT>",
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Return the output of :meth:`encode` plus the decoded bytes in a ``decoded`` column.

        This uses one Python worker per task. Chaining :meth:`decode` instead starts a second
        worker with its own copy of the vocabulary.
        """
        broadcast_vocab = self._shared

        def encode_and_decode(doc_ids: pa.Array, texts: pa.Array) -> tuple:
            id_lists = broadcast_vocab.value.encode(texts)
            return doc_ids, id_lists, broadcast_vocab.value.decode(id_lists)

        schema = "doc_id BIGINT, token_ids ARRAY<INT>, decoded BINARY"
        return map_batches(select_doc_texts(documents), encode_and_decode, schema)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an id array to bytes, or to null if the array is null or has an unknown id."""
        broadcast_vocab = self._shared

        @arrow_udf("binary")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return decoded(token_ids)

    def pack(self, token_ids: Column | str) -> Column:
        """Serialize an id array as little-endian uint32 values, the format training jobs read."""

        @arrow_udf("binary")
        def packed(id_lists: pa.Array) -> pa.Array:
            values = id_lists.flatten().to_numpy().astype("<u4")
            offsets = (
                counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()) * 4
            )
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(values),
            ]
            return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

        return packed(token_ids)
