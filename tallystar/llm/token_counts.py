"""Token counts cached by content digest, so that each text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallystar.llm.batches import map_batches
from tallystar.llm.tables import skew_safe_join, select_doc_texts, checkpoint_step
from tallystar.llm.words import WordCache, run_sums, split_before_spaces
from tallystar.sources.warehouse import Warehouse

CACHE_TABLE = "token_counts"
CACHE_SCHEMA = "content_digest BINARY, n_tokens BIGINT, tokenizer_digest STRING"

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


class TokenCounter:
    """Counts tokens using a tokenizer file's native library, without adding special tokens."""

    def __init__(self, path: str):
        file = Path(path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"{path} ends in none of {sorted(_LIBRARIES)}")
        self._library = _LIBRARIES[file.suffix]
        self._definition = file.read_bytes()

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint of the tokenizer file and its library version."""
        library_version = f"{self._library} {version(self._library)}\n"
        return hashlib.sha256(library_version.encode() + self._definition).hexdigest()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._adds_up_over_words:
            return np.array(self._count_each(texts.to_pylist()), dtype=np.int64)
        words = split_before_spaces(texts)
        tokens_per_word = self._memo(words.vocabulary).to_numpy()
        return run_sums(tokens_per_word[words.codes], words.offsets)

    @cached_property
    def _count_each(self) -> Callable[[list[str]], list[int]]:
        if self._library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self._definition)
            return lambda texts: [
                len(ids) for ids in processor.encode(texts, num_threads=1)
            ]
        # Disable tokenizer parallelism because Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(ids)
            for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_each, pa.int64())

    @cached_property
    def _adds_up_over_words(self) -> bool:
        """Whether tokens never cross word boundaries, as in plain byte-level BPE."""
        if self._library != "tokenizers":
            return False
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not any(
                " " in token["content"] or token["rstrip"]
                for token in config["added_tokens"]
            )
        )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache: Warehouse,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, encoding only cache misses.

    Null text is treated as empty, then ``normalise`` is applied. It defaults to a no-op because
    even whitespace changes affect token counts. Digests of the resulting content are joined to
    the counts cached for this tokenizer version. Each distinct miss is encoded once, the new
    counts are appended to ``cache`` atomically, and every row is then served from the cache. If
    there are no misses, no text is shuffled or encoded.

    Duplicate rows and null ids are counted like any other row. Empty input gives empty output.
    """
    counter = TokenCounter(tokenizer_path)
    contents = select_doc_texts(documents).withColumn("text", normalise(col("text")))
    contents = contents.withColumn("content_digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests = checkpoint_step(
        contents.select("doc_id", n_bytes, "content_digest"), "digests"
    )

    draft = cache.latest().draft()
    if CACHE_TABLE not in draft.tables:
        draft.create(CACHE_TABLE, CACHE_SCHEMA, partition_by="tokenizer_digest")
    cached = draft.read(CACHE_TABLE, [counter.digest])
    distinct_digests = digests.select("content_digest").distinct()
    misses = checkpoint_step(
        distinct_digests.join(cached, "content_digest", "left_anti"), "misses"
    )
    if not misses.isEmpty():
        counts = _encode_cache_misses(contents, misses, counter)
        draft.append(
            CACHE_TABLE, counts.withColumn("tokenizer_digest", lit(counter.digest))
        )
        cached = draft.publish().read(CACHE_TABLE, [counter.digest])
    return skew_safe_join(digests, cached, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _encode_cache_misses(
    contents: DataFrame, misses: DataFrame, counter: TokenCounter
) -> DataFrame:
    broadcast_counter = contents.sparkSession.sparkContext.broadcast(counter)
    # Duplicates are combined map-side. With few misses, Spark also filters before the shuffle.
    distinct_texts = contents.select("content_digest", "text").dropDuplicates(
        ["content_digest"]
    )
    return map_batches(
        distinct_texts.join(misses, "content_digest", "left_semi"),
        lambda digests, texts: (digests, broadcast_counter.value.count(texts)),
        "content_digest BINARY, n_tokens BIGINT",
    )
