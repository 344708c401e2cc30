"""Brute-force reference implementations of the text operators, written independently in plain Python."""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping
from pathlib import Path

import tiktoken

from tallystar.llm.bpe import SPLIT_PATTERN

Texts = Mapping[int, str | None]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Secret kind -> (regex, capture group to check, minimum length of that group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def word_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_ASCII_LOWER))
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def near_duplicate_groups(
    texts: Texts, shingle_size: int, threshold_pct: int = 80
) -> dict[int, tuple]:
    """Cluster by exact Jaccard similarity and return (n_shingles, component_id, kept) per ID."""
    shingle_sets = {
        doc_id: word_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            x for shingle in shingles for x in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                low, high = sorted((find_root(doc_id), find_root(other_id)))
                parents[high] = low
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            find_root(doc_id),
            find_root(doc_id) == doc_id,
        )
        for doc_id in shingle_sets
    }


def passage_dedup(texts: Texts, window_size: int = 50) -> dict[int, tuple]:
    """Remove passages seen in earlier documents and return (n_words, n_removed, kept_text) per ID."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [" ".join(ngram) for ngram in word_ngrams(words, window_size)]
        starts = (
            start for start, window in enumerate(windows) if window in seen_windows
        )
        removed = {start + offset for start in starts for offset in range(window_size)}
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = (len(words), len(removed), kept_text)
        seen_windows.update(windows)
    return results


def find_standalone_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret that is reported without a linked match."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def find_overlapping_words(
    text: str, items: list[str], window_size: int = 13, max_substitutions: int = 2
) -> set[int]:
    """Return word positions that match a benchmark item within a window, checking every alignment."""
    words, positions = words_of(text), set()
    for item in map(words_of, items):
        min_matches = min(window_size - max_substitutions, len(item))
        for shift in range(-len(item), len(words)):
            aligned = range(max(shift, 0), min(shift + len(item), len(words)))
            matches = [pos for pos in aligned if words[pos] == item[pos - shift]]
            for start in matches:
                window_matches = [
                    pos for pos in matches if start <= pos < start + window_size
                ]
                positions.update(
                    window_matches if len(window_matches) >= min_matches else ()
                )
    return positions


def load_tiktoken_encoding(rank_file: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
