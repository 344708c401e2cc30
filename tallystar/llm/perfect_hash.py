"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps ``n`` distinct keys to the slots ``0..n-1`` without collisions.

    Keys are hashed into buckets, and each bucket stores a seed that maps its keys to free slots.
    A single-key bucket stores its slot directly, encoded as a negative number. Unknown keys map
    to an arbitrary slot.
    """

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("a perfect hash needs one or more distinct keys")
        self._size = size = len(keys)
        self._seeds = [0] * size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh3_64_intdigest(key) % size, []).append(key)
        free_slots = set(range(size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_keys) == 1:
                self._seeds[bucket] = ~free_slots.pop()
                continue
            for seed in count(1):
                slots = {xxh3_64_intdigest(key, seed) % size for key in bucket_keys}
                if len(slots) == len(bucket_keys) and slots <= free_slots:
                    break
            self._seeds[bucket] = seed
            free_slots -= slots

    def slot(self, key: bytes) -> int:
        """Return the slot for ``key`` without checking membership."""
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size
