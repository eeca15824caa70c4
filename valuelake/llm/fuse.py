"""Binary fuse filters: a static set of 64-bit hashes in about 18 bits a key.

A key has one slot in each of three neighbouring segments, and the XOR of the three
16-bit values there equals the key's fingerprint. The filter is built once for a fixed set
and never changes; it holds every key of the set and one in 65,536 others.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np

from valuelake.llm.words import mix

_HEADER = 3


def _slots(hashes: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each hash, and its fingerprint."""
    h = mix(hashes + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    start = (h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inner = [h >> np.uint64(shift) & np.uint64(segment - 1) for shift in (0, 14, 28)]
    slots = np.stack([(start + np.uint64(i)) * np.uint64(segment) + part for i, part in enumerate(inner)])
    return slots.astype(np.int64), (mix(h) & np.uint64(0xFFFF)).astype(np.uint16)


def build(hashes: np.ndarray) -> bytes:
    """The filter of some hashes; repeated ones count once."""
    keys = np.unique(hashes.view(np.uint64))
    n = len(keys)
    segment = min(1 << 14, 1 << max(2, int(log(max(n, 2)) / log(3.33) + 2.25)))
    size = n * max(1.125, 0.875 + 0.25 * log(1e6) / log(max(n, 2))) + 32
    segments = max(1, ceil(size / segment) - 2)
    seed = 0
    while True:
        places, prints = _slots(keys, seed, segment, segments)
        rounds = _peel(places, (segments + 2) * segment)
        if rounds is not None:
            break
        seed += 1
        if seed % 8 == 0:
            segments += segments // 8 + 1
    values = np.zeros((segments + 2) * segment, np.uint16)
    for key, slot in reversed(rounds):
        a, b, c = places[:, key]
        values[slot] = prints[key] ^ values[a] ^ values[b] ^ values[c]
    return np.array([seed, segment, segments], np.int64).tobytes() + values.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot that only this key still used); None if some keys are never alone."""
    degree = np.bincount(slots.ravel(), minlength=size)
    keys = np.tile(np.arange(slots.shape[1]), 3)
    total = np.bincount(slots.ravel(), keys, size).astype(np.int64)  # of the keys that use a slot
    rounds, left = [], slots.shape[1]
    alone = np.flatnonzero(degree == 1)
    while len(alone):
        found, at = np.unique(total[alone], return_index=True)
        rounds.append((found, alone[at]))
        left -= len(found)
        touched = slots[:, found]
        np.subtract.at(degree, touched.ravel(), 1)
        np.subtract.at(total, touched.ravel(), np.tile(found, 3))
        touched = np.unique(touched)
        alone = touched[degree[touched] == 1]
    return None if left else rounds


def may_hold(filter_bytes: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may belong to the filter's set."""
    seed, segment, segments = np.frombuffer(filter_bytes, np.int64, _HEADER).tolist()
    values = np.frombuffer(filter_bytes, np.uint16, offset=_HEADER * 8)
    (a, b, c), prints = _slots(hashes.view(np.uint64), seed, segment, segments)
    return values[a] ^ values[b] ^ values[c] == prints
