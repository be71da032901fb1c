"""Binary-fuse filter: a static membership filter of about nine bits a key, without false negatives.

Three-wise filter with 8-bit fingerprints (Graf and Lemire, "Binary Fuse
Filters", 2022): a key's fingerprint is the XOR of three slots that lie in
adjacent segments of one table. Construction peels keys that own a slot alone,
all such keys of a wave at once, and then fills the slots in reverse order.
"""

from __future__ import annotations

import numpy as np

HEADER = 16


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """MurmurHash3's 64-bit finalizer over the seeded keys."""
    h = keys + np.uint64(seed)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (rows) and the fingerprint of each hash."""
    first = (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inside = np.stack([hashes >> np.uint64(s) & np.uint64(segment - 1) for s in (0, 14, 28)])
    slots = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inside
    return slots.astype(np.int64), (hashes ^ hashes >> np.uint64(40)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct unsigned 64-bit keys; no keys give a filter that holds nothing."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return b""
    segment = 1 << min(14, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 10
        slots, prints = _slots(_mix(keys, seed), segment, segments)
        waves = _peel(slots, (segments + 2) * segment)
        if waves is not None:
            break
    else:
        raise RuntimeError("no seed lets the filter's keys be placed")
    table = np.zeros((segments + 2) * segment, dtype=np.uint8)
    for who, where in reversed(waves):
        table[where] = 0
        table[where] = prints[who] ^ np.bitwise_xor.reduce(table[slots[:, who]], axis=0)
    return np.array([seed, segment, segments, n], dtype="<u4").tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (keys, own slot) in peeling order, or None if some keys can't be separated."""
    n = slots.shape[1]
    count = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, dtype=np.int64)  # XOR of the keys in a slot: the key itself once it is alone
    np.bitwise_xor.at(owner, slots.ravel(), np.tile(np.arange(n), 3))
    waves, left, alone = [], n, np.flatnonzero(count == 1)
    while len(alone):
        who, at = np.unique(owner[alone], return_index=True)
        waves.append((who, alone[at]))
        left -= len(who)
        touched = slots[:, who].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(who, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return waves if not left else None


def might_hold(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one other key in 256."""
    if not packed:
        return np.zeros(len(keys), dtype=bool)
    seed, segment, segments, _ = (int(x) for x in np.frombuffer(packed[:HEADER], dtype="<u4"))
    slots, prints = _slots(_mix(keys.astype(np.uint64), seed), segment, segments)
    table = np.frombuffer(packed, dtype=np.uint8, offset=HEADER)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
