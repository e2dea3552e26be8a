"""Hashes of words and of runs of words for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_LONG = 64  # bytes from which on words are hashed one by one
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits; different numbers stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def join_texts(texts: Sequence[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, a line feed before and after each, and where each text starts."""
    texts = [t or b"" for t in texts]
    flat = np.frombuffer(b"\n".join([b"", *texts, bytes(8)]), dtype=np.uint8)
    starts = np.cumsum([1] + [len(t) + 1 for t in texts])[:-1]
    return (_LOWER[flat] if lower else flat), starts


def word_hashes(flat: np.ndarray, spaces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of joined texts starts, and its 64-bit hash; words are cut at the bytes ``spaces``, a line feed among them."""
    between = np.zeros(256, dtype=bool)
    between[list(spaces)] = True
    gap = between[flat[:-8]]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes, eight = sizes.astype(np.uint64) * _ODD, np.lib.stride_tricks.sliding_window_view(flat, 8)
    live = slice(None)
    for done in range(0, _LONG, 8):
        left = sizes[live] - done
        part = eight[starts[live] + done].view("<u8")[:, 0] & _KEPT[np.minimum(left, 8)]
        hashes[live] = mix(hashes[live] ^ part)
        live = np.flatnonzero(sizes > done + 8) if done == 0 else live[left > 8]
        if not len(live):
            return starts, hashes
    for i in live:
        hashes[i] = xxhash.xxh64_intdigest(flat[starts[i] : starts[i] + sizes[i]].tobytes())
    return starts, hashes


def run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each run of ``words`` words, by its first one."""
    size = max(len(hashes) - words + 1, 0)
    found = hashes[:size].copy()
    for i in range(1, words):
        found = found * _ODD + hashes[i : i + size]
    return mix(found)
