"""Byte n-grams of texts as numpy arrays, without building a string for each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of a text handled at once, so that a very long text needs no more memory than this.
WINDOW = 1 << 20


def hashed_grams(text: bytes, size: int, bits: int) -> Iterator[np.ndarray]:
    """Hashes below ``2 ** bits`` of the runs of ``size`` (at most 8) bytes that end at each byte of a text.

    The text counts as if line ends stood before it, so every byte ends a run.
    """
    padded = b"\n" * (size - 1) + text
    for begin in range(0, len(text), WINDOW):
        window = np.frombuffer(padded, np.uint8, min(WINDOW, len(text) - begin) + size - 1, begin)
        count = len(window) - size + 1
        code = window[:count].astype(np.uint64)
        for k in range(1, size):
            code <<= np.uint64(8)
            code |= window[k : k + count]
        code *= np.uint64(0x9E3779B97F4A7C15)
        yield (code >> np.uint64(64 - bits)).astype(np.int64)
