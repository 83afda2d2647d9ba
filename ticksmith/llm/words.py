"""Vectorised words, windows and their 64-bit hashes over UTF-8 bytes.

A word is a maximal run of anything but space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so no text is decoded.
Hashes depend on the content alone and agree across machines and runs.
"""

from __future__ import annotations

import re

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEGMENT = 1 << 20
_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")
_INSIDE = np.ones(256, np.int8)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = 0
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {"power": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["power"]) < length:
        size = 1 << (length - 1).bit_length()
        for name, base in (("power", _BASE), ("inverse", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["power"], _tables["inverse"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of each word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _INSIDE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _segments(data: bytes):
    start = 0
    while start < len(data):
        cut = _SEPARATOR.search(data, start + SEGMENT) if len(data) - start > SEGMENT else None
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in order; ``fold_case`` equates A-Z with a-z."""
    codes, found = _FOLDED if fold_case else _CODES, []
    for part in _segments(data):
        starts, ends = word_spans(part)
        power, inverse = _powers(len(part) + 1)
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[np.frombuffer(part, np.uint8)] * power[:len(part)], out=running[1:])
        found.append(mix((running[ends] - running[starts]) * inverse[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = (hashes + words[offset:offset + count]) * np.uint64(_BASE)
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes)


def shingle_set(data: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word windows, A-Z read as a-z.

    A shorter text is one window as a whole; a text without words has none.
    """
    words = word_hashes(data or b"", fold_case=True)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words
