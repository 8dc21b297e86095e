"""Word and shingle hashes of whole texts, computed with numpy on the UTF-8 bytes.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z. Each word gets a
64-bit hash, and a shingle of k words the hash of its word hashes in order. A text with
fewer than k words has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
PLAIN = mix(np.arange(1, 257, dtype=np.uint64))
_CASELESS = PLAIN.copy()
_CASELESS[65:91] = PLAIN[97:123]


class Rolling:
    """Hashes of any stretches of a block of bytes, from running sums of scaled byte values."""

    _base = 0x9E3779B97F4A7C15
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, values: np.ndarray = PLAIN):
        if len(data) >= len(self._up):
            count = max(_BLOCK, len(data)) + 1
            Rolling._up, Rolling._down = (self._powers(b, count) for b in (self._base, pow(self._base, -1, 1 << 64)))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self._down[: len(data)], out=self._sums[1:])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._up[start] + (end - start).astype(np.uint64))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends."""
    apart = np.ones(len(data) + 2, bool)
    np.take(_IS_SEPARATOR, data, out=apart[1:-1])
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    return edges[::2], edges[1::2]


def _block_hashes(data: np.ndarray, leading: int | None) -> np.ndarray:
    start, end = word_bounds(data)
    return Rolling(data, _CASELESS)(start, np.minimum(end, start + leading) if leading else end)


def word_hashes(text: str | bytes | None, leading: int | None = None) -> np.ndarray:
    """One hash per word of the text, in order, or of the ``leading`` bytes of each. Long texts are taken in blocks that end
    between words, so memory stays bounded by the block and the longest word."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)
    if len(data) <= _BLOCK:
        return _block_hashes(data, leading)
    parts, start = [], 0
    while start < len(data):
        end = min(start + _BLOCK, len(data))
        while end < len(data) and not _IS_SEPARATOR[data[end]]:
            ahead = np.flatnonzero(_IS_SEPARATOR[data[end : end + _BLOCK]])
            end = end + int(ahead[0]) if len(ahead) else min(end + _BLOCK, len(data))
        parts.append(_block_hashes(data[start:end], leading))
        start = end
    return np.concatenate(parts)


def shingle_hashes(text: str | bytes | None, words: int) -> np.ndarray:
    """One hash per shingle of ``words`` words, in text order, repeats included."""
    return joined_hashes(word_hashes(text), words)


def joined_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """The shingle hashes of a sequence of word hashes."""
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for k in range(size):
        joined = joined * _MULTIPLIER + hashes[k : k + count]
    return mix(joined)


def word_lines(text: bytes) -> np.ndarray:
    """The number of the line that each word of :func:`word_hashes` stands in, from 0."""
    data = np.frombuffer(text, np.uint8)
    return np.searchsorted(np.flatnonzero(data == 10), word_bounds(data)[0])
