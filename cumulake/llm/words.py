"""Hashing the words of many texts at once, straight from Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string array and the bounds of each text in them (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8), bounds


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (0 for white space), and which bytes belong to words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    in_word = np.ones(256, dtype=bool)
    in_word[[9, 10, 11, 12, 13, 32]] = False
    values[~in_word] = 0
    return values, in_word


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""

    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts ``data[bounds[i]:bounds[i + 1]]``, and the bounds of each text in them."""
    values, in_word = _tables()
    power, inverse = _powers(min(BLOCK, int(bounds[-1] - bounds[0]) + 1))
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        size = BLOCK
        while True:
            stop = min(at + size, end)
            word = in_word[data[at:stop]]
            if stop == end:
                break
            # End the block where a text or a word ends.
            text_end = int(bounds[np.searchsorted(bounds, stop, "right") - 1])
            gaps = np.flatnonzero(~word[-65536:])
            gap_end = stop - min(len(word), 65536) + int(gaps[-1]) + 1 if len(gaps) else at
            cut = max(text_end, gap_end)
            if cut > at:
                stop, word = cut, word[: cut - at]
                break
            size *= 2
        first = word.copy()
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        first[1:] &= ~word[:-1]
        first[inner] = word[inner]
        begins = np.flatnonzero(first)
        if len(begins):
            if stop - at > len(power):
                power, inverse = _powers(stop - at)
            sums = np.add.reduceat(values[data[at:stop]] * power[: stop - at], begins)
            hashes.append(mix(sums * inverse[begins]))
            starts.append(begins + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-grams of one text's word hashes; a shorter text is one n-gram."""
    if len(words) == 0:
        return words
    grams = np.zeros(max(1, len(words) - n + 1), dtype=np.uint64)
    for k in range(min(n, len(words))):
        grams += words[k : k + len(grams)] * np.uint64((_BASE * (2 * k + 3) | 1) % (1 << 64))
    return mix(grams)
