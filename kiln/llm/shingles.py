"""Words and word shingles of many texts at once, as NumPy arrays.

A word is a run of letters, digits or combining marks, compared in lower case.
All hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_CHUNK = 1 << 20


@cache
def word_characters() -> np.ndarray:
    """For every code point, whether it is a letter, digit or combining mark."""
    return np.fromiter((unicodedata.category(chr(i))[0] in "LNM" for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@cache
def _blank() -> np.ndarray:
    return np.fromiter((chr(i).isspace() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    inside = np.concatenate(([False], word_characters()[points], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@cache
def _unspaced() -> np.ndarray:
    """For every code point, whether it belongs to a script written without spaces between words."""
    # Thai and Lao; Burmese; Khmer; Chinese and Japanese with their punctuation and wide forms; further Chinese planes.
    blocks = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFF9F), (0x20000, 0x3FFFF)]
    out = np.zeros(sys.maxunicode + 1, bool)
    for low, high in blocks:
        out[low : high + 1] = True
    return out


def filled_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of characters that are not white space; in scripts without spaces, of every character."""
    filled = np.concatenate(([False], ~_blank()[points], [False]))
    alone = np.concatenate(([False], _unspaced()[points], [False]))
    edges = (filled[1:] != filled[:-1]) | alone[1:] | alone[:-1]
    return np.flatnonzero(edges & filled[1:]), np.flatnonzero(edges & filled[:-1])


def token_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word and of every run of other marks."""
    kind = np.zeros(len(points) + 2, np.int8)
    kind[1:-1] = np.where(word_characters()[points], 1, np.where(_blank()[points], 0, 2))
    edges = kind[1:] != kind[:-1]
    return np.flatnonzero(edges & (kind[1:] > 0)), np.flatnonzero(edges & (kind[:-1] > 0))


def hash_words(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its code points."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Whole words up to about _CHUNK characters; a longer word is a chunk of its own.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        size = 1 << max(20, (high - low - 1).bit_length())
        up, down = _powers(size)
        value = (points[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * down[s])
        at = to
    return out


def batches_by_size(texts: list[str | None], most: int = 1 << 21):
    """Consecutive slices of ``texts`` of about ``most`` characters; one long text is one slice."""
    at = size = 0
    for i, text in enumerate(texts):
        n = len(text or "") + 1
        if size and size + n > most:
            yield at, i
            at, size = i, 0
        size += n
    if at < len(texts):
        yield at, len(texts)


def shingle_texts(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, text after text, and where each text's begin.

    A text with fewer words has one shingle of all its words; one without any
    word has none.  The second array has one more entry than there are texts.
    """
    lowered = [(t or "").lower() for t in texts]
    points = code_points("\n".join(lowered))
    starts, ends = word_spans(points)
    hashes = hash_words(points, starts, ends)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered])))
    first = np.searchsorted(starts, begins)
    counts = np.diff(first)
    runs = np.where(counts >= words, counts - words + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    last = np.repeat(first[1:], runs)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        total = total * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(total), bounds
