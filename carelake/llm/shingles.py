"""Word shingles of a text as sorted 64-bit hashes, computed with numpy on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

WIDTH = 5

# A word is a run of bytes other than these; letters A-Z count as lower case.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW = 1 << 20
_FIRST = np.zeros(1, np.int64)


_SHIFT = np.uint64(29)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the input bits over the whole 64-bit word (invertible)."""
    x = (x ^ (x >> _SHIFT)) * _SPREAD
    x = (x ^ (x >> _SHIFT)) * _SPREAD
    return x ^ (x >> _SHIFT)


def _byte_codes() -> np.ndarray:
    b = np.arange(256)
    return _mix(np.where((b >= 65) & (b <= 90), b + 32, b).astype(np.uint64) + np.uint64(1))


def _powers(base: int) -> np.ndarray:
    p = np.full(_WINDOW + 1, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_CODES, _UP, _DOWN = _byte_codes(), _powers(_BASE), _powers(_INVERSE)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order. A text is read in windows of 1 MB, so memory stays bounded."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out, done, begun, length = [], 0, _CODES[:0], 0  # the last two: a word longer than its window, so far
    while done < len(data):
        part = data[done : done + _WINDOW]
        gap = _SPACE[part]
        if done + len(part) < len(data) and gap.any():  # end at a gap, so no word is cut
            part = part[: len(part) - int(gap[::-1].argmax())]
            gap = gap[: len(part)]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        edges = np.concatenate((_FIRST[: 1 - gap[0]], edges, _FIRST[: 1 - gap[-1]] + len(part)))
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * _UP[: len(part)], out=sums[1:])
        words = (sums[end] - sums[start]) * _DOWN[start]
        if length and gap[0]:
            words = np.concatenate((begun, words))
        elif length:
            words[:1] = begun + words[:1] * np.uint64(pow(_BASE, length, 2**64))
        done += len(part)
        if done < len(data) and not gap.any():
            begun, length = words, length + len(part)
        else:
            out.append(_mix(words))
            length = 0
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of every run of ``width`` words.

    A shorter text is one shingle, its whole word sequence; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(width, len(words))
    total = words[: len(words) - n + 1] + np.uint64(n)
    for i in range(1, n):  # the place of a word counts, so each has its own factor
        total = total + words[i : len(words) - n + 1 + i] * _UP[i]
    total = np.sort(_mix(total))
    return total[np.append(True, total[1:] != total[:-1])]
