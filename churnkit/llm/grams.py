"""64-bit numbers for words and for runs of words, computed for a whole text at once.

Equal words always get equal numbers, on every machine.  Different words get
different ones but for a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np

#: Maps A-Z to a-z and leaves other bytes; words are split at ASCII white space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Also maps every ASCII byte that is neither letter nor digit to a space.
LOWER_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
PIECE = 1 << 16

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, PIECE + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_at(text: bytes, fold: bytes = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One number for each word of a UTF-8 text, in order, after mapping bytes by ``fold``; and where words start and end."""
    data, found, at = text.translate(fold), [], 0
    while at < len(data):
        end = at + PIECE
        if end < len(data):  # a piece ends at a blank
            while end < len(data) and not BLANK[data[end]]:
                end += 1
        piece = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        edge = np.flatnonzero(np.diff(np.concatenate(([True], BLANK[piece], [True])).view(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * powers(BASE, len(piece)), out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * powers(INVERSE, len(piece) + 1)[starts]), starts + at, ends + at))
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def word_numbers(text: bytes, fold: bytes = LOWER) -> np.ndarray:
    """One number for each word of a text, in order."""
    return words_at(text, fold)[0]


def run_numbers(words: np.ndarray, width: int) -> np.ndarray:
    """One number for each run of ``width`` consecutive words; fewer words make one run, none make none."""
    if not len(words):
        return words
    short, width = len(words) < width, min(width, len(words))
    total = np.full(len(words) - width + 1, width if short else 0, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : len(words) - width + 1 + k]
    return mix(total)


def shingles(text: str | None, width: int, fold: bytes = LOWER) -> np.ndarray:
    """The sorted, distinct numbers of a text's word runs."""
    return np.unique(run_numbers(word_numbers((text or "").encode(errors="replace"), fold), width))
