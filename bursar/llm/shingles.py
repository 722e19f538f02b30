"""Sets of hashed word shingles, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A to Z in
lower case. A text's set holds a 64-bit hash for each distinct run of
``width`` words; a shorter text is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

# So many bytes of text are hashed at once, a longer text by itself.
BLOCK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def scramble(x: np.ndarray) -> np.ndarray:
    """A mixing step that spreads every bit of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(factor: int, length: int) -> np.ndarray:
    out = np.ones(length, np.uint64)
    have = 1
    while have < length:
        more = min(have, length - have)
        out[have:have + more] = out[:more] * np.uint64(pow(factor, have, 1 << 64))
        have += more
    return out


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin among them (with the end)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = _SPACE[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    length = 1 << int(len(data)).bit_length()
    sums = np.cumsum(_BYTES[data] * _powers(_FACTOR, length)[:len(data)], dtype=np.uint64)
    words = scramble((sums[ends - 1] - sums[starts - 1]) * _powers(pow(_FACTOR, -1, 1 << 64), length)[starts])
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    return words, np.searchsorted(starts, bounds)


def _joined(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    found = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for i in range(width):
        found = scramble(found + words[i:i + len(found)] * np.uint64(2 * i + 1))
    return found


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, in order."""
    block: list[bytes] = []
    held = 0
    for i, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "surrogatepass").lower())  # of bytes: ASCII letters only
        held += len(block[-1])
        if held < BLOCK_BYTES and i + 1 < len(texts):
            continue
        words, at = _word_hashes(block)
        runs = _joined(words, width)
        for first, end in zip(at[:-1], at[1:], strict=True):
            if end - first >= width:
                yield np.unique(runs[first:end - width + 1])
            else:
                yield _joined(words[first:end], end - first) if end > first else runs[:0]
        block, held = [], 0
