"""Words, word hashes and shingles of whole texts, for a batch of texts at a time.

Words are runs of characters other than the six ASCII white-space characters, with A-Z lower-cased. Everything
here works on the UTF-8 bytes, where this definition holds byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_SPACES = [0x20, *range(0x09, 0x0E)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), _SPACES)
_IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
_BYTE_VALUE = mixed(_LOWER.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
_BASE = 0x2545F4914F6CDD1D  # odd, so it has an inverse modulo 2**64
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


def _chunks(data: bytes) -> Iterator[tuple[int, int]]:
    """Cut at blanks into pieces of about CHUNK_BYTES, so that long texts need little memory."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = len(data) if end < 0 else end + 1
        yield at, end
        at = end


def word_hashes(texts: list[str | None], split_at_signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and where each text's words begin (one more entry at the end).

    With ``split_at_signs`` all ASCII characters but letters and digits separate words.
    """
    separates = _IS_SIGN if split_at_signs else _IS_SPACE
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(parts) + b" "
    hashes, begins = [], []
    for at, end in _chunks(data):
        a = np.frombuffer(data, np.uint8, end - at, at)
        edge = np.diff(separates[a].astype(np.int8), prepend=1)
        first, after = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[a] * _powers(_BASE, len(a)))])
        after = np.append(after, len(a))[: len(first)]
        hashes.append(mixed((sums[after] - sums[first]) * _powers(pow(_BASE, -1, 2**64), len(a))[first]))
        begins.append(first + at)
    starts = np.cumsum([0] + [len(p) + 1 for p in parts])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(parts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted; fewer words count as one run, no words as none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    run = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        run = (run + words[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed(run))
