"""Words and word sequences of whole Arrow text columns as 64-bit hashes.

Texts are handled as the UTF-8 bytes Arrow holds them in: a table of 256 flags
says which bytes belong to words, and a running polynomial hash over the bytes
gives the hash of every word at once.  No word becomes a Python object, so
cost and memory follow the bytes, and ``text_blocks`` bounds how many bytes
are worked on together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.Generator(np.random.PCG64(20250602)).integers(
    0, 1 << 64, 256, dtype=np.uint64, endpoint=False)
#: The same value for A-Z as for a-z, so hashing ignores ASCII case.
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]

#: Bytes of words separated by white space (space and tab to carriage return).
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of letters and digits: a-z, A-Z, 0-9 and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash (the 64-bit finaliser of MurmurHash3)."""
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


#: Bytes hashed together: few enough for their running sums to stay in the processor's cache.
_STRETCH = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, _U64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=_U64)


_RISING, _FALLING = _powers(_BASE, _STRETCH), _powers(_BASE_INVERSE, _STRETCH)


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (index of the first text, bytes, offsets of the texts in the bytes).
    Null texts count as empty.  A text longer than the limit comes alone.
    """
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    first = 0
    for chunk in chunks:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        n = len(chunk)
        if n:
            buffers = chunk.buffers()
            offsets = np.frombuffer(buffers[1], np.int64)[chunk.offset:chunk.offset + n + 1]
            data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
            at = 0
            while at < n:
                end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
                end = min(n, max(at + 1, end))
                yield first + at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
                at = end
        first += n


@dataclass
class Words:
    """The words of a block of texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, of: np.ndarray = SPACED,
          fold_case: bool = True) -> Words:
    """Hash every maximal run of word bytes inside each text."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = of[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts + 1]
    stops[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _run_hashes(data, starts, ends, _FOLDED if fold_case else _LETTERS)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def _run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hash the runs of bytes from ``starts`` to ``ends`` (ascending and apart).

    The running sum over all bytes is kept only where a run starts or ends, so
    memory follows the number of runs, however long the text is.
    """
    before, after, scale = np.empty(len(starts), _U64), np.empty(len(starts), _U64), np.empty(len(starts), _U64)
    total = np.zeros(1, _U64)
    sums = np.empty(_STRETCH + 1, _U64)
    for at in range(0, len(data), _STRETCH):
        part = data[at:at + _STRETCH]
        n = len(part)
        sums[:1] = total
        np.multiply(letters[part], _RISING[:n] * _U64(pow(_BASE, at, 1 << 64)), out=sums[1:n + 1])
        np.cumsum(sums[:n + 1], out=sums[:n + 1])
        total = sums[n:n + 1].copy()
        a, b = np.searchsorted(starts, (at, at + n))
        before[a:b] = sums[starts[a:b] - at]
        scale[a:b] = _FALLING[starts[a:b] - at] * _U64(pow(_BASE_INVERSE, at, 1 << 64))
        a, b = np.searchsorted(ends, (at, at + n), "right")
        after[a:b] = sums[ends[a:b] - at]
    return mix((after - before) * scale + (ends - starts).astype(_U64))


_PLACES = mix(np.arange(1, 65, dtype=_U64)) | _U64(1)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total = np.full(n, length, _U64)
    for j in range(length):
        total += hashes[j:j + n] * _PLACES[j]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = 5) -> Iterator[np.ndarray]:
    """The distinct word shingles of each text, sorted; a shorter text is one shingle."""
    found = words(data, offsets)
    runs = sequences(found.hashes, length)
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= length:
            own = np.sort(runs[a:b - length + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        else:
            yield sequences(found.hashes[a:b], b - a) if b > a else np.zeros(0, _U64)
