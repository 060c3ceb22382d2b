"""Words and word n-grams of whole Arrow text columns as 64-bit hashes.

Texts are handled as the UTF-8 bytes that Arrow stores, many texts at a time,
so the cost per word is a few vector operations rather than Python calls. A
word's hash is a polynomial over random byte codes, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 18

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, size=256, dtype=np.uint64)
_WEIGHTS = np.random.default_rng(21).integers(1, 1 << 63, size=16, dtype=np.uint64) | np.uint64(1)


class Texts(NamedTuple):
    """The joined bytes of some texts; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashes of all words in order; text i has words[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts; nulls count as empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, n)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def lower_table() -> np.ndarray:
    """Byte to byte: A-Z in lower case, white space as 0, all else as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(SPACES)] = 0
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(31))


def words(texts: Texts, table: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Hash every word: a longest run of bytes that ``table`` doesn't map to 0.

    With ``kinds``, a word also ends where the kind of the bytes changes.
    """
    data, offsets = table[texts.data], texts.offsets
    n = len(data)
    kind = (data != 0).astype(np.uint8) if kinds is None else np.where(data != 0, kinds[texts.data], 0)
    change = np.ones(n + 1, bool)
    change[1:n] = kind[1:] != kind[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    inside = kind[starts] != 0
    starts, ends = starts[inside], ends[inside]
    powers, inverses = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverses[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


_TABLES: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if not _TABLES or len(_TABLES[0]) < n:
        size = max(n, SLICE_BYTES)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            x = np.full(size, base, np.uint64)
            x[0] = 1
            made.append(np.multiply.accumulate(x))
        if size > 4 * SLICE_BYTES:
            return made[0][:n], made[1][:n]
        _TABLES[:] = made
    return _TABLES[0][:n], _TABLES[1][:n]


def ngrams(found: Words, n: int, skip: int = 0) -> Words:
    """Hash every run of ``n`` words inside one text.

    With ``skip``, the last word stands ``skip`` places further on.
    """
    span = n + skip
    hashes, bounds = found
    count = max(0, len(hashes) - span + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        at = k + (skip if k == n - 1 else 0)
        total += hashes[at : at + count] * _WEIGHTS[k]
    total = mix(total + np.uint64(span * 1000 + n))
    lengths = np.diff(bounds)
    runs = np.maximum(lengths - span + 1, 0)
    keep = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(keep, bounds[:-1][runs > 0], 1)
    np.add.at(keep, (bounds[:-1] + runs)[runs > 0], -1)
    return Words(total[np.cumsum(keep)[:count] > 0], np.concatenate([[0], np.cumsum(runs)]))
