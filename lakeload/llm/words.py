"""Hash every word of many texts at once, straight from Arrow's UTF-8 buffers.

A word's hash is a polynomial over its bytes modulo 2**64, with a random value
for each byte, so whole slices of a column are hashed by a few numpy passes
instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit values that look random; the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value each adds to a hash (0 outside words)."""

    inside: np.ndarray
    values: np.ndarray


def alphabet(inside: np.ndarray) -> Alphabet:
    """Words of the bytes marked in ``inside``; A to Z count as a to z."""
    values = constants(256, 7)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return Alphabet(inside, np.where(inside, values, np.uint64(0)))


def spaced_words() -> Alphabet:
    """Words end at ASCII white space only; punctuation belongs to them."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return alphabet(inside)


def plain_words() -> Alphabet:
    """Words are runs of ASCII letters and digits and of all non-ASCII characters."""
    inside = np.zeros(256, bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        inside[ord(first) : ord(last) + 1] = True
    inside[0x80:] = True
    return alphabet(inside)


class Words(NamedTuple):
    starts: np.ndarray  # byte positions in the slice
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1]


class TextSlice(NamedTuple):
    first: int  # row of the slice's first text in its column
    data: np.ndarray  # UTF-8 bytes of all texts of the slice
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]

    def words(self, letters: Alphabet) -> Words:
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = letters.inside[self.data]
        new_text = np.zeros(n + 1, bool)
        new_text[self.offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
        bounds = np.searchsorted(starts, self.offsets)
        if not len(starts):
            return Words(starts, ends, np.zeros(0, np.uint64), bounds)
        up, down = powers(n)
        hashes = mix(np.add.reduceat(letters.values[self.data] * up, starts) * down[starts])
        return Words(starts, ends, hashes, bounds)


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    if not len(column):
        return
    places = np.frombuffer(places, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(places, places[row] + size, "right")) - 1)
        yield TextSlice(row, data[places[row] : places[end]], places[row : end + 1] - places[row])
        row = end
