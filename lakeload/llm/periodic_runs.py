"""Find stretches of text that repeat with a fixed period, and collapse them to one period.

A run is a stretch of words in which words ``period`` apart are identical, at
least three periods and 24 words long.  Periods are looked for at dyadic scales: blocks of 4,
8, 16 ... words are compared with all places from two to four block lengths
further on.  At each place the sum of squared differences between the block and
the text is zero exactly if the block occurs there; the sums for all places of a
block come from one convolution, by a number-theoretic transform, so without
rounding.  A run always holds three blocks in a row that occur at its period's
distance.  These distances are the seeds: comparing word by word from there, to
both sides, gives the run's borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import Alphabet, TextSlice, constants, mix, spaced_words, text_slices

MIN_WORDS = 24
MIN_PERIODS = 3
#: A prime of the form 3 * 2**30 + 1: there are roots of unity for blocks of any length, and products fit 64 bits.
PRIME = 3 * 2**30 + 1
_GENERATOR = 5
_P = np.uint64(PRIME)
_ROOTS: dict[tuple[int, bool], np.ndarray] = {}
#: Numbers that are transformed at once.
_CHUNK = 1 << 18


def _roots(n: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``n``."""
    if (n, inverse) not in _ROOTS:
        root = pow(_GENERATOR, (PRIME - 1) // n * (-1 if inverse else 1), PRIME)
        found = np.ones(1, np.uint64)
        while len(found) < n // 2:
            found = np.concatenate([found, found * np.uint64(pow(root, len(found), PRIME)) % _P])
        _ROOTS[n, inverse] = found
    return _ROOTS[n, inverse]


def _reduced(x: np.ndarray) -> np.ndarray:
    """Numbers below twice the prime, modulo the prime; smaller ones wrap around when it is taken off."""
    return np.minimum(x, x - _P)


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order; overwrites ``rows``."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        apart = _reduced(low + (_P - high)) * _roots(2 * half, False) % _P
        low[...] = _reduced(low + high)
        high[...] = apart
        half //= 2
    return rows


def _transform_back(rows: np.ndarray) -> np.ndarray:
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turned = high * _roots(2 * half, True) % _P
        high[...] = _reduced(low + (_P - turned))
        low[...] = _reduced(low + turned)
        half *= 2
    return rows * np.uint64(pow(n, -1, PRIME)) % _P


def block_occurrences(numbers: np.ndarray, starts: np.ndarray, size: int, near: int, far: int) -> np.ndarray:
    """Whether the block of ``size`` numbers at each start occurs again ``near`` to ``far`` places on.

    ``numbers`` are below the prime and go on for ``size + far`` places after
    each start.  One row for each start, one column for each distance; a block
    that occurs is always found.  Squared differences that happen to add up to a
    multiple of the prime look like an occurrence too.
    """
    width = far - near + size
    n = 1 << (width - 1).bit_length()
    squares = np.append(np.uint64(0), np.cumsum(numbers * numbers % _P))
    found = np.empty((len(starts), far - near + 1), bool)
    for i in range(0, len(starts), max(1, _CHUNK // n)):
        some = starts[i : i + max(1, _CHUNK // n), None]
        block, window = np.zeros((2, len(some), n), np.uint64)
        block[:, :size] = numbers[some + np.arange(size)][:, ::-1]
        window[:, :width] = numbers[some + near + np.arange(width)]
        products = _transform_back(_transform(block) * _transform(window) % _P)[:, size - 1 : width]
        places = some + np.arange(near, far + 1)
        sums = squares[some + size] - squares[some] + squares[places + size] - squares[places]
        found[i : i + len(some)] = sums % _P == 2 * products % _P
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many of their first values two arrays share, looking at longer and longer pieces."""
    at, size, end = 0, 64, min(len(a), len(b))
    while at < end:
        apart = a[at : min(at + size, end)] != b[at : min(at + size, end)]
        first = int(apart.argmax())
        if apart[first]:
            return at + first
        at, size = at + size, 2 * size
    return end


def _repeats_itself(words: np.ndarray) -> bool:
    """Whether ``words`` are two or more copies of a shorter stretch."""
    n = rest = len(words)
    factor = 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            if np.array_equal(words[n // factor :], words[: n - n // factor]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period, in a row of 64-bit word hashes.

    No text in the row is longer than ``longest`` words; between texts stand
    values that occur only once.
    """
    n, runs = len(words), []
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)  # distance to the next place of the same word
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    numbers = None
    period, until = np.zeros(n, np.int64), np.zeros(n, np.int64)  # the run found first at each place
    size = 4
    while (near := 2 * size if size > 4 else 1) * MIN_PERIODS <= longest:
        far = 4 * size - 1
        # In a block that occurs again within `far` words, every single word does; most text ends here.
        blocks = again[: n - n % size].reshape(-1, size).max(axis=1, initial=0) <= far
        three = np.flatnonzero(blocks[:-2] & blocks[1:-1] & blocks[2:])
        if len(three):
            if numbers is None:
                numbers = words % _P
            wanted = np.unique(three[:, None] + np.arange(3))
            padded = np.append(numbers, np.zeros(size + far, np.uint64))
            zero = block_occurrences(padded, wanted * size, size, near, far)
            row = np.searchsorted(wanted, three)
            seeds = zero[row] & zero[row + 1] & zero[row + 2]
            seeds[1:] &= ~(seeds[:-1] & (np.diff(three) == 1)[:, None])  # the first of a chain is enough
            distances, chains = np.nonzero(seeds.T)
            for start, distance in zip((three[chains] * size).tolist(), (distances + near).tolist()):
                if period[start] and distance % period[start] == 0 and until[start] >= start + distance + 3 * size:
                    continue  # a multiple of a known period
                first = start - _common(words[:start][::-1], words[distance : start + distance][::-1])
                end = start + _common(words[start:], words[start + distance :]) + distance
                if end - first < max(MIN_WORDS, MIN_PERIODS * distance) or _repeats_itself(words[first : first + distance]):
                    continue
                runs.append((first, end - first, distance))
                free = first + np.flatnonzero(period[first:end] == 0)
                period[free], until[free] = distance, end
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _slice_runs(piece: TextSlice, letters: Alphabet) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """The number of words and the runs of each text of a slice."""
    words = piece.words(letters)
    sizes = np.diff(words.bounds)
    texts = len(sizes)
    row = np.insert(words.hashes, words.bounds[1:], mix(np.arange(texts, dtype=np.uint64)))  # a border after each text
    starts = words.bounds[:-1] + np.arange(texts)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
    for start, length, period in find_runs(row, int(sizes.max())):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    yield from zip(sizes.tolist(), runs)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside = spaced_words().inside
    letters = Alphabet(inside, np.where(inside, constants(256, 7), np.uint64(0)))  # capitals count
    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    for batch in batches:
        sizes, found, texts = [], [], []
        for piece in text_slices(batch["text"]):
            data = piece.data.tobytes()
            for (n, runs), start, end in zip(_slice_runs(piece, letters), piece.offsets.tolist(), piece.offsets[1:].tolist()):
                words = data[start:end].split()
                if runs:
                    kept = np.ones(n, bool)
                    for first, length, period in runs:
                        kept[first + period : first + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                sizes.append(n)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(found, run_type), pa.array(texts, pa.string())],
            ["id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for each document.

    Words are separated by ASCII white space and compared letter by letter.
    ``runs`` holds the start (the first word is 0), length and smallest period of
    every run that no neighbouring word extends, by start and period; runs can
    overlap.  ``collapsed`` is the text without the words that stand in a run after
    its first period, its words joined by single blanks.  A null or empty
    text has no words and an empty ``collapsed``.  Every row is treated by itself,
    repeated ones and those without an id too.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = "array<struct<start:long,length:long,period:long>>"
    found = rows.mapInArrow(_collapse, f"id {id_type}, n_words long, runs {runs}, collapsed string")
    return found.withColumnRenamed("id", id_col)
