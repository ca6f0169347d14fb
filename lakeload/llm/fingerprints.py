"""Fingerprints of documents that tell how much two versions have in common.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs: every
paragraph's digest is added to a few cells.  Subtracting two fingerprints
cancels what both texts hold, and peeling cells that are left with a single
digest recovers the paragraphs in which they differ.  If too many are left to be
peeled, the comparison is made again with larger tables.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import read_table

#: Cells of a stored fingerprint; a retry has four times as many as the try before.
CELLS = 12
_MASK = 2**64 - 1
#: A line, cut after the first sentence end beyond 80 characters, so that a long paragraph has several digests.
_PARAGRAPHS = re.compile(r"[^\n]{80,400}?[.!?](?=\s)|[^\n]{1,400}").findall


def paragraph_digests(text: str) -> list[int]:
    """A 64-bit digest of each paragraph; the same one again has another digest."""
    seen: Counter[str] = Counter()
    digests = []
    for paragraph in _PARAGRAPHS(text):
        digests.append(xxhash.xxh3_64_intdigest(paragraph, seen[paragraph]))
        seen[paragraph] += 1
    return digests


def _check(digest: int) -> int:
    return (digest * 0xD6E8FEB86659FD93 & _MASK) >> 32


def _cells(digest: int, third: int) -> tuple[int, int, int]:
    """One cell in each third of the table."""
    return (
        (digest & 0x1FFFFF) % third,
        third + (digest >> 21 & 0x1FFFFF) % third,
        2 * third + (digest >> 42) % third,
    )


class Sketch:
    """``size`` cells, each with the number, the XOR and the XOR of the checks of its digests."""

    def __init__(self, digests: list[int], size: int = CELLS):
        self.size = size
        self.counts, self.keys, self.checks = [0] * size, [0] * size, [0] * size
        for digest in digests:
            self._add(digest, 1)

    def _add(self, digest: int, count: int) -> None:
        check = _check(digest)
        for i in _cells(digest, self.size // 3):
            self.counts[i] += count
            self.keys[i] ^= digest
            self.checks[i] ^= check

    def __str__(self) -> str:
        cells = zip(self.counts, self.keys, self.checks)
        return base64.b64encode(b"".join(struct.pack("<IQI", *cell) for cell in cells)).decode()

    def differing(self, other: Sketch) -> tuple[list[int], list[int]] | None:
        """The digests that only this one and only the other one holds; None if they can't be peeled."""
        rest = Sketch([], self.size)
        rest.counts = [a - b for a, b in zip(self.counts, other.counts)]
        rest.keys = [a ^ b for a, b in zip(self.keys, other.keys)]
        rest.checks = [a ^ b for a, b in zip(self.checks, other.checks)]
        found: tuple[list[int], list[int]] = ([], [])
        single = list(range(self.size))
        while single:
            i = single.pop()
            count, digest = rest.counts[i], rest.keys[i]
            if abs(count) == 1 and rest.checks[i] == _check(digest):
                found[count < 0].append(digest)
                rest._add(digest, -count)
                single.extend(_cells(digest, self.size // 3))
        return None if any(rest.counts) or any(rest.keys) else found


def likeness(a: list[int], b: list[int], sketch_a: Sketch, sketch_b: Sketch) -> float:
    """The share of all paragraphs of two texts that both hold, 0 to 1; two empty texts are alike."""
    size = sketch_a.size
    while (found := sketch_a.differing(sketch_b)) is None:
        size *= 4
        sketch_a, sketch_b = Sketch(a, size), Sketch(b, size)
    apart, total = len(found[0]) + len(found[1]), len(a) + len(b)
    return (total - apart) / (total + apart) if total else 1.0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by slice in descending id; the last row of a slice only serves the one before."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last = None
    for batch in batches:
        rows = []
        for slice_, tail, id_, text in zip(*(batch[c].to_pylist() for c in ("slice", "tail", "id", "text"))):
            text = text or ""
            digests = paragraph_digests(text)
            sketch = Sketch(digests)
            if last and last[0] == slice_ and not last[1]:
                _, _, last_id, last_text, last_digests, last_sketch = last
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                edited_digests = paragraph_digests(edited)
                edited_sketch = Sketch(edited_digests)
                rows.append(
                    (
                        last_id,
                        len(last_text),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        str(last_sketch),
                        str(edited_sketch),
                        likeness(last_digests, edited_digests, last_sketch, edited_sketch),
                        likeness(last_digests, digests, last_sketch, sketch),
                    )
                )
            last = (slice_, tail, id_, text, digests, sketch)
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)


def compare_versions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    The edited text has its last half replaced by as much of the beginning of
    the next document, in descending order of id; after the last one comes the
    first.  ``near_edited`` and ``near_next`` tell how like the text's
    fingerprint is to those of its edited version and of the next document.
    A null text is empty.  Ids are whole numbers; a null id comes last, and
    rows with equal ids are ordered by text.

    The order is cut into slices, each sorted by itself; a slice also gets the
    first document of the slice after it.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    key = F.coalesce("id", F.lit(-(2**63)))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(key, [i / n for i in range(1, n + 1)], 20 * n), F.max(key)).first()
    tops = sorted({*(cuts[0] or []), cuts[1]} - {None}, reverse=True)  # the first id of each slice
    own = F.size(F.filter(F.array(*map(F.lit, tops)), lambda top: top >= key)) - 1 if tops else F.lit(0)
    before = F.pmod(own - 1, F.lit(max(1, len(tops))))
    place = lambda slice_, tail: F.struct(slice_.alias("slice"), F.lit(tail).alias("tail"))
    places = F.when(key.isin(tops), F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))
    compared = (
        rows.select("id", "text", F.inline(places))
        .repartition("slice")
        .sortWithinPartitions("slice", "tail", F.desc_nulls_last("id"), "text")
        .mapInArrow(
            _compare,
            "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
    return compared.withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprints of all documents and their likeness to edited texts and neighbours."""
    return compare_versions(read_table(spark, data_dir, "documents"))
