"""Tell the language of texts with error-correcting output codes.

Every language has a codeword, and for each of its bits there is a classifier
that tells from short runs of letters on which side a text stands.  All bits are read
from a text, and the language whose codeword they fit best is chosen, so some
bits may be wrong.  A bit counts as much as it proved right on that language's
texts; if a second language fits nearly as well, the text is marked ambiguous.

The classifiers weigh how often each run of letters occurs on either side.  Spark
counts them over all texts of known language, and rates every bit on all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import TextSlice, text_slices
from lakeload.session import read_table, run_folder

#: Runs of 1 to so many bytes are counted.
GRAM_BYTES = 4
#: Different counts for runs of bytes; each run is hashed to one of them.
BUCKETS = 1 << 13
#: A text whose language fits less surely than this is ambiguous.
SURE = 0.9
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; no two are alike, and no column is all one sign.

    Up to five languages get every way to part them.  For more, the best of
    fixed random codes is taken: the one whose nearest two rows differ most.
    """
    if languages <= 5:
        columns = np.arange(1, 2 ** max(0, languages - 1))
        return np.where(columns[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random, best, apart = np.random.default_rng(languages), None, 0
    size = 10 * int(np.ceil(np.log2(languages)))
    while best is None or random.random() > 0.01:
        code = random.choice([-1, 1], (languages, size))
        agree = code @ code.T - 2 * size * np.eye(languages, dtype=int)
        least = (size - agree.max()) // 2
        if least > apart and (abs(code.sum(axis=0)) < languages).all():
            best, apart = code, least
    return best


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # for each bucket and bit, what one run of bytes adds to the odds of +1


def gram_buckets(piece: TextSlice) -> np.ndarray:
    """For each length a row with the bucket of the run of bytes that begins at each byte.

    Capitals A to Z count as small letters, and all other ASCII characters but
    letters as one and the same.  A run that leaves its text is in the bucket ``BUCKETS``.
    """
    kind = np.arange(256, dtype=np.uint32)
    kind[: ord("a")] = ord(" ")
    kind[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    kind[ord("z") + 1 : 0x80] = ord(" ")
    letters, n = kind[piece.data], len(piece.data)
    found = np.full((GRAM_BYTES, n), BUCKETS, np.int64)
    left = np.repeat(piece.offsets[1:], np.diff(piece.offsets)) - np.arange(n)  # bytes up to the text's end
    gram = np.full(n, 7, np.uint32)
    for k in range(min(GRAM_BYTES, n)):
        gram = gram[: n - k] * np.uint32(0x01000193) + letters[k:] + np.uint32(1)
        mixed = (gram ^ gram >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(19)
        found[k, : n - k] = np.where(left[: n - k] > k, mixed, BUCKETS)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language of the partition has each bucket."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["known"].to_pylist()
        for piece in text_slices(batch["text"]):
            grams, ends = gram_buckets(piece), piece.offsets.tolist()
            for row, (start, end) in enumerate(zip(ends, ends[1:]), piece.first):
                counts = np.bincount(grams[:, start:end].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                if languages[row] in totals:
                    totals[languages[row]] += counts
                else:
                    totals[languages[row]] = counts
    for language, counts in totals.items():
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(some), pa.string()), pa.array(some), pa.array(counts[some])], ["known", "bucket", "n"])


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (known: the language, text)."""
    counts = texts.mapInArrow(_count, "known string, bucket long, n long").groupBy("known", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most a row for each language and bucket
    languages = sorted(set(table["known"].to_pylist()))
    shares = np.zeros((len(languages), BUCKETS))
    shares[np.searchsorted(np.array(languages, object), table["known"].to_pylist()), table["bucket"].to_numpy()] = table["n"].to_numpy()
    # Each language weighs the same, however many texts it has.
    shares = (shares + 0.5) / (shares.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    plus, minus = (shares.T @ (code == side) / np.maximum(1, (code == side).sum(axis=0)) for side in (1, -1))
    # Runs of all lengths overlap, so each counts for a share only.
    return LanguageModel(languages, code, (np.log(plus) - np.log(minus)) / GRAM_BYTES)


def _read_bits(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.vstack([model.value.weights, np.zeros(model.value.weights.shape[1])])
        for batch in batches:
            bits = [np.zeros((0, weights.shape[1]))]
            for piece in text_slices(batch["text"]):
                grams, ends = gram_buckets(piece), piece.offsets.tolist()
                for start, end in zip(ends, ends[1:]):
                    counts = np.bincount(grams[:, start:end].ravel(), minlength=BUCKETS + 1)
                    some = np.flatnonzero(counts)
                    bits.append(np.einsum("g,gb->b", counts[some], weights[some])[None])
            table = np.concatenate(bits)
            ends = pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32())
            odds = pa.ListArray.from_arrays(ends, pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["known"], batch["letters"], odds], ["id", "known", "letters", "odds"])

    return run


def _decode(languages: list[str], code: np.ndarray, trust: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array(batch["odds"].to_pylist(), float).reshape(len(batch), code.shape[1])
            loss = np.stack([np.logaddexp(0, -odds * word) @ weight for word, weight in zip(code, trust)], axis=1)
            fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
            chosen, score = loss.argmin(axis=1), 1 / fit.sum(axis=1)
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([languages[i] if known else UNKNOWN for i, known in zip(chosen, letters)], pa.string()),
                    pa.array(np.where(letters, score, 0.0)),
                    pa.array(np.where(letters, score < SURE, True)),
                ],
                ["id", "language", "score", "ambiguous"],
            )

    return run


def identify_languages(documents: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, language, score, ambiguous)`` for each document.

    ``known`` gives the language of the rows to learn from and null for all
    others; it has no part in the answers themselves.  ``score`` tells from 0 to 1 how
    surely the language was chosen among those learned.  A text without a
    letter, a null one and any text when nothing could be learned gets ``und`` and
    the score 0.  Repeated rows get the same answer.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_col].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = documents.select(F.col(id_col).alias("id"), known.cast("string").alias("known"), F.col(text_col).alias("text"))
    rows = rows.select("id", "known", "text", letters)
    model = fit_languages(rows.where("known IS NOT NULL AND letters").select("known", "text"))
    if not model.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    folder = run_folder(spark, "languages")
    read = _read_bits(spark.sparkContext.broadcast(model))
    rows.mapInArrow(read, f"id {id_type}, known string, letters boolean, odds array<double>").write.parquet(folder)
    bits = spark.read.parquet(folder)
    return bits.mapInArrow(
        _decode(model.languages, model.code, _trust(bits, model)), f"id {id_type}, language string, score double, ambiguous boolean"
    ).withColumnRenamed("id", id_col)


def _trust(bits: DataFrame, model: LanguageModel) -> np.ndarray:
    """What each bit counts for each language: how much more often than not it was right on its texts, in shares of 1."""
    plus = [F.avg((F.col("odds")[i] > 0).cast("double")).alias(f"bit{i}") for i in range(model.code.shape[1])]
    found = {r[0]: np.array(r[1:], float) for r in bits.where("known IS NOT NULL AND letters").groupBy("known").agg(F.count("*"), *plus).collect()}
    right = np.array([np.where(word > 0, found[x][1:], 1 - found[x][1:]) for x, word in zip(model.languages, model.code)])
    surplus = np.maximum(2 * right - 1, 1e-3).reshape(model.code.shape)
    return surplus * model.code.shape[1] / np.maximum(surplus.sum(axis=1, keepdims=True), 1e-9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents; a quarter of them, by checksum of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(read_table(spark, data_dir, "documents"), F.when(~held_out, F.col("lang")))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous")
