"""Grade documents by ordinal regression on hashed words and word shapes.

One set of weights gives a text its place on a scale, and ordered thresholds
cut the scale into grades (a cumulative-link model with the logistic link).
The features of a text are the shares that each hashed word, and each hashed
shape of a word's first and last characters, have among its words.  A word that
follows itself has a shape of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.llm.examples import labelled_examples
from lakeload.llm.words import TextSlice, spaced_words, text_slices
from lakeload.session import read_table, shared_root

#: Labelled documents that the model is fitted on, at most.
MAX_EXAMPLES = 8000
WORD_FEATURES = 1 << 15
SHAPE_FEATURES = 1 << 10
_SIZE = WORD_FEATURES + SHAPE_FEATURES


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; grade j or more lies above thresholds[j - 1]

    def at_least(self, place: np.ndarray) -> np.ndarray:
        """For each place on the scale the probability of grade 1 or more, 2 or more, and so on."""
        return _sigmoid(np.asarray(place)[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _shapes() -> np.ndarray:
    """Small letters are alike, and so are capitals, digits and characters beyond ASCII."""
    kind = np.arange(256)
    for first, last in (("a", "z"), ("A", "Z"), ("0", "9")):
        kind[ord(first) : ord(last) + 1] = ord(first)
    kind[0x80:] = ord("a")
    return kind


def word_features(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two features for each word, and the bounds of the texts among the words."""
    words = piece.words(spaced_words())
    kind = _shapes()
    last = kind[piece.data[words.ends - 1]]
    inner = kind[piece.data[np.maximum(words.ends - 2, words.starts)]]
    first = kind[piece.data[words.starts]]
    shape = (first * 40503 + inner * 9973 + last * 31) % (SHAPE_FEATURES - 1) + WORD_FEATURES + 1
    shape[1:][words.hashes[1:] == words.hashes[:-1]] = WORD_FEATURES  # the same word again
    return (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64), shape, words.bounds


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, shares = [], []
        for piece in text_slices(batch["text"]):
            word, shape, bounds = word_features(piece)
            for start, end in zip(bounds[:-1], bounds[1:]):
                found, counts = np.unique(np.append(word[start:end], shape[start:end]), return_counts=True)
                features.append(found.astype(np.int32).tobytes())
                shares.append((counts / max(1, end - start)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(features, pa.binary()), pa.array(shares, pa.binary())], ["grade", "features", "shares"])


def fit_grades(grades: np.ndarray, sizes: np.ndarray, column: np.ndarray, share: np.ndarray, rounds: int = 200) -> GradeModel:
    """Maximum likelihood with a small penalty on the weights, by gradient steps of adapted size (Adam).

    Grades are whole numbers from 0; without examples, or with a single grade, every text gets the same odds.
    The features of all examples stand in a row: ``sizes`` tells how many each has, ``column`` which, ``share`` their shares.
    """
    n, levels = len(grades), max(2, int(grades.max(initial=0)) + 1)
    above = np.array([(np.sum(grades >= j) + 1) / (n + 2) for j in range(1, levels)])
    start = np.maximum.accumulate(-np.log(above / (1 - above)))
    if not n:
        return GradeModel(np.zeros(_SIZE), start)
    row = np.repeat(np.arange(n, dtype=np.int32), sizes)
    theta = np.append(np.zeros(_SIZE), start)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, cuts = theta[:_SIZE], theta[_SIZE:]
        place = np.bincount(row, weights[column] * share, n)
        below = np.column_stack([np.zeros(n), _sigmoid(cuts[None, :] - place[:, None]), np.ones(n)])
        upper, lower = below[np.arange(n), grades + 1], below[np.arange(n), grades]
        chance = np.maximum(upper - lower, 1e-9)
        gradient = np.empty_like(theta)  # of minus the mean log likelihood
        gradient[:_SIZE] = np.bincount(column, (1 - upper - lower)[row] * share, _SIZE) / n + 1e-5 * weights
        cut_slope = np.zeros(levels + 1)
        np.add.at(cut_slope, grades + 1, -upper * (1 - upper) / chance)
        np.add.at(cut_slope, grades, lower * (1 - lower) / chance)
        gradient[_SIZE:] = cut_slope[1:levels] / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta[_SIZE:] = np.maximum.accumulate(theta[_SIZE:])
    return GradeModel(theta[:_SIZE], theta[_SIZE:])


def fit_quality(documents: DataFrame, labels: DataFrame, grade: Column, id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit on at most ``MAX_EXAMPLES`` rows of ``labels`` that have a grade."""
    rated = labels.select(id_col, grade.cast("int").alias("grade")).where("grade >= 0")
    texts = documents.select(id_col, F.col(text_col).alias("text"))
    examples = labelled_examples(texts, rated, MAX_EXAMPLES, id_col).select("grade", "text")
    # Made in parallel, then read part by part, so that the driver holds each example's features once and in their short form.
    shared_root(documents.sparkSession)
    found = examples.mapInArrow(_example_features, "grade int, features binary, shares binary").checkpoint()
    grades, sizes, features, shares = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for row in found.coalesce(8).toLocalIterator():
        grades.append([row.grade])
        features.append(np.frombuffer(row.features, np.int32))
        shares.append(np.frombuffer(row.shares, np.float32))
        sizes.append([len(features[-1])])
    return fit_grades(*map(np.concatenate, (grades, sizes, features, shares)))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value.weights
        for batch in batches:
            places = []
            for piece in text_slices(batch["text"]):
                word, shape, bounds = word_features(piece)
                sums = np.append(0.0, np.cumsum(weights[word] + weights[shape]))
                places.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))
            odds = model.value.at_least(np.concatenate([np.zeros(0), *places]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(odds.sum(axis=1)), pa.array(odds[:, 0])],
                ["row", "text", "expected_grade", "acceptable"],
            )

    return run


def grade_documents(documents: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``expected_grade`` and ``acceptable``, the probability of any grade above 0.

    A text without words (null or empty) stands in the middle of the scale, at
    0.  Input columns with the two new names are replaced.
    """
    rest = [c for c in documents.columns if c not in (text_col, "expected_grade", "acceptable")]
    rows = documents.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(text_col).alias("text"))
    added = [T.StructField("expected_grade", T.DoubleType()), T.StructField("acceptable", T.DoubleType())]
    scored = rows.mapInArrow(_score(documents.sparkSession.sparkContext.broadcast(model)), T.StructType([*rows.schema.fields, *added]))
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in documents.columns if c in rest or c == text_col]
    return scored.select(*columns, "expected_grade", "acceptable")


def rating() -> Column:
    """0 for poor text, 1 for good text that is toxic, 2 for other good text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability that it is acceptable, and the decision."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"), rating())
    return grade_documents(documents, model).select(
        "doc_id", "expected_grade", "acceptable", (F.col("acceptable") >= 0.5).alias("kept")
    )
