"""Score toxicity by the nearest labelled examples under TF-IDF cosine.

The examples are kept as an inverted index: for each term the examples that hold
it, cut into blocks, with the greatest weight in each block.  A text's terms give
an upper bound for every block; blocks are scored from the highest bound down,
until no further one can hold a nearer example than those found.  The result is
exactly that of comparing all examples.

Only terms that go with a label beyond chance are compared.  Under all terms, texts
on the same subject are nearest, whatever their label.

The neighbours vote with weights that fall with their distance, and leave-one-out
votes of the examples themselves turn a vote into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.examples import array_rows, labelled_examples
from lakeload.llm.words import TextSlice, plain_words, text_slices
from lakeload.session import read_table

#: Labelled documents in the index, at most.
MAX_EXAMPLES = 8000
NEIGHBOURS = 25
BLOCK = 64


class Neighbours(NamedTuple):
    examples: np.ndarray  # nearest first
    similarity: np.ndarray


def text_terms(piece: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each text, as hashes in ascending order, and how often each occurs."""
    words = piece.words(plain_words())
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield np.unique(words.hashes[start:end], return_counts=True)


class ExampleIndex:
    """Labelled examples by term, and the votes of the nearest ones."""

    def __init__(self, ids: list, labels: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]):
        rows = np.repeat(np.arange(len(ids)), [len(x) for x in terms])
        flat = np.concatenate([np.zeros(0, np.uint64), *terms])
        times = np.concatenate([np.zeros(0), *counts])
        self.vocabulary, self.idf = self._choose_terms(flat, labels[rows], labels)
        # Examples with the same strongest term stand together, so that blocks differ.
        weights, places, rows = self._weigh(flat, times, rows, len(ids))
        strongest = np.full(len(ids), len(self.vocabulary))
        by_weight = np.argsort(weights, kind="stable")
        strongest[rows[by_weight]] = places[by_weight]
        order = np.argsort(strongest, kind="stable")
        self.ids, self.labels = [ids[i] for i in order], labels[order]
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        rows = rank[rows]
        order = np.lexsort((rows, places))
        self.rows, self.weights, places = rows[order], weights[order], places[order]
        self.first = np.searchsorted(places, np.arange(len(self.vocabulary) + 1))
        blocks = self.rows // BLOCK
        new = np.flatnonzero(np.diff(blocks, prepend=-1) | np.diff(places, prepend=-1))
        self.block, self.block_first = blocks[new], np.append(new, len(blocks))
        self.block_max = np.maximum.reduceat(self.weights, new) if len(new) else np.zeros(0)
        self.blocks_of = np.searchsorted(places[new], np.arange(len(self.vocabulary) + 1))
        self.n_blocks = -(-len(ids) // BLOCK)
        self._calibrate()

    @staticmethod
    def _choose_terms(terms: np.ndarray, term_labels: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms that go with either label beyond chance, by a chi-squared test corrected for their number, and their IDF."""
        found, which, n = np.unique(terms, return_inverse=True, return_counts=True)
        ones, share = np.bincount(which, term_labels, len(found)), labels.mean() if len(labels) else 0.0
        spread = n * share * (1 - share) * (1 - n / max(1, len(labels)))
        score = np.where(spread > 0, (ones - n * share) ** 2 / np.maximum(spread, 1e-12), 0)
        often = n >= 5
        chosen = np.flatnonzero(often & (score > 2 * np.log(max(1, often.sum()) / 0.05)))
        return found[chosen], np.log((len(labels) + 1) / n[chosen])

    def _weigh(self, terms, times, rows, n) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """TF-IDF weights of the known terms, each row scaled to length 1."""
        places = np.searchsorted(self.vocabulary, terms)
        known = places < len(self.vocabulary)
        known[known] = self.vocabulary[places[known]] == terms[known]
        places, rows = places[known], rows[known]
        weights = (1 + np.log(times[known])) * self.idf[places]
        length = np.sqrt(np.bincount(rows, weights**2, n))
        return weights / np.maximum(length[rows], 1e-12), places, rows

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, without: int = -1) -> Neighbours:
        """The ``k`` examples of greatest cosine above 0; of equal ones those that stand first."""
        bounds = np.zeros(self.n_blocks)
        for place, weight in zip(places, weights):
            own = slice(self.blocks_of[place], self.blocks_of[place + 1])
            bounds[self.block[own]] += weight * self.block_max[own]
        found, similar = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bounds, kind="stable")
        for block in order[: np.count_nonzero(bounds)]:
            if len(similar) == k and bounds[block] < similar[-1] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for place, weight in zip(places, weights):
                start, end = self.blocks_of[place], self.blocks_of[place + 1]
                i = start + np.searchsorted(self.block[start:end], block)
                if i < end and self.block[i] == block:
                    own = slice(self.block_first[i], self.block_first[i + 1])
                    scores[self.rows[own] - block * BLOCK] += weight * self.weights[own]
            if 0 <= without - block * BLOCK < BLOCK:
                scores[without - block * BLOCK] = 0
            near = np.flatnonzero(scores)
            found, similar = np.append(found, near + block * BLOCK), np.append(similar, scores[near])
            best = np.lexsort((found, -similar.round(9)))[:k]
            found, similar = found[best], similar[best]
        return Neighbours(found, similar)

    def _vote(self, near: Neighbours) -> float:
        """The weighted share of positive neighbours; -1 without any."""
        if not len(near.examples):
            return -1.0
        weights = 1 / (1.05 - np.minimum(near.similarity, 1))
        return float(weights @ self.labels[near.examples] / weights.sum())

    def _calibrate(self) -> None:
        """The share of positive examples by leave-one-out vote, made to rise with the vote."""
        n = len(self.ids)
        order = np.lexsort((np.repeat(np.arange(len(self.vocabulary)), np.diff(self.first)), self.rows))
        places = np.repeat(np.arange(len(self.vocabulary)), np.diff(self.first))[order]
        weights, bounds = self.weights[order], np.searchsorted(self.rows[order], np.arange(n + 1))
        votes = np.array([self._vote(self.nearest(places[a:b], weights[a:b], without=i)) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])
        pools: list[list[float]] = []  # vote, positives, examples
        for vote in np.unique(votes.round(2)):
            same = votes.round(2) == vote
            pools.append([float(vote), float(self.labels[same].sum()), float(same.sum())])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                vote_, ones, size = pools.pop()
                pools[-1] = [(pools[-1][0] * pools[-1][2] + vote_ * size) / (pools[-1][2] + size), pools[-1][1] + ones, pools[-1][2] + size]
        share = (float(self.labels.sum()) + 0.5) / (n + 1)
        self.votes = np.array([p[0] for p in pools] or [0.0])
        self.chances = np.array([(ones + share) / (size + 1) for _, ones, size in pools] or [share])

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, Neighbours]:
        """The probability of the positive label, and the neighbours it rests on."""
        weights, places, _ = self._weigh(terms, counts, np.zeros(len(terms), np.int64), 1)
        near = self.nearest(places, weights)
        return float(np.interp(self._vote(near), self.votes, self.chances)), near


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x for piece in text_slices(batch["text"]) for x in text_terms(piece)]
        terms = pa.array([x.view(np.int64) for x, _ in found], pa.list_(pa.int64()))
        counts = pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], terms, counts], ["id", "label", "terms", "counts"])


def _score(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        seen: dict[bytes, tuple[float, Neighbours]] = {}  # texts often share their few known terms
        for batch in batches:
            scores, near_ids, near_similarity = [], [], []
            for piece in text_slices(batch["text"]):
                for terms, counts in text_terms(piece):
                    known = np.isin(terms, examples.vocabulary)
                    terms, counts = terms[known], counts[known]
                    key = terms.tobytes() + counts.tobytes()
                    if key not in seen:
                        if len(seen) > 100_000:
                            seen.clear()
                        seen[key] = examples.score(terms, counts)
                    score, near = seen[key]
                    scores.append(score)
                    near_ids.append([examples.ids[i] for i in near.examples[:3]])
                    near_similarity.append(near.similarity[:3].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(scores, pa.float64()), pa.array(near_ids, pa.list_(pa.int64())), pa.array(near_similarity, pa.list_(pa.float64()))],
                ["id", "score", "nearest", "similarity"],
            )

    return run


def score_by_examples(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, nearest, similarity)`` for each document.

    ``score`` is the probability that ``label_col`` is 1, learned from at most
    ``MAX_EXAMPLES`` rows of ``labels`` where it is 0 or 1; ``nearest`` names
    the three nearest examples.  Only texts are compared: a document that is an
    example itself is scored like any other.  A null or empty text, or one
    without a known term, gets the share of 1 among such examples.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rated = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    examples = labelled_examples(texts, rated, MAX_EXAMPLES, "id").select("id", "label", "text")
    table = examples.mapInArrow(_terms, "id long, label int, terms array<long>, counts array<int>").toArrow().sort_by("id")
    terms = [x.view(np.uint64) for x in array_rows(table["terms"])]
    index = ExampleIndex(table["id"].to_pylist(), table["label"].to_numpy().astype(float), terms, array_rows(table["counts"]))
    shared = documents.sparkSession.sparkContext.broadcast(index)
    scored = texts.mapInArrow(_score(shared), "id long, score double, nearest array<long>, similarity array<double>")
    return scored.withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_by_examples(read_table(spark, data_dir, "documents"), labels, "toxic")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest", "similarity"
    )
