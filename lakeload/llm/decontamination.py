"""Find benchmark items in documents: BM25 retrieval with upper bounds, then an overlap check.

The items are the indexed texts and every passage of every document is a query.
A score is measured against the one that the item gets for its own text, so the
same threshold fits long and short items.  Three bounds save work without losing
a match: the best any item could gain from each word, then the best of any item
in a block, then the scores of the block's items themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import constants, mix, plain_words, text_slices
from lakeload.session import read_table

#: Least share of an item's own BM25 score.
MIN_SCORE = 0.6
#: Least share of the word triples of the question, and of the answer.
MIN_OVERLAP = 0.5
#: Items in one index; more are searched one index after another.
INDEX_ITEMS = 2000
BLOCK = 16
_K1, _B = 1.2, 0.75


class ItemIndex(NamedTuple):
    ids: list
    passage_words: int  # passages have twice as many, and overlap by half
    vocabulary: np.ndarray  # hashes in ascending order
    best: np.ndarray  # for each term the greatest share of an item's score
    block_best: np.ndarray  # the same for each term and block
    postings: np.ndarray  # term t has in block b the items from postings[t * blocks + b] to the next
    items: np.ndarray
    shares: np.ndarray
    questions: list[np.ndarray]  # hashes of words
    answers: list[np.ndarray]


def word_triples(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words."""
    places = constants(3, 17)
    return mix(words[:-2] * places[0] + words[1:-1] * places[1] + words[2:] * places[2])


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's word triples that a passage holds; of its words if it has fewer than three."""
    if len(part) >= 3:
        part, passage = word_triples(part), word_triples(passage)
    return float(np.isin(part, passage).mean()) if len(part) else 1.0


class ItemCounts(NamedTuple):
    """What the weights of words rest on: all items that have words, not only those of one index."""

    items: int
    words: int
    longest: int
    terms: np.ndarray  # hashes in ascending order
    held: np.ndarray  # for each term the items that hold it


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = plain_words()
    for batch in batches:
        terms = []
        for part in ("question", "answer"):
            found = [(x.hashes, x.bounds) for x in (piece.words(letters) for piece in text_slices(batch[part]))]
            terms.append([hashes[a:b] for hashes, bounds in found for a, b in zip(bounds[:-1], bounds[1:])])
        both = [np.concatenate(x) for x in zip(*terms)]
        sizes = pa.array([len(x) for x in both], pa.int64())
        yield pa.RecordBatch.from_arrays([sizes, pa.array([np.unique(x).view(np.int64) for x in both], pa.list_(pa.int64()))], ["size", "terms"])


def count_items(items: DataFrame) -> ItemCounts:
    """Count the words of all items, and the items that hold each word."""
    found = items.select("question", "answer").mapInArrow(_item_terms, "size long, terms array<long>").where("size > 0")
    total = found.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(1))).first()
    held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held")).toArrow()
    terms = held["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return ItemCounts(*total, terms[order], held["held"].to_numpy()[order])


def build_index(items: list[tuple[object, str, str]], counts: ItemCounts) -> ItemIndex:
    """Index ``(id, question, answer)``; items without any word can't be found and are left out."""
    letters = plain_words()
    parts = []
    for id_, question, answer in items:
        both = [next(text_slices(pa.array([text or ""]))).words(letters).hashes for text in (question, answer)]
        if len(both[0]) + len(both[1]):
            parts.append((id_, *both))
    n = len(parts)
    counted = [np.unique(np.concatenate(both), return_counts=True) for _, *both in parts]
    sizes = np.array([len(q) + len(a) for _, q, a in parts], float)
    item = np.repeat(np.arange(n), [len(terms) for terms, _ in counted])
    times = np.concatenate([np.zeros(0), *(count for _, count in counted)])
    flat = np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in counted)])
    vocabulary, terms = np.unique(flat, return_inverse=True)
    held = counts.held[np.searchsorted(counts.terms, vocabulary)]
    idf = np.log(1 + (counts.items - held + 0.5) / (held + 0.5))
    length = sizes[item] / max(1.0, counts.words / max(1, counts.items))
    gains = idf[terms] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * length))
    shares = gains / np.bincount(item, gains, n)[item]
    blocks = -(-n // BLOCK)
    best, block_best = np.zeros(len(vocabulary)), np.zeros((len(vocabulary), blocks), np.float32)
    np.maximum.at(best, terms, shares)
    np.maximum.at(block_best, (terms, item // BLOCK), shares)
    order = np.lexsort((item, terms))
    postings = np.searchsorted((terms * blocks + item // BLOCK)[order], np.arange(len(vocabulary) * blocks + 1))
    questions, answers = [q for _, q, _ in parts], [a for _, _, a in parts]
    ids = [id_ for id_, _, _ in parts]
    return ItemIndex(ids, counts.longest, vocabulary, best, block_best, postings, item[order], shares[order], questions, answers)


def retrieve(index: ItemIndex, passage: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """``(passage, item, score)`` for all scores from ``MIN_SCORE`` on; the passages' distinct terms come in order."""
    hopeful = np.bincount(passage, index.best[term])[passage] >= MIN_SCORE
    passage, term = passage[hopeful], term[hopeful]
    if not len(passage):
        return
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    sizes = np.diff(np.append(starts, len(passage)))
    blocks = index.block_best.shape[1]
    bounds = np.add.reduceat(index.block_best[term], starts, axis=0)
    for block in range(blocks):
        near = np.flatnonzero(bounds[:, block] >= MIN_SCORE - 1e-4)
        if not len(near):
            continue
        place = np.full(len(starts), -1)
        place[near] = np.arange(len(near))
        place = np.repeat(place, sizes)
        held, place = term[place >= 0], place[place >= 0]
        first, end = index.postings[held * blocks + block], index.postings[held * blocks + block + 1]
        n = end - first
        at = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        scores = np.bincount(np.repeat(place, n) * BLOCK + index.items[at] % BLOCK, index.shares[at], len(near) * BLOCK)
        for i in np.flatnonzero(scores >= MIN_SCORE).tolist():
            yield int(passage[starts[near[i // BLOCK]]]), block * BLOCK + i % BLOCK, float(scores[i])


def search(index: ItemIndex, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
    """``(row, item, score, question overlap, answer overlap)`` of each text and item with enough of all three."""
    letters, size, n_terms = plain_words(), index.passage_words, len(index.vocabulary)
    for piece in text_slices(texts):
        words = piece.words(letters)
        # A text is cut into halves of `size` words; each half and the next one are a passage.
        counts = np.diff(words.bounds)
        halves = np.append(0, np.cumsum(-(-counts // size)))
        text = np.repeat(np.arange(len(counts)), counts)
        half = halves[text] + (np.arange(len(text)) - words.bounds[text]) // size
        term = np.minimum(np.searchsorted(index.vocabulary, words.hashes), n_terms - 1)
        known = index.vocabulary[term] == words.hashes
        half, term, text = half[known], term[known], text[known]
        also = half > halves[text]  # in the passage that began a half before
        pairs = np.unique(np.append(half * n_terms + term, (half[also] - 1) * n_terms + term[also]))
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, item, score in retrieve(index, pairs // n_terms, pairs % n_terms):
            row = int(np.searchsorted(halves, passage, "right")) - 1
            first = words.bounds[row] + (passage - halves[row]) * size
            held = words.hashes[first : min(first + 2 * size, words.bounds[row + 1])]
            match = (score, overlap(index.questions[item], held), overlap(index.answers[item], held))
            if min(match[1:]) >= MIN_OVERLAP:
                found[row, item] = max(match, found.get((row, item), match))
        for (row, item), match in sorted(found.items()):
            yield piece.first + row, item, *match


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, *numbers = zip(*found) if (found := list(search(index.value, batch["text"]))) else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(rows, pa.int32())),
                    pa.array([index.value.ids[i] for i in items], pa.int64()),
                    *(pa.array(x, pa.float64()) for x in numbers),
                ],
                ["id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return run


def split_items(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, question, answer)`` of items that are one text: the last sentence is the answer.

    An item of one sentence is all question.
    """
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    text = F.coalesce(F.col(text_col), F.lit(""))
    question = F.regexp_extract(text, parts, 1)
    return benchmark.select(
        F.col(item_col).cast("long").alias("item_id"),
        F.when(question == "", text).otherwise(question).alias("question"),
        F.regexp_extract(text, parts, 2).alias("answer"),
    )


def find_contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, score, question_overlap, answer_overlap)`` for each item found in a document.

    ``items`` has ``item_id``, ``question`` and ``answer``.  They are searched
    in lots of ``INDEX_ITEMS``, so that an index always fits in memory; the
    scores do not depend on the lots.  Null
    and empty texts hold no item; repeated rows are reported each.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {documents.schema[id_col].dataType.simpleString()}, item_id long, score double, question_overlap double, answer_overlap double"
    found, lot, counts = spark.createDataFrame([], schema), [], count_items(items)

    def searched(lot: list) -> DataFrame:
        index = build_index(lot, counts)
        return texts.mapInArrow(_search(spark.sparkContext.broadcast(index)), schema) if index.ids else spark.createDataFrame([], schema)

    for item in items.select("item_id", "question", "answer").orderBy("item_id").toLocalIterator():
        lot.append(tuple(item))
        if len(lot) == INDEX_ITEMS:
            found, lot = found.union(searched(lot)), []
    return (found.union(searched(lot)) if lot else found).withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return find_contamination(read_table(spark, data_dir, "documents"), split_items(read_table(spark, data_dir, "benchmark")))
