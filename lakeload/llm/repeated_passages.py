"""Remove passages that repeat across a corpus, by runs of consecutive parts of sentences.

Sentences are cut into parts where the words themselves say so, so that equal
passages are cut alike wherever they stand, also in the middle of a sentence.
From every part on, the shortest run of at least ``RUN_WORDS`` words is hashed,
and the shortest one that ends with each part.  Of the places where a run stands, the first one (by id, then by place) stays; parts that any other place
covers are removed.  Of a passage that begins or ends within a sentence, the
few words before its first cut or after its last one stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.llm.words import TextSlice, Words, constants, mix, powers, spaced_words, text_slices
from lakeload.session import read_table

RUN_WORDS = 40
#: Inside sentences, one word in so many begins a part.
PART_WORDS = 8


def part_starts(piece: TextSlice, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each part, and the number of the sentence that it is in.

    Sentences begin after ``.``, ``!`` or ``?`` and after a line break; parts also
    at words chosen by their own hash and that of the word before.
    """
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lines = np.cumsum(piece.data == 10)
    closes = np.isin(piece.data[words.ends[:-1] - 1], list(b".!?")) | (lines[words.starts[1:]] > lines[words.ends[:-1] - 1])
    begins = np.append(True, closes)
    begins[words.bounds[:-1][words.bounds[:-1] < n]] = True
    pairs = mix(words.hashes[:-1] * constants(1, 41) + words.hashes[1:])
    starts = np.flatnonzero(begins | np.append(True, pairs % np.uint64(PART_WORDS) == 0))
    return starts, np.cumsum(begins)[starts]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = spaced_words()
    for batch in batches:
        for piece in text_slices(batch["text"]):
            words = piece.words(letters)
            n = len(words.starts)
            starts, _ = part_starts(piece, words)
            ends = np.append(starts[1:], n)
            texts = np.searchsorted(starts, words.bounds)  # parts before each text
            text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
            last = np.searchsorted(ends, starts + RUN_WORDS)
            runs = np.flatnonzero(last < texts[text + 1])
            # Also the shortest run up to each end, else the last words of a passage would be in none.
            closing = np.arange(len(starts))
            begin = np.searchsorted(starts, ends - RUN_WORDS, "right") - 1
            fits = (begin >= texts[text]) & (last[begin] != closing)
            runs, last = np.append(runs, begin[fits]), np.append(last[runs], closing[fits])
            text, starts = text[runs], starts[runs]
            up, down = powers(n + 1)
            keys = []
            for hashes in (words.hashes, mix(words.hashes)):
                sums = np.append(np.uint64(0), np.cumsum(hashes * up[:n], dtype=np.uint64))
                keys.append(mix((sums[ends[last]] - sums[starts]) * down[starts]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(text + piece.first)),
                    *map(pa.array, keys),
                    pa.array((runs - texts[text]).astype(np.int32)),
                    pa.array((last - texts[text] + 1).astype(np.int32)),
                ],
                ["id", "key_a", "key_b", "start", "end"],
            )


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = spaced_words()
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), [0] * len(batch)
        repeats = batch["repeats"].to_pylist()
        rows = [row for row, spans in enumerate(repeats) if spans]
        first = 0
        for piece in text_slices(batch["text"].take(pa.array(rows, pa.int32()))):
            words = piece.words(letters)
            starts, sentences = part_starts(piece, words)
            bounds = np.searchsorted(starts, words.bounds)
            for k in range(len(bounds) - 1):
                drop = np.zeros(bounds[k + 1] - bounds[k], bool)
                for span in repeats[rows[first + k]]:
                    drop[span["start"] : span["end"]] = True
                begin, end = piece.offsets[k], piece.offsets[k + 1]
                places = np.append(words.starts[starts[bounds[k] : bounds[k + 1]]], end)
                kept = [piece.data[begin : places[0]]]
                kept += [piece.data[places[i] : places[i + 1]] for i in np.flatnonzero(~drop)]
                texts[rows[first + k]] = np.concatenate(kept).tobytes().decode()
                removed[rows[first + k]] = len(np.unique(sentences[bounds[k] : bounds[k + 1]][drop]))
            first += len(bounds) - 1
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), pa.array(removed, pa.int32())], ["row", "text", "removed"])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the repeated passages cut out of the text.

    ``removed_sentences`` counts the sentences that lost words.

    Passages that repeat within one document count too.  Ids should be unique:
    rows that repeat with id and text keep the same text.  Rows without an id,
    and texts that are null or shorter than a run, stay as they are.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    runs = texts.mapInArrow(_runs, f"id {id_type}, key_a long, key_b long, start int, end int")
    # Ranked, the runs are shuffled once; rows that repeat with id and text share their rank.
    places = Window.partitionBy("key_a", "key_b").orderBy("id", "start")
    repeats = (
        runs.withColumn("place", F.rank().over(places))
        .where("place > 1")
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    rest = [c for c in documents.columns if c not in (text_col, "removed_sentences")]
    found = documents.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = found.join(repeats, "id", "left").select("row", "text", "repeats")
    schema = T.StructType([found.schema["row"], T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())])
    cut = found.mapInArrow(_without_repeats, schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in documents.columns if c != "removed_sentences"]
    return cut.select(*columns, F.col("removed").alias("removed_sentences"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that stand elsewhere before it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents)
