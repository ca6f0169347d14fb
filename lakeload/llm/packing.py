"""Pack tokenized documents into sequences of equal length: concatenate and cut.

All documents stand in one long row of tokens, which is cut into windows.  The
first pass tokenizes every document once and notes how many tokens stand
before it in its input partition.  One total for each partition then gives
every partition's place in the row, and the second pass cuts each document at
the window borders by itself.  Only the last sequence can be short.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import TextSlice, alphabet, constants, mix, powers, text_slices
from lakeload.session import read_table, run_folder

#: Different words whose tokens a task remembers.
MEMO_WORDS = 1_000_000
#: Documents that a task cuts at a time; Spark hands over many more.
CUT_ROWS = 500


class WordTokenizer:
    """Token ids of whole texts, each different word encoded once.

    Vocabularies that mark word ends drop the white space, so the ids of a text
    are those of its words in a row.  A word is cut further where letters meet
    other characters, unless it holds a character that may belong to both
    sides: an apostrophe, the start of a special token, or anything beyond
    ASCII and the letters of Latin-1.  For vocabularies without word ends every
    text is encoded as it stands.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        content = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        special = [token["content"] for token in content["added_tokens"]]
        suffix = content["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix) and not any(re.search(r"\s", token) for token in special)
        if self.by_word:
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.raw = constants(256, 41)
            self.folded = alphabet(np.ones(256, bool)).values
            self.space, self.letter, self.joins = (np.zeros(256, bool) for _ in range(3))
            self.space[list(b" \t\n\r")] = True
            self.letter[[x for x in range(128) if chr(x).isalpha()]] = True
            self.joins[[ord("'"), *(token.encode()[0] for token in special)]] = True
            self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, ascending
        self.numbers = np.zeros(0, np.int32)  # and the number of each of these words
        self.ids = np.zeros(0, self.dtype)
        self.ends = np.zeros(1, np.int64)  # word k has the ids from ends[k] to ends[k + 1]

    def _units(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each unit, whether it is all letters, and its hash."""
        data, n = piece.data, len(piece.data)
        new_text = np.zeros(n + 1, bool)
        new_text[piece.offsets] = True
        after = np.append(data[1:], np.uint8(0))
        latin = (data == 0xC3) & (after != 0x97) & (after != 0xB7)
        letter = self.letter[data] | latin
        letter[1:] |= latin[:-1]
        inside = ~self.space[data]
        begins = inside & (np.append(True, ~inside[:-1]) | new_text[:-1])
        words = np.flatnonzero(begins)
        if not len(words):
            return words, words, words.astype(bool), words.astype(np.uint64)
        whole = np.logical_or.reduceat(self.joins[data] | (data >= 0x80) & ~letter, words)
        whole = np.repeat(whole, np.diff(np.append(words, n)))
        split = letter & np.append(np.zeros(words[0], bool), ~whole)
        begins[1:] |= inside[1:] & (split[1:] != split[:-1])
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True)) + 1
        up, down = powers(n)
        values = np.where(split, self.folded[data], self.raw[data])
        values[~inside] = 0
        return starts, ends, split[starts], mix(np.add.reduceat(values * up, starts) * down[starts])

    def _learn(self, words: list[str], plain: np.ndarray) -> None:
        """Remember the ids of ``words``; the plain ones are encoded many at a time."""
        found: list[np.ndarray] = [self.ids]
        sizes: list[np.ndarray] = []
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            if plain[i]:
                ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.dtype)
                ends = np.flatnonzero(self.ends_word[ids]) + 1
                if plain[i : i + 1000].all() and len(ends) == len(some):
                    found.append(ids)
                    sizes.append(np.diff(ends, prepend=0))
                    continue
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            found.append(np.array([x for ids in encoded for x in ids], self.dtype))
            sizes.append(np.array([len(ids) for ids in encoded], np.int64))
        self.ids = np.concatenate(found)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def _encode_slice(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice in a row, and how many each text has."""
        starts, ends, plain, hashes = self._units(piece)
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MEMO_WORDS:
            self._forget()
        places = np.searchsorted(self.known, different)
        new = places == len(self.known)
        new[~new] = self.known[places[~new]] != different[~new]
        if new.any():
            order = np.flatnonzero(new)
            order = order[np.argsort(~plain[first[order]], kind="stable")]
            at = first[order]
            text = piece.data.tobytes()
            words = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            numbers = np.zeros(len(different), np.int32)
            numbers[order] = len(self.known) + np.arange(len(order))
            self.known = np.insert(self.known, places[new], different[new])
            self.numbers = np.insert(self.numbers, places[new], numbers[new])
            places += np.cumsum(new) - new  # each moves up by the new words before it
            self._learn(words, plain[at])
        word = self.numbers[places][which]
        sizes = self.ends[word + 1] - self.ends[word]
        before = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.ends[word] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, piece.offsets)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slice by slice, the ids of all texts in a row and the number of ids of each text."""
        for piece in text_slices(texts):
            if self.by_word:
                yield self._encode_slice(piece)
                continue
            data, ends = piece.data.tobytes(), piece.offsets.tolist()
            whole = [data[a:b].decode() for a, b in zip(ends, ends[1:])]
            ids = [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
            yield np.concatenate(ids), np.array([len(x) for x in ids], np.int64)


def _tokenize(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has one task for each core
        tokenizer, before = WordTokenizer(definition.value), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            row = 0
            for ids, sizes in tokenizer.encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.append(0, np.cumsum(sizes + 1))
                width = tokenizer.dtype.itemsize
                offsets = pa.py_buffer((ends * width).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][row : row + len(sizes)],
                        pa.array(np.full(len(sizes), part, np.int32)),
                        pa.array(before + ends[:-1]),
                        pa.array(sizes + 1),
                        pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["id", "part", "before", "n", "ids"],
                )
                row += len(sizes)
                before += int(ends[-1])

    return run


def _cut(bases: dict[int, int], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(row, CUT_ROWS) for whole in batches for row in range(0, len(whole), CUT_ROWS)):
            rows, starts, totals, places, pieces = [], [], [], [], []
            for row, (part, before, total, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("part", "before", "n", "ids")))):
                place, at = bases[part] + before, 0
                numbers = np.frombuffer(ids, f"<u{len(ids) // total}").astype("<u4").tobytes()
                while at < total:
                    size = min(total - at, length - (place + at) % length)
                    rows.append(row)
                    starts.append(at)
                    totals.append(total)
                    places.append(place + at)
                    pieces.append(numbers[4 * at : 4 * (at + size)])
                    at += size
            columns = [pa.array(x, pa.int64()) for x in (starts, totals, places)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int32())), *columns, pa.array(pieces, pa.binary())],
                ["id", "start", "doc_tokens", "place", "token_ids"],
            )

    return run


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all
    of them with the closing ``end_id``; ``offset`` is the piece's place in
    sequence ``sequence_id``, and ``token_ids`` holds its ids as little-endian
    unsigned 32-bit numbers.  A null or empty text is a document of ``end_id``
    alone.  Every row is packed, repeated ones and those without an id too.
    ``tokenizer_path`` names a JSON file of the ``tokenizers`` library that
    this process can read; the executors get its content.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_type = documents.schema[id_col].dataType.simpleString()
    folder = run_folder(spark, "tokens")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = texts.mapInArrow(_tokenize(definition, end_id), f"id {id_type}, part int, before long, n long, ids binary")
    tokens.write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    last = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("n"))
    totals = sorted(last.collect())  # a row for each input partition
    bases = dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))
    pieces = tokens.mapInArrow(
        _cut(bases, length), f"id {id_type}, start long, doc_tokens long, place long, token_ids binary"
    )
    return pieces.select(
        F.col("id").alias(id_col),
        "start",
        (F.length("token_ids") / 4).cast("long").alias("length"),
        "doc_tokens",
        F.expr(f"place div {length}").alias("sequence_id"),
        (F.col("place") % length).alias("offset"),
        "token_ids",
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, with a checksum of each piece's ids.

    The vocabulary ``word_bpe_49k.json`` is looked up in ``tokenizer_dir``, else
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksums(pack(read_table(spark, data_dir, "documents"), path))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of the ids themselves."""
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
