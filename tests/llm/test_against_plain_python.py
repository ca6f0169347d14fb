"""Operators without SQL against the same rules in plain Python, which looks at every pair and every place."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeload.llm import decontamination, fingerprints, quality, repeated_passages, secrets, sharding
from lakeload.llm.words import spaced_words, text_slices

RANDOM = random.Random(11)
VOCABULARY = ["".join(RANDOM.choices("abcdefghiklmnoprstu", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n, rng=RANDOM):
    return " ".join(w + rng.choice(["", "", "", "", "", ".", "!\n"]) for w in rng.choices(VOCABULARY, k=n))


def test_every_key_goes_to_the_shard_with_the_highest_draw(spark, tmp_path):
    weights = [1.0, 2.5, 0.5, 1.0]

    def winner(key, n):
        def draw(shard):
            seed = 42 if key is None else xxhash.xxh64(struct.pack("<q", key), 42).intdigest()
            unit = ((xxhash.xxh64(struct.pack("<i", shard), seed).intdigest() >> 11) + 0.5) * 2.0**-53
            return -weights[shard] / math.log(unit), shard

        return max(map(draw, range(n)))[1]

    rows = spark.createDataFrame([(i,) for i in [None, *range(-500, 500)]], "doc_id long")
    found = sharding.assign_shards(rows, "doc_id", weights[:3], weights[3]).collect()
    assert all((r.shard, r.grown_shard) == (winner(r.doc_id, 3), winner(r.doc_id, 4)) for r in found)
    texts = {1: "é\n", 2: "", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in sharding.document_shards(spark, str(tmp_path)).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_likeness_is_the_share_of_common_paragraphs(spark):
    pool = [prose(12) + "." for _ in range(30)]
    texts = [None, "", *("\n".join(RANDOM.choices(pool, k=RANDOM.randint(1, 60))) for _ in range(40))]
    found = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def share(a, b):
        a, b = (Counter(fingerprints._PARAGRAPHS(t)) for t in (a, b))
        return (a & b).total() / (a | b).total() if a or b else 1.0

    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        assert found[i].near_next == pytest.approx(share(text, after))
        assert found[i].near_edited == pytest.approx(share(text, text[: len(text) - half] + after[:half]))


def test_known_secrets_are_those_that_the_patterns_find(spark):
    # Made-up texts of the parts that credentials are made of.
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "AKIA", "ABCDEFGH1234", "deadbeef01", "0123456789abcdef", "aA1/+=_.-", " ", '"', "'", ":", "=", "é", "x", "\n"]
    texts = [None, "", *("".join(RANDOM.choices(parts, k=RANDOM.randint(1, 25))) for _ in range(1500))]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [0.0] * 3).collect()
    patterns = {
        "assign": (re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
        "hex": (re.compile("[0-9a-f]+"), 0, 16),
    }
    for r in found:
        text = texts[r.doc_id] or ""
        expected = [(m.start(), k, m.end()) for k, (p, group, least) in patterns.items() for m in p.finditer(text) if len(m[group]) >= least]
        assert sorted((x.start, x.kind, x.end) for x in r.found if x.kind in patterns) == sorted(expected), text


def test_thresholds_alone_give_the_shares_of_the_grades():
    grades = np.array([0] * 20 + [1] * 30 + [2] * 50)
    model = quality.fit_grades(grades, np.zeros(100, int), np.zeros(0, np.int32), np.zeros(0, np.float32), rounds=500)
    assert np.allclose(model.at_least(np.zeros(1))[0], [0.8, 0.5], atol=0.01)


def test_found_items_are_those_of_an_exhaustive_search(spark):
    items = [(i, prose(RANDOM.randint(5, 30)), prose(RANDOM.randint(0, 6))) for i in range(40)]
    most_words_of = lambda item: " ".join(w for w in f"{item[1]} {item[2]}".split() if RANDOM.random() > 0.25)
    texts = [None, "", *(f"{prose(RANDOM.randint(0, 120))} {most_words_of(RANDOM.choice(items))} {prose(RANDOM.randint(0, 120))}" for _ in range(150))]
    tables = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_contamination(*tables).collect()}

    words = lambda text: re.findall("[a-z0-9]+", (text or "").lower())
    both = {i: words(q) + words(a) for i, q, a in items}
    held = Counter(t for terms in both.values() for t in set(terms))
    mean, size = sum(map(len, both.values())) / len(both), max(map(len, both.values()))

    def gain(item, term):
        n, times = len(both[item]), both[item].count(term)
        idf = math.log(1 + (len(both) - held[term] + 0.5) / (held[term] + 0.5))
        return idf * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * n / mean))

    def common(part, passage):
        k = 3 if len(part) >= 3 else 1
        runs = lambda x: [tuple(x[i : i + k]) for i in range(len(x) - k + 1)]
        return sum(r in set(runs(passage)) for r in runs(part)) / len(runs(part)) if part else 1.0

    expected = defaultdict(float)
    for doc, text in enumerate(texts):
        text = words(text)
        for start in range(0, len(text), size):
            passage = text[start : start + 2 * size]
            for item, question, answer in items:
                score = sum(gain(item, t) for t in set(both[item]) & set(passage)) / sum(gain(item, t) for t in set(both[item]))
                if score >= 0.6 and min(common(words(question), passage), common(words(answer), passage)) >= 0.5:
                    expected[doc, item] = max(expected[doc, item], score)
    assert len(expected) > 20 and found == pytest.approx(dict(expected))


def test_removed_parts_are_those_that_stand_elsewhere_before(spark):
    passages = [prose(n) for n in (45, 60, 90, 200)]
    texts = [" ".join(prose(RANDOM.randint(0, 70)) if RANDOM.random() < 0.5 else RANDOM.choice(passages) for _ in range(6)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in repeated_passages.remove_repeated_passages(table).collect()}

    places, parts = defaultdict(set), {}
    for doc, text in enumerate(texts):
        piece = next(text_slices(pa.array([text])))
        starts = repeated_passages.part_starts(piece, piece.words(spaced_words()))[0].tolist()
        words = text.lower().split()
        parts[doc] = [text.split()[a:b] for a, b in zip(starts, [*starts[1:], None])]
        ends = [*starts[1:], len(words)]
        for first in range(len(starts)):
            for last in range(first, len(ends)):
                if ends[last] - starts[first] < repeated_passages.RUN_WORDS:
                    continue
                shortest_from = last == first or ends[last - 1] - starts[first] < repeated_passages.RUN_WORDS
                shortest_to = last == first or ends[last] - starts[first + 1] < repeated_passages.RUN_WORDS
                if shortest_from or shortest_to:
                    places[tuple(words[starts[first] : ends[last]])].add((doc, first, last + 1))
    removed = {part for same in places.values() for doc, first, end in same - {min(same)} for part in ((doc, i) for i in range(first, end))}
    assert len(removed) > 300
    assert found == {doc: [w for i, part in enumerate(own) if (doc, i) not in removed for w in part] for doc, own in parts.items()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")
@pytest.mark.parametrize("number", range(5))
def test_pipeline_stages_accept_odd_rows(spark, sf0001, number):
    name, stage = corpus_pipeline.STAGES[number]
    rows = [(None, None, None, None, None), (None, "no id", "en", "web", 5), (900001, None, None, None, None), (900002, "", "en", "web", 0)]
    rows += [(900003, prose(30_000), "en", "web", 1), (900004, "same " * 9, "de", None, 45), (900004, "same " * 9, "de", None, 45), (900005, prose(200), "en", "web", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table, clean in ((documents, {900003, 900005}), (documents.limit(0), set())):
        found = stage(spark, table, sf0001)
        if number < 4:
            assert found.columns == documents.columns, name
        assert clean <= {r.doc_id for r in found.select("doc_id").collect()}, name
