"""Languages that the test makes up from letters of their own."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import languages

RANDOM = random.Random(3)


def words(syllables, n):
    return " ".join("".join(RANDOM.choices(syllables, k=RANDOM.randint(1, 3))) for _ in range(n))


def table(spark, names, each=30):
    alphabet = [a + b for a in "bdfgklmnprst" for b in "aeiouü"]
    own = {name: RANDOM.sample(alphabet, 12) for name in names}
    rows = [(i, words(own[name], RANDOM.choice([8, 60, 400])), name, 1.5) for i, name in enumerate(names * each)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


@pytest.mark.parametrize("n", [2, 4, 7])
def test_held_out_texts_are_recognised(spark, n):
    documents = table(spark, [f"language {i}" for i in range(n)])
    learned = F.when(F.col("doc_id") % 3 > 0, F.col("lang"))
    found = languages.identify_languages(documents, learned).join(documents.select("doc_id", "lang"), "doc_id").where("doc_id % 3 = 0").collect()
    assert np.mean([r.language == r.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 and r.ambiguous == (r.score < languages.SURE) for r in found)


def test_odd_texts(spark):
    odd = [(1000, None, None), (1001, "", None), (1002, "12 34 !", "aa"), (1003, "ж", None), (None, "ba", "aa"), (1004, "ba " * 200_000, None), (1004, "ba " * 200_000, None)]
    documents = table(spark, ["aa", "bb"], 20).drop("score").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in languages.identify_languages(documents, F.col("lang")).collect()}
    assert all((found[i].language, found[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert {found[i].language for i in (None, 1003, 1004)} <= {"aa", "bb"}


def test_nothing_to_learn_or_one_language(spark):
    documents = table(spark, ["aa"], 5)
    nothing = F.lit(None)
    assert {(r.language, r.score) for r in languages.identify_languages(documents, nothing).collect()} == {("und", 0)}
    assert {(r.language, r.score) for r in languages.identify_languages(documents, F.col("lang")).collect()} == {("aa", 1)}
    assert languages.identify_languages(documents.limit(0), F.col("lang")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 40])
def test_codewords_differ(n):
    code = languages.codewords(n)
    assert len({tuple(row) for row in code.tolist()}) == n and set(np.unique(code)) <= {-1, 1}
    assert (abs(code.sum(axis=0)) < n).all()
