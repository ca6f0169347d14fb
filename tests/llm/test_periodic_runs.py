"""Periodic runs against a search over every period, on texts made up of repeats."""

import random
import re

import numpy as np
import pytest

from lakeload.llm import periodic_runs


def every_run(words):
    """The runs found by comparing the text with itself at every distance."""
    x, found, seen = np.array(words), [], set()
    for period in range(1, len(x) // 3 + 1):
        edges = np.diff(np.concatenate([[0], (x[period:] == x[:-period]).astype(int), [0]]))
        for start, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
            length = end - start + period
            if length >= max(24, 3 * period) and (start, length) not in seen:  # else a smaller period holds there too
                seen.add((start, length))
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(seed):
    """Words of a small vocabulary, with runs next to each other, within each other and up to the ends."""
    rng, words = random.Random(seed), []
    while len(words) < rng.choice([30, 200, 1500]):
        part = rng.choices("abAB", k=rng.choice([1, 2, 3, 7, 8, 15, 16, 33, 150]))
        if rng.random() < 0.3:
            part = (part * 4)[: rng.randint(len(part), 4 * len(part))] + ["x"]
        words += (part * 6)[: rng.randint(len(part), 6 * len(part))] + rng.choices("cdefg", k=rng.randint(0, 9))
    return words


def test_runs_equal_a_search_over_every_period(spark):
    texts = [" ".join(repetitive(seed)) for seed in range(150)]
    texts += [None, "", " \n", "a", "a " * 23, "a\x0b" * 24, "A a " * 12, "a " * 20_000, " ".join(map(str, range(3000))) * 3]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "b " * 30, 1)], "doc_id long, text string, runs int")
    found = periodic_runs.collapse_runs(table.repartition(3)).collect()
    assert len(found) == len(texts) + 1 and sum(len(r.runs) for r in found) > 200
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", "b " * 30 if r.doc_id is None else texts[r.doc_id] or "")
        runs = every_run(words) if len(words) < 20_000 else [(0, 20_000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed.split() == [w for i, w in enumerate(words) if i not in dropped]


@pytest.mark.parametrize("size, near, far", [(4, 1, 15), (8, 16, 31), (64, 128, 255)])
def test_block_occurrences_are_exact(size, near, far):
    rng = np.random.default_rng(size)
    numbers = rng.integers(0, 2, 2000).astype(np.uint64) * np.uint64(periodic_runs.PRIME - 1)
    numbers[700:1100] = numbers[700 - near : 1100 - near]
    starts = np.arange(0, 1600, size)
    found = periodic_runs.block_occurrences(numbers, starts, size, near, far)
    block = lambda at: numbers[at : at + size]
    assert found.any() and found.tolist() == [[bool((block(s) == block(s + d)).all()) for d in range(near, far + 1)] for s in starts]


def test_no_documents(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
