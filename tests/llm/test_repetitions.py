"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from ledgerloom.llm import repetitions
from ledgerloom.llm.repetitions import Extensions, collapse, find_runs, repeated_phrases


def brute_runs(words, min_words):
    """Every maximal stretch for every period, the smallest period of each alone."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(min_words, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def random_words(rng):
    words = []
    while len(words) < rng.randint(0, 70):
        phrase = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
        words += phrase * rng.choice([1, 1, 1, 2, 3, 7]) + phrase[:rng.randint(0, len(phrase))]
    return [w.encode() for w in words]


@pytest.mark.parametrize("min_words", [2, 12])
def test_runs_equal_brute_force(min_words, monkeypatch):
    monkeypatch.setattr(repetitions, "BATCH_PAIRS", 300)
    rng = random.Random(5)
    for size in [1, 2, 5, 40] * 25:
        texts = [random_words(rng) for _ in range(size)]
        for text, runs in zip(texts, find_runs(texts, min_words), strict=True):
            assert [tuple(r) for r in runs.tolist()] == brute_runs(text, min_words), text


def test_extensions_equal_direct_comparison():
    rng = np.random.default_rng(2)
    for n in (1, 2, 13, 14, 60, 300):
        words = np.append(rng.integers(0, 2, n) if n % 2 else np.arange(n) % 7, 9)
        a, b = np.triu_indices(n, 1)
        if not len(a):
            continue
        got = Extensions(words).longest(a, b)
        for i, j, found in zip(a, b, got):
            k = 0
            while words[i + k] == words[j + k]:
                k += 1
            assert found == k


def test_collapse_keeps_one_period():
    words = b"x a b a b a b a b a b a b y y".split()
    runs = find_runs([words])[0]
    assert runs.tolist() == [[1, 12, 2]]
    assert collapse(words, runs) == b"x a b y y".split()


def test_odd_rows(spark):
    phrase = "again and "
    texts = [None, "", " \t\n", "one", phrase * 6, phrase * 6, "a\xa0b " * 12, "w " * 30_000,
             " ".join(map(str, range(30_000)))]
    docs = spark.createDataFrame([(None if i == 5 else i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, runs string")
    began = time.time()
    rows = repeated_phrases(docs).collect()
    assert time.time() - began < 60
    found = [[tuple(run) for run in row.runs] for row in rows]
    assert found == [[], [], [], [], [(0, 12, 2)], [(0, 12, 2)], [(0, 12, 1)], [(0, 30_000, 1)], []]
    assert [row.collapsed for row in rows][:8] == ["", "", "", "one", "again and", "again and", "a\xa0b", "w"]
    assert repeated_phrases(docs.limit(0)).count() == 0
