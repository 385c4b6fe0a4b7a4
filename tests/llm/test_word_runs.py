"""Runs of words against a search of every period."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from clusterwatch.llm.word_runs import SquareCatcher, collapse_runs, find_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        end = period
        while end < len(words):
            start = end
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            first, length = start - period, end - start + period
            shorter = any(s <= first and end <= s + n for s, n, _ in found)
            if length >= max(6, 4 * period) and not shorter:
                found.append((first, length, period))
            end += end == start
    return sorted(found)


PIECES = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 6)), max_size=8)


@given(PIECES, st.lists(st.integers(1, 40), min_size=1, max_size=5))
def test_runs_match_all_periods_however_words_arrive(pieces, steps):
    words = [word for part, times in pieces for word in part * times]
    assert find_runs(words) == plain_runs(words)
    catcher, place = SquareCatcher(), 0
    while place < len(words):
        step = steps[place % len(steps)]
        catcher.append(np.array(words[place:place + step]))
        place += step
    assert catcher.runs() == plain_runs(words)


def test_long_runs_inside_random_words():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 50_000, 40_000)
    words[10_000:19_000] = np.resize(words[10_000:11_111], 9_000)
    assert find_runs(words.tolist()) == [(10_000, 9_000, 1_111)]


def test_collapsed_texts(spark, odd_docs):
    got = sorted(map(tuple, collapse_runs(odd_docs).collect()), key=str)
    assert [(i, [tuple(run) for run in runs], text) for i, runs, text in got] == [
        (1, [], ""), (2, [], ""), (3, [], "the cat sat on the mat"), (3, [], "the cat sat on the mat"), (4, [], "12 34 !!"),
        (5, [(0, 5000, 1)], "ab"), (6, [], "É é ß"), (7, [], "a")]
    assert collapse_runs(odd_docs.limit(0)).count() == 0
    docs = spark.createDataFrame([("x", "so so so  a b\ta b\na b a b a end")], "name string, body string")
    assert collapse_runs(docs, "name", "body").first().collapsed == "so so so a b end"
