"""Runs of repeated words, against a search of every lag."""

import random

import pytest

from portlake.llm import periodic


def all_runs(words, min_words=24):
    """Every run by definition: for each lag, the stretches that equal themselves that far on."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = lag
        while at < len(words):
            to = at
            while to < len(words) and words[to] == words[to - lag]:
                to += 1
            if to - at + lag >= max(min_words, 3 * lag):
                found.setdefault((at - lag, to - at + lag), lag)
            at = max(to, at + 1)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up_text(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 30]))]
        words += [unit[i % len(unit)] for i in range(rng.randrange(len(unit) * 6))]
        words += rng.choices("abc", k=rng.randrange(3))
    return words


def test_runs_equal_a_search_of_every_lag(documents):
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(600)]
    got = {r.doc_id: r for r in periodic.collapse_runs(documents([(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    assert sum(len(r.runs) for r in got.values()) > 100
    for i, words in enumerate(texts):
        runs = all_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        dropped = {w for start, length, lag in runs for w in range(start + lag, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert got[i].n_words == len(words)


def test_runs_of_odd_rows(documents):
    row = "one two three four five six"
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "a " * 23), (5, "a " * 24), (6, "so " * 2_000_000),
             (7, "a b " * 24), (None, row), (8, f"{row} " * 5), (8, f"{row} " * 5), (9, "x" * 100_000)]
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                 for r in periodic.collapse_runs(documents(texts)).collect())
    assert got == [(0, 6, [], row), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 23, [], "a " * 22 + "a"),
                   (5, 24, [(0, 24, 1)], "a"), (6, 2_000_000, [(0, 2_000_000, 1)], "so"), (7, 24, [(0, 24, 1)], "a b"),
                   (8, 30, [(0, 30, 6)], row), (8, 30, [(0, 30, 6)], row), (9, 1, [], "x" * 100_000)]
    assert periodic.collapse_runs(documents([])).count() == 0
    with pytest.raises(ValueError):
        periodic.find_runs(None, min_periods=2)
