"""Repeat removal and near-duplicate groups against brute force, on texts made up for the tests."""

import hashlib
import random
import re

import pytest

from portlake.llm import near_duplicates, passages, suffixes
from portlake.llm.components import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def corpus(seed: int, many: int = 60):
    """Texts with copies, shared passages, repeats within a text, and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma", "dé", "e", "zeta,", "eta.", "théta", "iota", "x" * 40]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [text(30) for _ in range(3)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "one two"), (5, "One  two"), (6, text(4000))]
    for i in range(7, many):
        kind = rng.random()
        if kind < 0.3:
            words = (rng.choice(out)[1] or "").split(" ")
            words[rng.randrange(len(words))] = "edited"
            out.append((i, " ".join(words)))
        elif kind < 0.7:
            out.append((i, f"{text(rng.randrange(20))} {rng.choice(shared)}\n{text(rng.randrange(60))}"))
        else:
            out.append((i, rng.choice(out)[1]))
    return out


def without_passages(texts, n):
    seen, out = set(), {}
    for i, t in sorted(texts):
        w = WORD.findall((t or "").encode())
        windows = [tuple(w[j:j + n]) for j in range(len(w) - n + 1)]
        covered = {j + k for j, x in enumerate(windows) if x in seen for k in range(n)}
        seen.update(windows)
        kept = b" ".join(x for j, x in enumerate(w) if j not in covered)
        out[i] = len(w), len(covered), hashlib.sha256(kept).hexdigest()
    return out


def without_strings(texts, n):
    seen, out = set(), {}
    for i, t in sorted(texts):
        b = (t or "").encode()
        covered = bytearray(len(b))
        for j in range(len(b) - n + 1):
            if b[j:j + n] in seen:
                covered[j:j + n] = b"\1" * n
            seen.add(b[j:j + n])
        kept = bytes(x for x, c in zip(b, covered) if not c)
        out[i] = len(b), sum(covered), len(re.findall(b"\1+", covered)), hashlib.sha256(kept).hexdigest()
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(documents, seed):
    texts = corpus(seed)
    got = passages.remove_repeated_passages(documents(texts).repartition(5)).drop("kept_text").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == without_passages(texts, passages.LENGTH)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings(documents, seed):
    texts = corpus(seed)
    got = suffixes.remove_repeated_strings(documents(texts).repartition(5)).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == without_strings(texts, suffixes.LENGTH)


def test_common_phrase_in_different_surroundings_is_spread(documents, monkeypatch):
    monkeypatch.setattr(suffixes, "SEED_PIECES", 20)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    phrase, passage = noise(60), noise(130)
    texts = [(i, noise(90) + (phrase if i % 3 else passage) + noise(90)) for i in range(300)]
    rows = []
    search = suffixes.map_batches

    def watched(df, function, schema):
        if "piece" in df.columns:
            rows.extend(df.groupBy("seed").count().collect())
        return search(df, function, schema)

    monkeypatch.setattr(suffixes, "map_batches", watched)
    got = suffixes.remove_repeated_strings(documents(texts).repartition(5)).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == without_strings(texts, suffixes.LENGTH)
    assert rows and max(r["count"] for r in rows) <= 20


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_around_common_seeds(documents, monkeypatch, seed):
    monkeypatch.setattr(suffixes, "SEED_PIECES", 2)
    test_repeated_strings(documents, seed)


def shingles(text, n):
    w = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()


def groups_by_hand(texts, n, percent):
    sets = {i: shingles(t, n) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(documents, n, percent):
    texts = corpus(3)
    got = near_duplicates.near_duplicates(documents(texts).repartition(4), n, percent).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == groups_by_hand(texts, n, percent)


def test_large_buckets_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"word{i}" for i in range(200)]
    texts = [(i, " ".join([*base[:i * 9], f"new{i}", *base[i * 9 + 1:]])) for i in range(20)]
    got = near_duplicates.near_duplicates(documents(texts)).collect()
    assert {r.component_id for r in got} == {0}


def test_links_behind_a_false_estimate_are_found(documents):
    # the sketches put 1 and 2 above the threshold, which they miss; 1 is linked to 3, and 3 to 2
    words = [f"w{i}" for i in (
        290365, 417120, 591472, 420565, 180537, 642195, 93582, 244873, 509604, 7840, 186204, 554383, 332651, 525231,
        936415, 680357, 965146, 459608, 975288, 719861, 670156, 766951, 236695, 249953, 328188, 519120, 720318)]
    texts = [(1, " ".join(["p27", *words[1:-1], "q"])), (2, " ".join([*words, "z"])), (3, " ".join(words))]
    got = near_duplicates.near_duplicates(documents(texts), size=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 1}


def test_thousands_of_groups_near_the_threshold_equal_brute_force(documents):
    rng, texts = random.Random(12), []
    for group in range(1500):
        base = [f"g{group}w{i}" for i in range(rng.randrange(20, 60))]
        for _ in range(4):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.choice([0, 1, -2, -1, rng.randrange(len(words))])] = f"x{rng.randrange(10**9)}"
            texts.append((len(texts), " ".join(words + [f"y{rng.randrange(10**9)}"] * rng.randrange(2))))
    sets = [set(zip(w, w[1:], w[2:])) for w in (t.split() for _, t in texts)]
    expected = {}
    for first in range(0, len(texts), 4):
        group = {i: i for i in range(first, first + 4)}
        for _ in range(4):
            for a in group:
                for b in group:
                    if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
        expected |= group
    got = near_duplicates.near_duplicates(documents(texts), size=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_very_long_words_are_told_apart(documents):
    # two words whose letters follow the Thue-Morse sequence and its opposite
    turns = [bin(i).count("1") % 2 for i in range(4096)]
    words = ["".join("ab"[t ^ flip] for t in turns) for flip in (0, 1)]
    got = near_duplicates.near_duplicates(documents([(1, f"one two {words[0]}"), (2, f"one two {words[1]}"), (3, f"ONE two {words[0]}")]))
    assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 2, 3: 1}


def test_one_document_of_each_group_stays_unchanged(documents):
    docs = documents([(3, "a b c d e f g"), (1, "A b c d e f g"), (2, None), (None, "a b c d e f g"), (4, "")])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 4, None}


def test_null_ids_and_repeated_rows(documents):
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents([(None, text), (2, text), (2, text), (1, text)])
    for remove in (passages.remove_repeated_passages, suffixes.remove_repeated_strings):
        got = sorted((r.doc_id or 0, r.n_removed > 0) for r in remove(docs).collect())
        assert got == [(0, False), (1, False), (2, True), (2, True)]


def test_empty_table(documents):
    docs = documents([])
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert suffixes.remove_repeated_strings(docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert len(got) == 71


def test_passes_read_the_stored_classes(documents, monkeypatch):
    search, read = near_duplicates.map_batches, []

    def watched(df, function, schema):
        if "band" in df.columns:
            read.append(df.inputFiles())
        return search(df, function, schema)

    monkeypatch.setattr(near_duplicates, "map_batches", watched)
    test_links_behind_a_false_estimate_are_found(documents)
    assert len(read) > 1 and not any("/signatures/" in name for names in read for name in names)
