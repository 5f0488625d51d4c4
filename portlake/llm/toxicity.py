"""Score texts for abuse with a learned lexicon that tolerates misspelling.

The lexicon is learned from labelled texts: words, and stems that begin many
words, that are far more frequent in toxic texts.  Its terms form a trie.  The
Levenshtein automata of all whole-word terms, intersected with that trie, become
one transition table, and all words of a batch walk through it in step: most
leave after a letter or two, and those that end in an accepting state are terms
or misspellings with one edit.

Each hit's context window decides whether it is quoted (between an opening and a closing
quotation mark, or after a reporting word) or abuse.  A logistic regression on the weights
of both kinds of hit, their density and the length of the text gives the score.

Defined results: a null or empty text gets the score of a text without hits;
repeated rows get equal scores; texts are scored whole; a null id stays null; an empty table has no scores.  Without labelled texts of
both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.language import bounded_sample
from portlake.llm.text import Bytes, map_batches, slices, without_punctuation, words

#: About so many labelled texts of each kind are learned from.
PER_LABEL = 4000
#: Terms at least this long may be misspelled by one edit.
FUZZY_LENGTH = 5
#: Words on either side of a hit that are searched for signs of quotation.
WINDOW = 6

#: Words that introduce what somebody else said.
REPORTING = ("said says called wrote quoted quote reported "
             "dijo dice dit disait sagte sagt schrieb").split()

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = range(3, 11)
_END = "$"

#: Everything in ASCII but lower-case letters; texts are lower-cased first.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).islower())


@dataclass
class Automaton:
    """A transition table over bytes; state 0 is dead, 1 is the start."""

    classes: np.ndarray     # byte to column of the table
    steps: np.ndarray       # state and column to state
    hits: np.ndarray        # state to 0 (none), 1 (term or stem) or 2 (misspelled)
    weights: np.ndarray     # state to the weight of the term found

    def walk(self, texts: Bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The state in which each word ends."""
        states = np.zeros(len(starts), np.int32)
        going, at, now = np.arange(len(starts)), starts, np.ones(len(starts), np.int32)
        ends = stops
        while len(going):
            now = self.steps[now, self.classes[texts.data[at]]]
            at = at + 1
            over = (at == ends) & (now > 0)
            states[going[over]] = now[over]
            on = (now > 0) & (at < ends)
            going, at, now, ends = going[on], at[on], now[on], ends[on]
        return states


def build_automaton(lexicon: dict[str, float]) -> Automaton:
    """Intersect the terms' Levenshtein automata with their trie.

    A term that ends in ``$`` is a whole word and may be misspelled by one edit
    if it is long enough; any other term is a stem, matched exactly at the
    start of a word.
    """
    children: list[dict[int, int]] = [{}]
    word: dict[int, tuple[float, int]] = {}
    stem: dict[int, float] = {}
    for term, weight in lexicon.items():
        node = 0
        letters = term.removesuffix(_END)
        for byte in letters.encode():
            if byte not in children[node]:
                children.append({})
                children[node][byte] = len(children) - 1
            node = children[node][byte]
        if term.endswith(_END):
            word[node] = weight, len(letters)
        else:
            stem[node] = weight

    def spelled(nodes):
        """Add the places reached by leaving out a letter of the term."""
        return frozenset(nodes) | {(child, 1) for node, edits in nodes if node >= 0 and not edits
                                   for child in children[node].values()}

    def follow(state, byte):
        out = set()
        for node, edits in state:
            if node < 0:                        # a stem was found: the rest of the word is free
                out.add((node, 0))
                continue
            child = children[node].get(byte)
            if child is not None:
                out.add((child, edits))
                if child in stem and not edits:
                    out.add((-child, 0))
            if not edits:
                out.add((node, 1))              # one letter too many
                out.update((c, 1) for c in children[node].values())     # one letter wrong
        return spelled(out)

    alphabet = sorted({b for c in children for b in c})
    classes = np.zeros(256, np.int64)
    classes[alphabet] = np.arange(1, len(alphabet) + 1)
    first = spelled({(0, 0)})
    numbers, queue, steps = {frozenset(): 0, first: 1}, [first], [[0] * (len(alphabet) + 1)]
    for state in queue:
        row = []
        for byte in [-1, *alphabet]:
            to = follow(state, byte)
            if to not in numbers:
                numbers[to] = len(numbers)
                queue.append(to)
            row.append(numbers[to])
        steps.append(row)
    hits, weights = np.zeros(len(numbers), np.int8), np.zeros(len(numbers))
    for state, number in numbers.items():
        found = [(1, stem[-node]) for node, _ in state if node < 0]
        found += [(1 + edits, word[node][0]) for node, edits in state
                  if node in word and (not edits or word[node][1] >= FUZZY_LENGTH)]
        if found:
            hits[number], weights[number] = min(found, key=lambda x: (x[0], -x[1]))
    return Automaton(classes, np.array(steps, np.int32), hits, weights)


def quotation_marks(texts: Bytes, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where quotation marks begin, and which of them open a quotation.

    ``plain`` is the text without punctuation beyond ASCII.  A mark opens if only a gap comes before it, and closes if
    only a gap follows; between two gaps its shape decides.
    """
    data = np.append(texts.data, np.zeros(3, np.uint8))
    after = np.append(plain, np.zeros(4, np.uint8))
    quote, angle, curved = data[:-3] == 0x22, data[:-3] == 0xC2, (data[:-3] == 0xE2) & (data[1:-2] == 0x80)
    angle &= (data[1:-2] == 0xAB) | (data[1:-2] == 0xBB)
    curved &= (data[2:-1] >= 0x9C) & (data[2:-1] <= 0x9E)
    at = np.flatnonzero(quote | angle | curved)
    gap = lambda byte: (byte < 128) & ~((byte >= 97) & (byte <= 122)) & ~((byte >= 48) & (byte <= 57))
    before = np.isin(at, texts.offsets) | gap(after[at - 1])
    behind = gap(after[at + 1 + angle[at] + 2 * curved[at]])
    shape = np.where(quote[at], after[at - 1] == 32, np.where(angle[at], data[at + 1] == 0xAB, data[at + 2] != 0x9D))
    return at, np.where(before == behind, shape, before)


def _quoted(texts: Bytes, plain: np.ndarray, starts: np.ndarray, stops: np.ndarray, at: np.ndarray,
            text_of: np.ndarray, offsets: np.ndarray, reporting: np.ndarray) -> np.ndarray:
    """Whether the window around each hit (a word's number) shows a quotation."""
    first = np.maximum(at - WINDOW, offsets[text_of])
    last = np.minimum(at + WINDOW, offsets[text_of + 1] - 1)
    marks, opens = quotation_marks(texts, plain)
    begin = np.maximum(starts[first] - 3, texts.offsets[text_of])
    end = np.minimum(stops[last] + 3, texts.offsets[text_of + 1])
    marks, opens = np.concatenate([[-1], marks, [len(texts.data)]]), np.concatenate([[False], opens, [True]])
    right = np.searchsorted(marks, starts[at])
    between = opens[right - 1] & (marks[right - 1] >= begin) & ~opens[right] & (marks[right] < end)
    told = np.concatenate([[0], np.cumsum(reporting)])
    return between | (told[at] > told[first])


FEATURES = 7


def _measure(column: pa.Array, automaton: Automaton) -> np.ndarray:
    """One row of features per text."""
    reporting = words(next(slices(pa.array([" ".join(REPORTING)])))[2], separators=_SEPARATORS).hashes
    out = []
    for _, _, texts in slices(column):
        plain = without_punctuation(texts)
        w = words(plain, separators=_SEPARATORS)
        n = len(texts.offsets) - 1
        size = np.diff(w.offsets)
        states = automaton.walk(texts, w.starts, w.stops)
        at = np.flatnonzero(automaton.hits[states])
        text_of = np.searchsorted(w.offsets, at, "right") - 1
        weight, fuzzy = automaton.weights[states[at]], automaton.hits[states[at]] == 2
        quoted = _quoted(texts, plain.data, w.starts, w.stops, at, text_of, w.offsets, np.isin(w.hashes, reporting)) \
            if len(at) else np.zeros(0, bool)
        total = lambda x: np.bincount(text_of, x, n)
        abuse = total(weight * ~quoted * ~fuzzy)
        misspelled = total(weight * ~quoted * fuzzy)
        length = np.maximum(size, 1)
        out.append(np.stack([np.log1p(abuse), np.log1p(misspelled), np.log1p(total(weight * quoted)),
                             np.minimum(10 * (abuse + misspelled) / length, 10),
                             (abuse + misspelled) / np.sqrt(length), np.log(length), np.ones(n)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, FEATURES))


@dataclass
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_measure(column, self.automaton) @ self.weights, -50, 50)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and stem occurs in the toxic and in the other texts."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            for word, n in Counter(_WORD.findall(text)).items():
                own = counts[toxic]
                own[""] += n
                own[word + _END] += n
                for size in _STEMS:
                    if size > len(word):
                        break
                    own[word[:size]] += n
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *[pa.array([counts[k][t] for t in terms], pa.int64()) for k in (0, 1)]],
            ["term", "clean", "toxic"])


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """The words and stems that mark toxic texts, with the log of their excess as weight.

    ``texts`` holds lower-case ``text`` and ``toxic`` (0 or 1).  Of stems that
    begin with each other only the most telling one is taken.  Whole words stay beside their
    stem, because only they are recognised when misspelled.
    """
    counts = map_batches(texts.select("text", "toxic"), _count_terms, "term string, clean long, toxic long") \
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 10")
    total = counts.where("term = ''").first()
    if not total or not total.clean:
        return {}
    expected = (F.col("clean") + 0.5) * (total.toxic / total.clean)
    excess = F.col("toxic") / expected
    signal = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    best = counts.select("term", F.log(excess).alias("weight"), signal.alias("signal")) \
        .where((excess > 3) & (signal > 6) & (F.col("term") != "")) \
        .orderBy(F.desc("signal"), F.desc(F.length("term")), "term").collect()
    lexicon: dict[str, float] = {}
    beginnings: set[str] = set()        # of all stems taken
    for term, weight, _ in best:
        if not term.endswith(_END):
            if term in beginnings or any(term[:n] in lexicon for n in range(1, len(term))):
                continue
            beginnings.update(term[:n] for n in range(1, len(term) + 1))
        lexicon[term] = float(weight)
    return lexicon


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on large weights."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    The lexicon and the regression learn from different halves of a bounded
    sample.  An id with several labels counts as toxic if any says so.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)") \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # the sample's size is bounded by per_label, so it may go to every task
    sample = F.broadcast(bounded_sample(labels, "toxic", per_label, 2 * per_label))
    texts = docs.where("text is not null").join(sample, "doc_id") \
        .select("toxic", F.lower("text").alias("text"), (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).alias("half"))
    automaton = build_automaton(learn_lexicon(texts.where("half")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _measure(batch.column("text"), automaton)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(rows), pa.list_(pa.float64()))],
                                             ["toxic", "features"])

    rows = map_batches(texts.where("not half").select("text", "toxic"), measure,
                       "toxic int, features array<double>").toArrow()
    y = rows["toxic"].to_numpy()
    if not 0 < y.sum() < len(y):
        return ToxicityModel(automaton, np.array([0.0] * (FEATURES - 1) + [-50.0]))
    return ToxicityModel(automaton, _fit_logistic(np.array(rows["features"].to_pylist()), y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())],
                ["doc_id", "score"])

    return map_batches(docs.select("doc_id", F.lower("text").alias("text")), score, "doc_id long, score double")
