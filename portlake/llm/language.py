"""Identify the language of texts with averaged subword embeddings.

Every one- to four-byte piece of a text is hashed to a bucket that has an
embedding; the mean of the embeddings goes through a linear softmax.  Both are
trained by stochastic gradient descent on a bounded sample of labelled texts.
Part of the sample is set aside to calibrate the probabilities with one temperature.

A softmax always finds a likeliest language, also for texts in none of those it
learned.  Such texts are rejected because their subwords are rare in all that was learned from.
How rare is too rare is calibrated: each language in turn is left out of the
counts and plays the unknown one, and so do texts with shuffled letters.  A text that mixes
learned languages has common subwords and stays.

Since the softmax is linear, each bucket's share of the logits is computed
once; a task adds up table rows for whole texts.

Defined results: very long texts are read whole; an empty table gives no rows; a text that is null or has no letter is ``und`` with score 0
and is rejected; so is every text if no labelled text exists to learn from.
Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.llm.text import map_batches, slices

UNKNOWN = "und"
BUCKETS = 1 << 16

#: About so many labelled texts of each language are learned from.
PER_LANGUAGE = 600
#: About so many are learned from in all; with more languages, each gets fewer.
TEXTS = 20_000

#: Texts with at least this many subwords show how rare subwords may be; the rest, how much shorter texts vary.
LONG = 2000
_SHUFFLED = "\0shuffled"

_PIECE = 1 << 16
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def _letter_values() -> np.ndarray:
    """A value per byte: letters apart, A-Z as a-z, everything else as one separator."""
    values = np.zeros(256, np.uint32)
    letters = [*range(97, 123), *range(128, 256)]
    values[letters] = np.random.default_rng(6).integers(1, 2**32, len(letters), dtype=np.uint32)
    values[65:91] = values[97:123]
    return values


_VALUES = _letter_values()


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all one- to four-byte pieces of one text, in bounded portions."""
    for at in range(0, len(data), _PIECE):
        values = _VALUES[data[at:at + _PIECE + 3]]
        sums = np.zeros(len(values), np.uint32)
        for n, factor in enumerate(_FACTORS):
            if len(values) <= n:
                break
            sums = sums[:len(values) - n] + values[n:] * factor
            hashes = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            yield (hashes[:_PIECE] >> np.uint32(16)).astype(np.int64)


def bounded_sample(rows: DataFrame, label: str, per_class: int, most: int) -> DataFrame:
    """About ``per_class`` rows of each label, ``most`` in all, chosen by a hash of ``doc_id``.

    The choice depends on the ids alone, so a rerun takes the same rows.
    """
    counts = rows.groupBy(label).count().orderBy(label).collect()
    per_class = min(per_class, -(-most // max(len(counts), 1)))
    chosen = F.lit(False)
    for value, n in counts:
        share = -int(-1e6 * min(1.0, per_class / n))
        chosen = chosen | ((F.col(label) == F.lit(value))
                           & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share))
    return rows.where(chosen)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray       # a bucket's share of each language's logit
    bias: np.ndarray
    least: float            # how common a long text's subwords must be, as a mean logarithm
    slack: float            # how much less is enough in short texts, times the root of their subwords

    def probabilities(self, data: np.ndarray) -> tuple[np.ndarray, bool]:
        """How likely each language is for one text, and whether it is in any of them."""
        total, n = np.zeros(len(self.languages) + 1), 0
        for buckets in subwords(data):
            total += np.ones(len(buckets)) @ self.table.take(buckets, axis=0)
            n += len(buckets)
        mean = total / max(n, 1)
        return _softmax(mean[:-1] + self.bias), mean[-1] >= self.least - self.slack / np.sqrt(max(n, 1))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets with their frequencies; some once more with their letters shuffled."""
    rng = np.random.default_rng(1)
    for batch in batches:
        langs, found, shares, sizes = [], [], [], []

        def add(lang: str, data: np.ndarray) -> None:
            counts = np.zeros(BUCKETS, np.int64)
            for buckets in subwords(data):
                counts += np.bincount(buckets, minlength=BUCKETS)
            at, n = np.flatnonzero(counts), int(counts.sum())
            langs.append(lang)
            found.append(at.astype(np.uint16).view(np.int16))
            shares.append((counts[at] / max(n, 1)).astype(np.float32))
            sizes.append(n)

        names = batch.column("lang").to_pylist()
        for first, _, texts in slices(batch.column("text")):
            for i, (a, b) in enumerate(zip(texts.offsets, texts.offsets[1:]), first):
                data = texts.data[a:b]
                add(names[i], data)
                if i % 10 == 0:
                    data, letters = data.copy(), np.flatnonzero((data | 32 >= 97) & (data | 32 <= 122))
                    data[letters] = rng.permutation(data[letters])
                    add(_SHUFFLED, data)
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(found, pa.list_(pa.int16())),
             pa.array(shares, pa.list_(pa.float32())), pa.array(sizes, pa.int64())], ["lang", "buckets", "shares", "size"])


def _commonness(texts: list[tuple], learned: np.ndarray, aside: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Log frequencies of all buckets, and how common subwords of learned languages are (see ``LanguageModel``)."""
    totals: dict[str, np.ndarray] = {}
    for lang, at, share, _ in (texts[i] for i in learned):
        totals.setdefault(lang, np.zeros(BUCKETS))[at] += share
    everything = sum(totals.values())
    logs = lambda counts: np.log((counts + 1e-4) / (counts.sum() + 1e-4 * BUCKETS))
    mean = lambda table, i: float(texts[i][2] @ table[texts[i][1]])
    table, known, unknown = logs(everything), [], []
    for lang in totals:
        without = logs(everything - totals[lang])
        own = [i for i in aside if texts[i][0] == lang]
        known += [(mean(table, i), texts[i][3]) for i in own]
        unknown += [mean(without, i) for i in own if texts[i][3] >= LONG]
    unknown += [mean(table, i) for i, t in enumerate(texts) if t[0] == _SHUFFLED and t[3] >= LONG]
    values, sizes = np.array(known).T if known else np.zeros((2, 0))
    long = values[sizes >= LONG]
    if not len(long) or not unknown:
        return table, -np.inf, 0.0
    # one in a thousand known texts may lie lower; nearer to the unknown ones where there is room between them
    least = float(np.quantile(long, 0.001))
    least = min(least, (least + float(np.quantile(unknown, 0.95))) / 2)
    short = sizes < LONG
    return table, least, float(np.max((least - values[short]) * np.sqrt(sizes[short]), initial=0))


def train_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE, size: int = 16,
                         epochs: int = 5, rate: float = 0.5) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``), of which a bounded sample is used.

    ``size`` is the length of an embedding, ``rate`` the first step size; it
    falls to zero over the epochs.
    """
    labelled = docs.select("doc_id", "lang", "text").where("text is not null and lang is not null")
    sample = bounded_sample(labelled, "lang", per_language, TEXTS)
    rows = map_batches(sample.select("lang", "text"), _features,
                       "lang string, buckets array<smallint>, shares array<float>, size long").toArrow()
    texts = [(lang, np.asarray(b.values).view(np.uint16), np.asarray(s.values), n) for lang, b, s, n in
             zip(rows["lang"].to_pylist(), rows["buckets"], rows["shares"], rows["size"].to_pylist()) if len(b)]
    real = np.array([i for i, t in enumerate(texts) if t[0] != _SHUFFLED], np.int64)
    languages = sorted({texts[i][0] for i in real})
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages) + 1)), bias, -np.inf, 0.0)
    weights += rng.normal(0, 0.1, weights.shape).astype(np.float32)
    answers = np.array([languages.index(t[0]) if t[0] != _SHUFFLED else -1 for t in texts])
    order = rng.permutation(real)
    aside, learned = order[:len(order) // 5], order[len(order) // 5:]
    for step, i in enumerate(np.concatenate([rng.permutation(learned) for _ in range(epochs)])):
        _, at, share, _ = texts[i]
        mean = share @ embeddings[at]
        error = _softmax(mean @ weights + bias)
        error[answers[i]] -= 1
        error *= rate * (1 - step / (epochs * len(learned)))
        back = (weights @ error).astype(np.float32)
        weights -= np.outer(mean, error).astype(np.float32)
        bias -= 0.1 * error
        # a bucket holds a small share of a text; scaled like this, the text's mean moves by `back`
        embeddings[at] -= np.outer(share / (share @ share), back)
    table, heat = embeddings @ weights, 1.0
    if len(aside):
        heat = _temperature(np.stack([texts[i][2] @ table[texts[i][1]] + bias for i in aside]), answers[aside])
    common, least, slack = _commonness(texts, learned, aside)
    return LanguageModel(languages, np.column_stack([table / heat, common]), bias / heat, least, slack)


def _temperature(logits: np.ndarray, answers: np.ndarray) -> float:
    """The divisor of the logits that makes the right answers likeliest."""
    rows = np.arange(len(answers))
    return min(np.geomspace(0.2, 10, 60),
               key=lambda t: -np.log(_softmax(logits / t)[rows, answers] + 1e-12).sum())


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every document."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_pylist()
            names, scores, accepted = _predict(model, batch.column("text"), lettered)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    return map_batches(docs.select("doc_id", "text", has_letter().alias("lettered")), predict,
                       "doc_id long, lang_pred string, score double, accepted boolean")


def _predict(model: LanguageModel, column: pa.Array, lettered: list[bool]) -> tuple[list, list, list]:
    names, scores, accepted = [], [], []
    for _, _, texts in slices(column):
        for a, b in zip(texts.offsets, texts.offsets[1:]):
            name, score, known = UNKNOWN, 0.0, False
            if model.languages and lettered[len(names)]:
                p, known = model.probabilities(texts.data[a:b])
                name, score = model.languages[int(p.argmax())], float(p.max())
            names.append(name)
            scores.append(score)
            accepted.append(bool(known))
    return names, scores, accepted


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is recognised, unchanged."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, accepted = _predict(model, batch.column(place), [True] * batch.num_rows)
            yield batch.filter(pa.array(accepted, pa.bool_()))

    return map_batches(docs.where(has_letter()), keep, docs.schema)
