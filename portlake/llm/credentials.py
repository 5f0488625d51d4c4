"""Find credentials in text: known forms, and strings too random to be words.

Three known forms are matched by pattern.  Beyond them, each candidate string
(a run of the characters that keys are written in) is scanned with a sliding
window whose Shannon entropy is kept up to date from character counts: one
character enters, one leaves.  The threshold depends on the characters the
candidate is made of, and an allow-list drops harmless random-looking strings.

Defined results: a null or empty text has no spans; repeated rows give equal
results; a null id stays null.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.text import map_batches

#: Kind, pattern, the group whose length counts, and its least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
ORDER = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}

#: Strings that may hold a key: a run of key characters with a digit in it.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

#: Character classes, tried in order, and the bits a character a window must reach.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F-]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)

#: Random-looking strings that are no secrets: UUIDs, and names made of words with short numbers.
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
NUMBERED_WORD = re.compile(r"[A-Za-z]*[0-9]{0,8}")
SEPARATOR = re.compile(r"[-_/=+]")

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def peak_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters.

    With counts ``n`` of each character the entropy is
    ``log2(window) - sum(n * log2(n)) / window``; moving on by one character
    changes two terms of the sum.
    """
    window = min(window, len(text))
    if not window:
        return 0.0
    term = _TERMS if window <= WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = least = 0.0
    for i, c in enumerate(text):
        if i >= window:     # leaves first, so that no count exceeds the window
            n = counts[text[i - window]]
            total += term[n - 1] - term[n]
            counts[text[i - window]] = n - 1
        n = counts.get(c, 0)
        total += term[n + 1] - term[n]
        counts[c] = n + 1
        if i == window - 1 or i >= window and total < least:
            least = total
    return math.log2(window) - least / window


def is_allowed(text: str) -> bool:
    """Whether a candidate is a UUID or a name; the time grows with its length only."""
    return bool(UUID.fullmatch(text)) or all(NUMBERED_WORD.fullmatch(part) for part in SEPARATOR.split(text))


def is_random(text: str) -> bool:
    """Whether a candidate's entropy is too high for its class and no allowed form explains it."""
    if not re.search("[0-9]", text) or is_allowed(text):
        return False
    bound = next(bits for kind, bits in CLASSES if kind.fullmatch(text))
    return peak_entropy(text) >= bound


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of one text, in code points, by start and kind.

    ``entropy`` spans are added only where none of the known forms matched.
    """
    text = text or ""
    found = [(kind, m.start(), m.end()) for kind, pattern, group, least in FORMS
             for m in pattern.finditer(text) if len(m[group]) >= least]
    # candidates and known spans are walked together; `reach` is where the spans that began before a candidate end
    known, at, reach = sorted((s, e) for _, s, e in found), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][1])
            at += 1
        if reach <= m.start() and is_random(m[0]):
            found.append(("entropy", m.start(), m.end()))
    return sorted(found, key=lambda x: (x[1], ORDER[x[0]]))


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans, mark: str = "[SECRET]") -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the known forms, their digest, and all spans."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py())
                base = [x for x in spans if x[0] != "entropy"]
                kinds = [x[0] for x in base]
                rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                             hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            a, b, c, digests, spans = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(c, pa.int64()), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return map_batches(docs.select("doc_id", "text"), scan,
                       "doc_id long, n_assign long, n_access long, n_hex long, "
                       "base_sha256 string, spans string")


def remove_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; all else unchanged.

    ``n_chars``, where the table has it, is set to the new length of a changed text.
    """
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(place).to_pylist()
            new = [t and redact(t, find_secrets(t)) for t in old]
            yield batch.set_column(place, batch.schema.field(place), pa.array(new, batch.schema.field(place).type))

    out = map_batches(docs, clean, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return out
