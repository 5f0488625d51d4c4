"""Pack tokenized documents into fixed-length training sequences.

An example has three sizes: tokens, segments (one each) and tokens that bear
loss.  A sequence limits all three at once, so packing is a vector bin-packing
problem.  An example goes to the open sequence with the largest dot product of
the example's sizes and the room left, both as shares of the limits: the
sequence whose free room has the example's own proportions.  If no open sequence can
take it whole, it is cut to fill one up exactly.

Every task packs the rows that it reads; nothing is shuffled, and each task
leaves one sequence at most partly filled.  The open sequences are few, so a
task's memory doesn't grow with its input.

Defined results: a null or empty text is the end-of-text id alone; a very long text fills
sequences of its own; repeated rows are packed once each; a null id stays null; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.text import map_batches

END_OF_TEXT = 0

#: The vocabulary's special token; where a text spells it out, it is that one token.
SPECIAL = {"<|endoftext|>": 50256}

#: Runs of white space from this length on are kept from the splitting pattern, which would try too many ways.
SPACE_RUN = re.compile(r"\s{100000,}")

#: Sequences that wait for more pieces, in each task.
OPEN = 32

#: Pieces in one batch of output, about.
ROWS = 4096

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a file of base64 tokens and their ids.

    One encoding serves all tasks of a Python worker.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def tokenize(text: str, path: str) -> np.ndarray:
    """The ids of a text."""
    own, at, parts = encoding(path), 0, []
    for run in SPACE_RUN.finditer(text):
        # the pattern takes such a run as one piece, less the last character if text follows
        end = run.end() - (run.end() < len(text))
        parts.append(own.encode_to_numpy(text[at:run.start()], allowed_special="all"))
        parts.append(np.array(own._encode_single_piece(text[run.start():end]), np.uint32))
        at = end
    return np.concatenate([*parts, own.encode_to_numpy(text[at:], allowed_special="all")])


@lru_cache(maxsize=1)
def token_sizes(path: str) -> np.ndarray:
    """How many bytes each id stands for."""
    own = encoding(path)
    return np.array([len(own.decode_single_token_bytes(i)) for i in range(own.n_vocab)])


def loss_mask(text: str, ids: np.ndarray, spans: list[dict] | None, path: str) -> np.ndarray:
    """Which ids bear loss: those that share a letter with a span of code points, or all if there are no spans."""
    if spans is None:
        return np.ones(len(ids), bool)
    ends = np.cumsum(token_sizes(path)[ids])
    starts, mask = ends - token_sizes(path)[ids], np.zeros(len(ids), bool)
    for span in spans:
        first = len(text[:span["start"]].encode())
        mask |= (ends > first) & (starts < first + len(text[span["start"]:span["end"]].encode()))
    return mask


@dataclass
class Piece:
    """Some consecutive tokens of one document."""

    document: tuple
    start: int
    ids: np.ndarray
    loss: np.ndarray        # whether each token bears loss

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.document, self.start, self.ids[:n], self.loss[:n]),
                Piece(self.document, self.start + n, self.ids[n:], self.loss[n:]))


@dataclass
class Packer:
    """Fills sequences with pieces; ``limits`` are tokens, segments and loss-bearing tokens."""

    limits: tuple[int, int, int]
    open_sequences: int = OPEN
    _pieces: list[list[Piece]] = field(default_factory=list)
    _room: np.ndarray = field(default_factory=lambda: np.zeros((0, 3), np.int64))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this completes."""
        caps = np.array(self.limits)
        while len(piece.ids):
            size = np.array([len(piece.ids), 1, int(piece.loss.sum())])
            fits = (self._room >= size).all(axis=1)
            # the last segment of a sequence is kept for a piece that fills it
            fits &= (self._room[:, 1] > 1) | (self._room[:, 0] == size[0])
            if fits.any():
                match = np.where(fits, (self._room / caps) @ (size / caps), -1.0)
                at, rest = int(match.argmax()), None
            elif len(self._room) < self.open_sequences and (size <= caps).all():
                self._pieces.append([])
                self._room = np.vstack([self._room, caps])
                at, rest = len(self._room) - 1, None
            else:
                if not len(self._room):
                    self._pieces.append([])
                    self._room = caps[None, :].copy()
                at = int(self._room[:, 0].argmin())
                n = self._fitting(piece, self._room[at])
                piece, rest = piece.cut(n)
                size = np.array([n, 1, int(piece.loss.sum())])
            if len(piece.ids):
                self._pieces[at].append(piece)
                self._room[at] -= size
            if rest is not None or not self._room[at].min():
                yield self._close(at)
            if rest is None:
                return
            piece = rest

    @staticmethod
    def _fitting(piece: Piece, room: np.ndarray) -> int:
        """How many of the piece's first tokens fit into the room."""
        n = min(len(piece.ids), int(room[0]))
        over = np.searchsorted(np.cumsum(piece.loss[:n]), room[2], "right")
        return int(min(n, over))

    def _close(self, at: int) -> list[Piece]:
        self._room = np.delete(self._room, at, axis=0)
        return self._pieces.pop(at)

    def finish(self) -> Iterator[list[Piece]]:
        """Empty the least filled sequences into the others, then yield all."""
        while len(self._pieces) > 1:
            loose = self._close(int(self._room[:, 0].argmax()))
            self.open_sequences = len(self._pieces)
            done = []
            for piece in loose:
                done += self.add(piece)
            yield from done
        yield from self._pieces
        self._pieces, self._room = [], self._room[:0]


def pack_documents(docs: DataFrame, vocabulary_path: str, max_tokens: int = 1024,
                   max_segments: int | None = None, max_loss_tokens: int | None = None,
                   loss_spans: str | None = None) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` and pack all ids; one row per piece of a document.

    ``loss_spans`` names a column with the parts of the text that bear loss, such as a conversation's answers:
    an array of ``start`` and ``end`` in code points.  The end-of-text id bears loss if the text's last id does.
    Without the column, or where it is null, all of a text bears loss.  Segments and loss-bearing tokens are limited
    only if asked for.  ``sequence_id`` numbers a task's
    sequences within the task's own range of ids, so that a task which runs
    again gives the same rows.  ``vocabulary_path`` must be readable on every
    executor.
    """
    limits = (max_tokens, max_segments or max_tokens, max_loss_tokens or max_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                text = text.as_py() or ""
                ids = tokenize(text, vocabulary_path)
                loss = loss_mask(text, ids, spans.as_py(), vocabulary_path)
                ids, loss = np.append(ids, np.uint32(END_OF_TEXT)), np.append(loss, loss[-1] if len(loss) else True)
                piece = Piece((doc_id.as_py(), len(ids)), 0, ids, loss)
                for sequence in _whole_and_rest(piece, packer):
                    rows += _rows(sequence, number)
                    number += 1
                if len(rows) > ROWS:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)
        rows = []
        for sequence in packer.finish():
            rows += _rows(sequence, number)
            number += 1
        yield _batch(rows)

    spans = F.col(loss_spans) if loss_spans else F.lit(None)
    spans = spans.cast("array<struct<start: int, end: int>>").alias("spans")
    return map_batches(docs.select("doc_id", "text", spans), pack,
                       "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                       "sequence_id long, offset long, ids array<int>")


def _whole_and_rest(piece: Piece, packer: Packer) -> Iterator[list[Piece]]:
    """Full sequences are cut off long documents; the packer places what remains."""
    full = min(packer.limits[0], packer.limits[2])
    while len(piece.ids) >= full:
        head, piece = piece.cut(full)
        yield [head]
    yield from packer.add(piece)


def _rows(sequence: list[Piece], number: int) -> Iterator[tuple]:
    offset = 0
    for p in sequence:
        yield (p.document[0], p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()),
               p.document[1], number, offset, p.ids.astype(np.int32))
        offset += len(p.ids)


_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * 8
    kinds = [pa.int64()] * 7
    lengths = [0, *[len(x) for x in columns[7]]]
    flat = np.concatenate(columns[7]) if rows else np.zeros(0, np.int32)
    ids = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(flat, pa.int32()))
    return pa.RecordBatch.from_arrays([*[pa.array(c, k) for c, k in zip(columns, kinds)], ids], _NAMES)
