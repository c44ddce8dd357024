"""Pack training examples into fixed-length sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many tokens that
bear loss. Examples are vectors of these three sizes. A sequence is filled by the
dot-product heuristic: of the pieces that still fit, it takes the one whose sizes
point most in the direction of the room that is left, so no single limit runs out
while the others stand half empty. What no piece fits is filled with the start of
a piece that is cut, so hardly any padding remains.

Packing runs in one pass inside the tasks that read the examples, without a
shuffle: each task holds a bounded window of pieces and numbers its own sequences.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, read_documents, rows, tokenizer_path
from tableworks.llm.token_ids import shared_encoder

_ID_BYTES = 4
#: Sequences, and examples, that one task can number.
_TASK_NUMBERS = 1 << 40

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()),
    ("offset", pa.int64()), ("example_id", pa.int64()),
])
_PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
               "loss_tokens long, sequence_id long, offset long, example_id long")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most, and how examples may be cut to fill it."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048
    #: No cut leaves a piece shorter than this, unless the example itself is shorter.
    shortest_piece: int = 32
    #: Pieces that a task holds while it chooses among them.
    window: int = 1024


@dataclass(frozen=True)
class Piece:
    """Part of an example: its ids from ``start``; those from ``loss_from`` bear loss."""

    key: Hashable
    start: int
    ids: bytes | memoryview
    total: int
    loss_from: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.loss_from))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.start, self.ids[:at * _ID_BYTES], self.total, self.loss_from),
                Piece(self.key, self.start + at, self.ids[at * _ID_BYTES:], self.total, self.loss_from))


def _longest_start(piece: Piece, tokens: int, loss: int) -> int:
    """How many of the piece's first ids fit into the given room."""
    before_loss = max(0, min(piece.length, piece.loss_from - piece.start))
    return min(piece.length, tokens, before_loss + loss)


class _Window:
    """The pieces that a task chooses from, with their sizes as arrays. Free places are endlessly long."""

    def __init__(self, limits: Limits):
        self._limits = limits
        self._lengths = np.full(limits.window, np.inf)
        self._losses = np.zeros(limits.window)
        self._pieces: list[Piece | None] = [None] * limits.window
        self._free = list(range(limits.window))

    def __len__(self) -> int:
        return self._limits.window - len(self._free)

    @property
    def is_full(self) -> bool:
        return not self._free

    def add(self, piece: Piece) -> None:
        at = self._free.pop()
        self._pieces[at] = replace(piece, ids=bytes(piece.ids))  # a view would keep the whole example
        self._lengths[at], self._losses[at] = piece.length, piece.loss

    def _take(self, at: int) -> Piece:
        piece = self._pieces[at]
        self._pieces[at] = None
        self._lengths[at], self._losses[at] = np.inf, 0
        self._free.append(at)
        return piece

    def fill(self) -> list[Piece]:
        """Take the pieces of one sequence out of the window."""
        limits, chosen = self._limits, []
        tokens, loss = limits.tokens, limits.loss_tokens
        while len(self) and tokens and len(chosen) < limits.segments:
            # Every piece is one segment, so that part of the product is the same for all.
            likeness = self._lengths * (tokens / limits.tokens ** 2)
            likeness += self._losses * (loss / limits.loss_tokens ** 2)
            likeness[(self._lengths > tokens) | (self._losses > loss)] = -1
            best = int(likeness.argmax())
            piece = self._take(best) if likeness[best] >= 0 else self._cut_one(tokens, loss)
            if piece is None:
                break
            chosen.append(piece)
            tokens -= piece.length
            loss -= piece.loss
        return chosen

    def _cut_one(self, tokens: int, loss: int) -> Piece | None:
        """The start of the longest piece, if it and what is left of it are long enough."""
        at = int(np.argmax(np.where(np.isinf(self._lengths), 0, self._lengths)))
        length = _longest_start(self._pieces[at], tokens, loss)
        shortest = self._limits.shortest_piece
        length = min(length, self._pieces[at].length - shortest)
        if length < shortest:
            return None
        start, rest = self._take(at).cut(length)
        self.add(rest)
        return start


def pack_pieces(examples: Iterator[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every id of the examples exactly once."""
    window = _Window(limits)
    for example in examples:
        piece = replace(example, ids=memoryview(example.ids))  # cuts copy nothing, however long it is
        while piece.length:
            length = _longest_start(piece, limits.tokens, limits.loss_tokens)
            start, piece = piece.cut(length)
            if start.length == limits.tokens:
                yield [start]
                continue
            if window.is_full:
                yield window.fill()
            window.add(start)
    while len(window):
        yield window.fill()


def _placed(examples: Iterator[tuple[int | None, bytes, int]], limits: Limits) -> Iterator[tuple]:
    """Rows of the result for examples given by doc_id, ids and the place from which these bear loss."""
    first = TaskContext.get().partitionId() * _TASK_NUMBERS
    pieces = (Piece((doc_id, first + at), 0, ids, len(ids) // _ID_BYTES, loss_from)
              for at, (doc_id, ids, loss_from) in enumerate(examples))
    for number, sequence in enumerate(pack_pieces(pieces, limits)):
        offset = 0
        for piece in sequence:
            doc_id, example_id = piece.key
            yield (doc_id, piece.start, piece.length, bytes(piece.ids), piece.total, piece.loss,
                   first + number, offset, example_id)
            offset += piece.length


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id",
                  ids_col: str = "ids", loss_from_col: str = "loss_from") -> DataFrame:
    """Pack tokenized examples, one row per piece.

    ``ids_col`` holds little-endian unsigned 32-bit ids, ``loss_from_col`` the position
    of the first id that bears loss (null: none does). Examples without ids give no
    row; a null key stays null; repeated rows are packed each for itself, and ``example_id``
    tells their pieces apart; other columns are left out. The rows must come in a repeatable order, as they do from
    stored files, so that a repeated task numbers its sequences as before.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, ids or b"", len(ids or b"") if start is None else start) for key, ids, start in rows(batches))
        return batches_of(_placed(found, limits), _PIECES)

    return examples.select(F.col(id_col).cast("long"), F.col(ids_col), F.col(loss_from_col).cast("long")
                           ).mapInArrow(task, _PIECES_DDL)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them; every id bears loss.

    A null or empty text is its end id alone. See :func:`pack_examples` for the rest.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), end_id.to_bytes(_ID_BYTES, "little")
        found = ((key, encoder.encode(text) + end, 0) for key, text in rows(batches))
        return batches_of(_placed(found, limits), _PIECES)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(task, _PIECES_DDL)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens; each piece has its place and its ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder, and give each piece's place and a checksum of its ids."""
    return pack_for_training(read_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset", "loss_tokens")
