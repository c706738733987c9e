"""Packing documents into training windows of several context sizes.

A document's ids go into windows whole where they can.  Those longer than the
largest context first fill windows of their own.  What is left of each
document is routed to the smallest context that holds it.  From the largest
context down, every document opens a window of its tier; the gap behind it
takes the longest waiting documents that fit, mostly from shorter tiers, and
then the beginning of one that doesn't.  So windows are full, and few documents
are cut.

Windows are packed within a task, some MB of text at a time, which are dealt to
training steps: the windows of one step hold about ``STEP_TOKENS`` tokens, and
each step of a group gets its share of every context size.  The last tokens of
a group make windows of falling powers of two instead of a padded one.

Every row of the input is packed once.  A null or empty text has the end id
alone; rows may share a ``doc_id`` or lack it.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adrates.llm.tables import stored
from adrates.llm.tokenizer import load_tokenizer, share_tokenizer
from adrates.llm.words import slices

CONTEXTS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 16
TEXT_BYTES = 1 << 23  # that are packed together

_PIECE = "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
WINDOWS = f"sequence_id long, step long, context int, ids binary, pieces array<struct<{_PIECE}>>"

Piece = tuple[int, int, int]  # document, first id and number of ids


class _Waiting:
    """Unpacked ends of documents by length; all are shorter than the largest context."""

    def __init__(self, sizes: np.ndarray, largest: int):
        self.by_length: list[list[tuple[int, int]]] = [[] for _ in range(largest)]
        self.lengths = 0  # bit n is set where documents of length n wait
        rests = sizes % largest
        for k in np.flatnonzero(rests)[::-1].tolist():
            self.add((k, int(sizes[k] - rests[k]), int(rests[k])))

    def add(self, piece: Piece) -> None:
        document, start, length = piece
        self.by_length[length].append((document, start))
        self.lengths |= 1 << length

    def longest(self, most: int) -> Piece | None:
        """Take the longest one of at most so many ids."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        document, start = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
        return document, start, length


def pack(sizes: np.ndarray, contexts: Sequence[int] = CONTEXTS) -> list[list[Piece]]:
    """Windows for documents of ``sizes`` ids, each full or a smaller power of two."""
    largest = max(contexts)
    windows = [[(k, start, largest)] for k in np.flatnonzero(sizes >= largest).tolist() for start in range(0, int(sizes[k]) - largest + 1, largest)]
    waiting = _Waiting(sizes, largest)
    while first := waiting.longest(largest - 1):
        window, gap = [first], min(c for c in contexts if c >= first[2]) - first[2]
        while gap and (piece := waiting.longest(gap)):
            window.append(piece)
            gap -= piece[2]
        if gap and (cut := waiting.longest(largest - 1)):
            document, start, length = cut
            window.append((document, start, gap))
            waiting.add((document, start + gap, length - gap))
            gap = 0
        windows.extend(_powers_of_two(window) if gap else [window])
    return windows


def _powers_of_two(window: list[Piece]) -> Iterator[list[Piece]]:
    """Divide a window that can't be filled into full ones of falling powers of two."""
    left = sum(length for _, _, length in window)
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        part: list[Piece] = []
        while room:
            document, start, length = window.pop(0)
            part.append((document, start, min(length, room)))
            if length > room:
                window.insert(0, (document, start + room, length - room))
            room -= part[-1][2]
        yield part


def balance(lengths: Sequence[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window: the longest go first, each to the step with the fewest tokens so far."""
    steps = [(0, k) for k in range(max(1, round(sum(lengths) / step_tokens)))]
    of = [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        tokens, step = steps[0]
        heapq.heapreplace(steps, (tokens + lengths[k], step))
        of[k] = step
    return of


def _pick(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``first``, end to end."""
    before = np.cumsum(lengths) - lengths
    return ids[np.repeat(first - before, lengths) + np.arange(lengths.sum())]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, contexts: Sequence[int] = CONTEXTS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Encode ``text`` of all ``docs`` (doc_id, text) and return the written table of windows.

    ``ids`` are little-endian unsigned 32-bit integers; each document's end with
    ``end_id``.  ``pieces`` says what lies in a window, in its order.
    ``contexts`` must be powers of two.
    """
    if not contexts or any(c < 1 or c & (c - 1) for c in contexts):
        raise ValueError("context sizes must be powers of two")
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    schema = to_arrow_schema(T.StructType.fromDDL(WINDOWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_tokenizer(shared.value)
        next_window = next_step = TaskContext.get().partitionId() << 33
        for few in itertools.chain.from_iterable(slices(batch, "text", TEXT_BYTES) for batch in batches):
            encoded = library.encode(few.column("text"))
            ends = encoded.offsets.to_numpy()
            ids, sizes = np.insert(encoded.values.to_numpy(), ends[1:], end_id).astype("<u4"), np.diff(ends).astype(np.int64) + 1
            windows = pack(sizes, contexts)
            document, start, length = np.array(list(itertools.chain.from_iterable(windows)), np.int64).reshape(-1, 3).T
            n_pieces = np.cumsum([0, *map(len, windows)])
            before = np.concatenate(([0], np.cumsum(length)))
            window_ends = before[n_pieces]
            lengths = np.diff(window_ends)
            steps = balance(lengths.tolist(), step_tokens)
            content = _pick(ids, np.cumsum(sizes)[document] - sizes[document] + start, length)
            offset = before[:-1] - np.repeat(window_ends[:-1], np.diff(n_pieces))
            pieces = [few.column("doc_id").take(pa.array(document)), *map(pa.array, (start, length, sizes[document], offset))]
            of_piece = schema.field("pieces").type.value_type
            columns = [
                pa.array(next_window + np.arange(len(windows))),
                pa.array(next_step + np.array(steps, np.int64)),
                pa.array(lengths, pa.int32()),
                pa.Array.from_buffers(pa.binary(), len(windows), [None, pa.py_buffer((4 * window_ends).astype(np.int32)), pa.py_buffer(content)]),
                pa.ListArray.from_arrays(pa.array(n_pieces, pa.int32()), pa.StructArray.from_arrays(pieces, fields=list(of_piece))),
            ]
            next_window, next_step = next_window + len(windows), next_step + max(steps) + 1
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, WINDOWS), "windows")


def pieces_of(windows: DataFrame) -> DataFrame:
    """One row for each piece of a document, with a checksum of its ids as read from its window."""
    pieces = windows.select("*", F.explode("pieces").alias("piece"))
    ids = F.expr("substring(ids, cast(4 * piece.offset + 1 AS int), cast(4 * piece.length AS int))")
    place = ["piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens"]
    return pieces.select(*place, "sequence_id", "piece.offset", "context", "step")
