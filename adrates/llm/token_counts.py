"""Exact token counts, with huge documents encoded in overlapping chunks.

A text of up to ``chunk_chars`` is encoded whole.  A longer one is cut into
chunks that overlap.  Neighbouring chunks are joined at a character where both
start a token after white space begins, and where their tokens agree for
``AGREE`` tokens on either side: what lies beyond can't change the split
there.  Where no such place exists, the overlap doubles until there is one or
the chunk reaches the end of the text.

One row comes out for each row in.  A null or empty text has no tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.tables import map_texts
from adrates.llm.tokenizer import load_tokenizer, share_tokenizer
from adrates.llm.words import texts_of

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
AGREE = 8


def _joint(text: str, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> tuple[int, int] | None:
    """Token positions in both encodings of the first place where they can be joined."""
    (a, a_first, a_end), (b, b_first, b_end) = left, right
    _, i, j = np.intersect1d(a_first, b_first, return_indices=True)
    for i, j in zip(i.tolist(), j.tolist()):
        at = int(b_first[j])
        if not (AGREE <= i <= len(a) - AGREE and AGREE <= j <= len(b) - AGREE and text[at].isspace() and not text[at - 1].isspace()):
            continue
        if a_end[i - 1] <= at and b_end[j - 1] <= at and np.array_equal(a[i - AGREE : i + AGREE], b[j - AGREE : j + AGREE]):
            return i, j
    return None


def count_in_chunks(text: str, encode, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``; ``encode`` gives ids and first and end characters."""

    def chunk(first: int, end: int) -> tuple[np.ndarray, ...]:
        ids, starts, ends = encode(text[first:end])
        return ids, starts + first, ends + first

    end = min(len(text), chunk_chars)
    total, begin, now = 0, 0, chunk(0, end)
    while end < len(text):
        overlap, joint = overlap_chars, None
        while joint is None:
            first = max(0, end - overlap)
            following = min(len(text), max(first + chunk_chars, end + overlap))
            after = chunk(first, following)
            joint = (0, 0) if first == 0 else _joint(text, now, after)
            overlap *= 2
        if first == 0:  # no joint anywhere: this chunk starts the text anew
            total, begin = 0, 0
        else:
            total, begin = total + joint[0] - begin, joint[1]
        now, end = after, following
    return total + len(now[0]) - begin


def token_counts(docs: DataFrame, tokenizer: str, limit: int, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def count(column: pa.Array) -> list[pa.Array]:
        library = load_tokenizer(shared.value)
        long = np.array(pc.greater(pc.utf8_length(column.fill_null("")), chunk_chars))
        n = np.diff(library.encode(pc.if_else(long, "", column)).offsets.to_numpy()).astype(np.int64)
        n[long] = [count_in_chunks(text, library.encode_with_offsets, chunk_chars) for text in column.filter(long).to_pylist()]
        return [pa.array(np.diff(texts_of(column)[1])), pa.array(n)]

    counted = map_texts(docs, ["doc_id"], count, "n_bytes long, n_tokens long")
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
