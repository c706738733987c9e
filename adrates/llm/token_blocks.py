"""Token ids of a corpus as one concatenated array with Elias-Fano document boundaries.

The array lies in blocks, rows of a Parquet table, so that any store that
Spark writes can hold it and a lost task leaves nothing behind.  A block has
``ids`` (little-endian unsigned 16-bit integers, or 32-bit ones for larger
vocabularies), the end of each document within the block, and its ``doc_id``
above the block's first, both in Elias-Fano code.  So a document costs a few
bits beside its ids.  Blocks follow each other by ``part`` and ``block``.

Documents go in ascending ``doc_id`` order, null first; rows that share an id
are ordered by a hash of their text.  A null or empty text has the end id
alone.  A text larger than a block makes a block of its own.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adrates.llm.elias_fano import EliasFano
from adrates.llm.tables import stored
from adrates.llm.tokenizer import load_tokenizer, share_tokenizer
from adrates.llm.words import slices

BLOCK_TOKENS = 2_000_000
TEXT_BYTES = 1 << 23  # that are encoded at once
WIDEST_IDS = 1 << 62  # from the first to the last doc_id of a block

_CODED = "struct<count: int, low_bits: int, low: binary, high: binary, samples: binary>"
BLOCKS = f"part int, block int, start long, n_tokens long, width int, ids binary, ends {_CODED}, n_without_id int, first_id long, doc_ids {_CODED}"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _block(part: int, number: int, start: int, ids: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray, n_without_id: int) -> dict:
    width = 2 if ids.max() < 1 << 16 else 4
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    ends, above_first = (EliasFano.encode(x) for x in (np.cumsum(sizes), doc_ids - first_id))
    return {
        "part": part, "block": number, "start": start, "n_tokens": len(ids), "width": width, "ids": ids.astype(f"<u{width}").tobytes(),
        "ends": asdict(ends), "n_without_id": n_without_id, "first_id": first_id, "doc_ids": asdict(above_first),
    }


def write_token_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Encode ``text`` of all ``docs`` (doc_id, text) and return the written table of blocks.

    ``start`` counts the tokens before the block in its part; ``documents_of``
    adds those of earlier parts.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    schema = to_arrow_schema(T.StructType.fromDDL(BLOCKS))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Ids with the end id after each document, their number by document, and the doc_ids."""
        library = load_tokenizer(shared.value)
        for batch in batches:
            for few in slices(batch, "text", TEXT_BYTES):
                encoded = library.encode(few.column("text"))
                ends = encoded.offsets.to_numpy()
                yield np.insert(encoded.values.to_numpy(), ends[1:], end_id), np.diff(ends) + 1, few.column("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), itertools.count(), 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal start
            ids, sizes = (np.concatenate([x[k] for x in held]) for k in (0, 1))
            doc_ids = pa.concat_arrays([x[2] for x in held])
            row = _block(part, next(number), start, ids, sizes, doc_ids.drop_null().to_numpy(), doc_ids.null_count)
            start += len(ids)
            held.clear()
            yield pa.RecordBatch.from_pylist([row], schema)

        for ids, sizes, doc_ids in documents(batches):
            while len(sizes):
                room = block_tokens - sum(len(x[0]) for x in held)
                n = int(np.searchsorted(np.cumsum(sizes), room, "right"))
                first = next((x[2].drop_null()[0].as_py() for x in [*held, (ids, sizes, doc_ids)] if x[2].null_count < len(x[2])), 0)
                n = min(n, int(np.searchsorted(doc_ids.fill_null(first).to_numpy(), min(first + WIDEST_IDS, (1 << 63) - 1), "right")))
                if n or not held:
                    n = max(1, n)
                    at = int(sizes[:n].sum())
                    held.append((ids[:at], sizes[:n], doc_ids[:n]))
                    ids, sizes, doc_ids = ids[at:], sizes[n:], doc_ids[n:]
                if len(sizes):
                    yield from packed()
        if held:
            yield from packed()

    keys = [F.col("doc_id"), F.col("tie")]
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
    )
    return stored(ordered.mapInArrow(encode, BLOCKS), "token-blocks")


class Block:
    """A row of the table of blocks, whose documents are found through its select structures."""

    def __init__(self, row: dict):
        self.ends, self.above_first = EliasFano(**row["ends"]), EliasFano(**row["doc_ids"])
        self.first_id, self.n_without_id = row["first_id"], row["n_without_id"]
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")

    def __len__(self) -> int:
        return self.ends.count

    def doc_id(self, k: int) -> int | None:
        return None if k < self.n_without_id else self.first_id + self.above_first.select(k - self.n_without_id)

    def start(self, k: int) -> int:
        return self.ends.select(k - 1) if k else 0

    def token_ids(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        return self.ids[self.start(k) : self.ends.select(k)]


def documents_of(blocks: DataFrame) -> DataFrame:
    """Read the blocks back: each document's place in the whole array, length and checksum."""
    # One row for each of the write's tasks.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    before = dict(zip([r[0] for r in sizes], itertools.accumulate((r[1] for r in sizes), initial=0)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                block, at, found = Block(row), before[row["part"]] + row["start"], []
                for k in range(len(block)):
                    ids = block.token_ids(k)
                    found.append((block.doc_id(k), at, len(ids), zlib.crc32(ids.astype("<u4"))))
                    at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decode, DOCUMENTS)
