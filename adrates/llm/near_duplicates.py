"""Near-duplicate documents through an LSH forest of MinHash signatures.

A document is its set of distinct five-word shingles (words between ASCII white
space, A-Z as a-z; a shorter text is one shingle).  Texts with equal sets form
a class, of which one goes on.  Each of ``TREES`` orders sorts all signatures
from another place on.  Documents that share the first ``DEPTHS[0]`` hashes of an
order are a region.  A document's candidates are the ``NEIGHBOURS`` that follow it
in its region, as they share the longest prefix with it, and the region's first.
Candidates whose signatures agree well enough are confirmed on the full sets,
and the links that hold give the components.

Where a region's documents are still in several components, all its pairs
across components are compared too.  So every pair that shares a region is
either compared or in one component already.  Only regions that would take more
than ``MOST_PAIRS`` comparisons are first divided by more hashes, up to the last of ``DEPTHS``.

A pair of similarity 0.85 shares a region of four hashes in at least one order
with probability 0.99999, and one of eight hashes with 0.994.  Orders are sorted
across partitions and regions are dealt out in blocks, so no region or group of
copies has to fit in one task.

A null text, or one without words, has no shingles and no links.  Rows without
``doc_id`` get no component.  Texts that share a ``doc_id`` are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.components import connected_components
from adrates.llm.tables import map_texts, stored
from adrates.llm.words import hash_runs, hash_words, mix, texts_of

SHINGLE_WORDS = 5
TREES = 16
STEP = 8  # hashes from one order's start to the next
DEPTH = 16  # hashes an order sorts by
DEPTHS = (4, 6, 8)  # hashes that make a region; more only where it is dense
NEIGHBOURS = 2
MOST_PAIRS = 1 << 26
BLOCK = 256  # documents of a region that one step compares with as many others
BLOCK_SHINGLES = 1 << 22  # that these documents have together
HASHES = TREES * STEP
KEY_BYTES = 1 + 2 * DEPTH

_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False
_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    _, _, words, first = hash_words(*texts_of(column), _WORD)
    runs = hash_runs(words, SHINGLE_WORDS)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
        else:
            yield hash_runs(words[a:b], b - a) if b > a else words[:0]


def signature(shingles: np.ndarray) -> bytes:
    """``HASHES`` minimum hashes of a set, 16 bits of each."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), 2048):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, low : low + 2048]).min(axis=1), out=least)
    return mix(least).astype(">u2").tobytes()


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the set."""
    return np.array([mix(shingles).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles + np.uint64(77)), initial=np.uint64(0))], "<u8").tobytes()


def _describe(column: pa.Array) -> list[pa.Array]:
    sets = list(shingle_sets(column))
    return [pa.array(list(map(len, sets)), pa.int64()), pa.array(map(set_key, sets), pa.binary()), pa.array([signature(s) if len(s) else None for s in sets], pa.binary())]


def _neighbours(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of rows in sorted order; unless ``last``, also the rows at either end."""
    region = slice(1 + 2 * DEPTHS[0])
    keys, ids, firsts = np.zeros((0, KEY_BYTES), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []

    def made(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        kinds = {"a": pa.int64(), "b": pa.int64(), "key": pa.binary(), "id": pa.int64()}
        return pa.RecordBatch.from_pydict({k: pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in kinds.items()})

    def pairs(a: np.ndarray, b: np.ndarray, kept: np.ndarray) -> pa.RecordBatch:
        kept = kept & (a != b)
        return made(a=np.minimum(a, b)[kept], b=np.maximum(a, b)[kept])

    for batch in batches:
        held = len(ids)
        new = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        keys, ids = np.concatenate((keys, new)), np.concatenate((ids, batch.column("id").to_numpy()))
        if not ends:
            ends.append((keys[:NEIGHBOURS], ids[:NEIGHBOURS]))
        for gap in range(1, NEIGHBOURS + 1):
            low = max(0, held - gap)
            a, b = ids[low : max(low, len(ids) - gap)], ids[low + gap :]
            yield pairs(a, b, (keys[low : low + len(a), region] == keys[low + gap :, region]).all(axis=1))
        # Each row's first of its region: a new one where the prefix changes.
        opens = np.append(True, (keys[1:, region] != keys[:-1, region]).any(axis=1))[: len(ids)]
        at = np.maximum.accumulate(np.where(opens, np.arange(len(ids)), 0))
        firsts = np.where((at == 0) & (held > 0), firsts[0] if held else 0, ids[at])
        yield pairs(firsts[held:], ids[held:], np.ones(len(ids) - held, bool))
        keys, ids, firsts = keys[-NEIGHBOURS:], ids[-NEIGHBOURS:], firsts[-NEIGHBOURS:]
    if ends and not last:
        ends.append((keys, ids))
        rows = {(k.tobytes(), i) for some in ends for k, i in zip(some[0], some[1].tolist(), strict=True)}
        yield made(key=[k for k, _ in rows], id=[i for _, i in rows])


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of neighbours over all orders of (id, signature)."""
    keys = [F.concat(F.unhex(F.lit(f"{t:02x}")), F.substring(F.concat("signature", "signature"), 1 + 2 * STEP * t, 2 * DEPTH)) for t in range(TREES)]
    rows = signatures.select("id", F.explode(F.array(*keys)).alias("key"))
    schema = "a long, b long, key binary, id long"
    inner = stored(rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(lambda x: _neighbours(x, False), schema), "neighbours")
    # Pairs across the ends of partitions: a few rows for each partition.
    outer = inner.filter("id IS NOT NULL").select("key", "id").coalesce(1).sortWithinPartitions("key", "id").mapInArrow(lambda x: _neighbours(x, True), schema)
    return inner.filter("id IS NULL").union(outer).select("a", "b").distinct()


def _across(agreeing: float, linked: Callable[[bytes, bytes], bool]) -> Callable[[pa.Table], pa.Table]:
    """Link the strays of a block to its rows of other components, once to each component."""

    def run(block: pa.Table) -> pa.Table:
        ids, roots, stray = (block.column(c).to_numpy() for c in ("id", "root", "stray"))
        sets, order = block.column("shingles").to_pylist(), block.column("region")[0].as_py()[0]
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), ">u2").reshape(-1, TREES, STEP)
        others, found = np.flatnonzero(~stray), []
        for k in np.flatnonzero(stray).tolist():
            same = signatures[others] == signatures[k]
            earlier = same[:, :order, : DEPTHS[-1]].all(axis=2).any(axis=1)  # compared in that order's region
            near = others[(np.count_nonzero(same, axis=(1, 2)) >= agreeing) & ~earlier & (roots[others] != roots[k])]
            met = set()
            for m in near.tolist():
                if roots[m] not in met and linked(sets[m], sets[k]):
                    met.add(roots[m])
                    found.append((ids[m], ids[k]))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return run


def _open_regions(rooted: DataFrame) -> DataFrame:
    """Members of all regions whose documents are in several components, with the region's sizes."""
    order = lambda t: F.struct(F.unhex(F.lit(f"{t:02x}")).alias("order"), F.substring("signature", 1 + 2 * STEP * t, 2 * DEPTHS[-1]).alias("hashes"))
    rows = rooted.select("id", "root", "n_shingles", F.explode(F.array(*map(order, range(TREES)))).alias("key"))
    found = None
    for depth in DEPTHS:
        rows = rows.withColumn("region", F.concat("key.order", F.substring("key.hashes", 1, 2 * depth)))
        sizes = rows.groupBy("region", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).groupBy("region")
        sizes = sizes.agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.sum("shingles").alias("shingles"), F.max_by("root", F.struct("n", "root")).alias("main"))
        members = stored(rows.join(sizes.filter((F.col("size") > NEIGHBOURS + 1) & (F.col("size") > F.col("most"))), "region"), "regions")
        dense = (F.col("size") - F.col("most")) * F.col("size") > (MOST_PAIRS if depth < DEPTHS[-1] else (1 << 63) - 1)
        now = members.filter(~dense).drop("key", "n_shingles")
        found = now if found is None else found.union(now)
        rest = members.filter(dense)
        if rest.isEmpty():
            break
        rows = rest.select("id", "root", "n_shingles", "key")
    return found


def links_across(classes: DataFrame, roots: DataFrame, full_sets: Callable[[DataFrame], DataFrame], agreeing: float, linked: Callable[[bytes, bytes], bool]) -> DataFrame:
    """Links (a, b) between different components within a region.

    One side of such a link is a stray, outside the region's largest component.
    Blocks of strays meet blocks of the whole region, so a region with few
    strays costs little more than its size.
    """
    rooted = classes.join(roots, classes.id == roots.node, "left").select("id", "signature", "n_shingles", F.coalesce("root", "id").alias("root"))
    members = _open_regions(rooted)
    contents = full_sets(members.select("id").distinct()).join(classes.select("id", "signature"), "id")

    # As many blocks as keep both the documents and the shingles of one in bounds.
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    whole, strays = blocks(F.col("size")), blocks(F.col("size") - F.col("most"))
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), n).cast("int"))
    every = lambda n: F.sequence(F.lit(0), n - 1)

    def dealt(some: DataFrame, stray: bool) -> DataFrame:
        i, j = (own(strays), every(whole)) if stray else (every(strays), own(whole))
        return some.select("region", "id", "root", F.lit(stray).alias("stray"), F.explode(i).alias("i"), j.alias("j")).withColumn("j", F.explode("j"))

    both = dealt(members.filter("root != main"), True).union(dealt(members, False)).join(contents, "id")
    return both.groupBy("region", "i", "j").applyInArrow(_across(agreeing, linked), "a long, b long")


def _joined(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def _filtered(pairs: DataFrame, test, columns: list[str]) -> DataFrame:
    """The pairs (a, b) for which ``test`` holds on the bytes of two columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c) for c in columns)
            kept = pa.array([test(x.as_buffer(), y.as_buffer()) for x, y in zip(left, right, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    return pairs.select("a", "b", *columns).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents are linked where their sets' intersection is at least
    ``percent`` hundredths of the union.  ``component_id`` is the smallest
    doc_id that links lead to; that document is ``kept``.
    """
    described = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"], _describe, "n_shingles long, set_key binary, signature binary")
    described = stored(described.select("row.doc_id", "n_shingles", "set_key", "signature"), "signatures")
    classes = described.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles"))
    classes = stored(classes, "classes")

    share = percent / 100
    agreeing = HASHES * share - 4 * (HASHES * share * (1 - share)) ** 0.5  # four standard deviations below

    def similar(a: pa.Buffer, b: pa.Buffer) -> bool:
        return np.count_nonzero(np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")) >= agreeing

    def linked(a: pa.Buffer, b: pa.Buffer) -> bool:
        both = np.concatenate((np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")))
        both.sort(kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= percent * (len(both) - common)

    def sets(column: pa.Array) -> list[pa.Array]:
        found = list(shingle_sets(column))
        return [pa.array(map(set_key, found), pa.binary()), pa.array([s.astype("<u8").tobytes() for s in found], pa.binary())]

    def full_sets(ids: DataFrame) -> DataFrame:
        wanted = ids.join(classes, "id").select(F.col("id").alias("doc_id"), "set_key")
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
        full = map_texts(texts, ["doc_id", "set_key"], sets, "found binary, shingles binary").filter("found = row.set_key")
        return stored(full.select(F.col("row.doc_id").alias("id"), "shingles").dropDuplicates(["id"]), "shingle-sets")

    pairs = stored(_filtered(_joined(candidate_pairs(classes), classes, "signature"), similar, ["a_signature", "b_signature"]), "candidates")
    full = full_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    roots = connected_components(_filtered(_joined(pairs, full, "shingles"), linked, ["a_shingles", "b_shingles"]))
    more = stored(links_across(classes, roots, full_sets, agreeing, linked), "links-across")
    if not more.isEmpty():
        roots = connected_components(more.union(roots.select("node", "root")))

    rooted = classes.join(roots, classes.id == roots.node, "left").select("set_key", F.coalesce("root", "id").alias("root"))
    out = described.drop("signature").join(rooted, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("root"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
