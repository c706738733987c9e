"""Repairing the structure of dialogues: blank, repeated and missing turns, and wrong roles.

Each dialogue gets the cheapest edits that make it well-formed (see
``dialogue_edits``).  The result is the log of these edits, one row for each, in
order.  The rows whose ``edit`` is not Delete are the repaired dialogue.

A dialogue's turns go by turn (null first), then role and text.  Of a turn's
faults the first counts: ``blank`` (no text), ``duplicate`` (its role and text came
before) or ``truncated`` (it doesn't end in a full stop, question or exclamation
mark).  Blank and duplicate turns go.  A role counts by its first letter; one that
is null or starts otherwise must be changed or go.  Null is a conversation id
like any other.

Turns are sorted across partitions and solved in blocks of some thousands.  Where a
dialogue goes on from one block to the next, each block first sums up its
part in one step, and the best states between the parts are found from these.
So a dialogue may hold most of the table.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrates.llm.dialogue_edits import DELETE, END, INITIALS, INSERT, NOTHING, REROLE, STATES, TRUNCATED, USER, Step, crossings, edits, joined, turn_step
from adrates.llm.tables import stored

BLOCK_BITS = 14
FAULTS = ("blank", "duplicate", "truncated")
PROPER_PAIRS = ("su", "ua", "au")

_SPACE = r"\x20\x09-\x0D"
_PARTS = "dialogue long, block long, at long, ways array<int>"
_ENTRIES = "block long, at long, before int, after int"
_SOLVED = "at long, fault string, edits string, roles string"


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns in order, written with their place ``at`` and a hash of their dialogue's id."""
    order = ["conv_id", "turn", "role", "text", "tie"]
    keyed = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("tie"))
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return stored(placed.withColumn("dialogue", F.xxhash64("conv_id", F.col("conv_id").isNull())).drop("tie"), "turns")


def _coded(turns: DataFrame) -> DataFrame:
    """dialogue, at, block, the place of the role's initial in ``INITIALS`` (or -1), and the turn's fault."""
    # Two hashes stand for a turn's role and text, so only these are compared across the table.
    same = lambda seed: F.xxhash64(F.lit(seed), "conv_id", F.col("conv_id").isNull(), "role", F.col("role").isNull(), "text")
    text = F.coalesce("text", F.lit(""))
    keyed = turns.select(
        "dialogue",
        "at",
        same(1).alias("a"),
        same(2).alias("b"),
        F.when(F.length("role") > 0, F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1).otherwise(-1).alias("initial"),
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{_SPACE}]*\z")).alias("truncated"),
    )
    repeated = keyed.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    return stored(keyed.join(repeated, ["a", "b"], "left").select("dialogue", "at", block, "initial", fault.alias("fault")), "turn-faults")


def _runs(block: pa.Table) -> tuple[list[int], list[int], list[int], list[str | None], list[Step]]:
    """A block's rows in order: where each dialogue begins (and the end), keys, places, faults and steps."""
    block = block.sort_by("at")
    keys = block.column("dialogue").to_numpy()
    starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    faults = block.column("fault").to_pylist()
    steps = [turn_step(i, f == "truncated", f in ("blank", "duplicate")) for i, f in zip(block.column("initial").to_pylist(), faults)]
    return starts, keys.tolist(), block.column("at").to_pylist(), faults, steps


def _sum_up(block: pa.Table) -> pa.Table:
    """One step for each of the two dialogues at a block's ends, as they may go on beyond it."""
    starts, keys, places, _, steps = _runs(block)
    found = []
    for k in sorted({0, len(starts) - 2}):
        ways = joined(steps[starts[k] : starts[k + 1]])
        found.append((keys[starts[k]], block.column("block")[0].as_py(), places[starts[k]], [x for row in ways for way in row for x in way or (-1, -1)]))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))], ["dialogue", "block", "at", "ways"])


def _enter(parts: pa.Table) -> pa.Table:
    """The states before and after each part of a dialogue; none after the last."""
    parts = parts.sort_by("at")
    ways = np.array(parts.column("ways").to_pylist()).reshape(-1, len(STATES), len(STATES), 2)
    steps = [Step([[None if cost < 0 else (cost, rank) for cost, rank in row] for row in of]) for of in ways.tolist()]
    after = crossings([*steps, END], NOTHING, NOTHING)[:-1]
    columns = [parts.column("block"), parts.column("at"), pa.array([NOTHING, *after[:-1]], pa.int32()), pa.array([*after[:-1], None], pa.int32())]
    return pa.table(columns, ["block", "at", "before", "after"])


def _solve(block: pa.Table, entries: pa.Table) -> pa.Table:
    """Each turn's edits, and for each edit the initial of the role that it leaves."""
    starts, _, places, faults, steps = _runs(block)
    known = {r["at"]: (r["before"], r["after"]) for r in entries.to_pylist()}
    initials, found, roles = block.sort_by("at").column("initial").to_pylist(), [], []
    for low, high in zip(starts, starts[1:]):
        state, after = known.get(places[low], (NOTHING, None))
        for own, initial in zip(edits(steps[low:high], state, after), initials[low:high]):
            made = ""
            for edit in own:
                if edit != "D":
                    state = initial + 1 if edit == "K" else USER if state != USER else USER + 1
                made += "-" if edit == "D" else INITIALS[state - 1]
            found.append(own)
            roles.append(made)
    return pa.table([pa.array(places), pa.array(faults, pa.string()), pa.array(found, pa.string()), pa.array(roles, pa.string())], ["at", "fault", "edits", "roles"])


def repair_dialogues(turns: DataFrame) -> DataFrame:
    """The edits that repair all dialogues of ``turns`` (conv_id, turn, role, text), in the order of (at, part).

    ``edit`` is K (keep), R (change the role), D (delete) or I (put in a turn
    without text).  ``role`` and ``text`` are those after the edit, null for a
    deleted turn; ``turn``, ``was_role`` and ``fault`` are the original's, null for one put in.
    """
    numbered = _numbered(turns)
    coded = _coded(numbered)
    entries = coded.groupBy("block").applyInArrow(_sum_up, _PARTS).groupBy("dialogue").applyInArrow(_enter, _ENTRIES)
    solved = coded.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(_solve, _SOLVED)
    each = numbered.join(solved, "at").select("*", F.posexplode(F.split("edits", "")).alias("part", "edit")).filter("edit != ''")
    original, deleted = F.col("edit") != "I", F.col("edit") == "D"
    cost = F.when(original & ~deleted & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    for edit, own in (("R", REROLE), ("D", DELETE), ("I", INSERT)):
        cost = cost + F.when(F.col("edit") == edit, own).otherwise(0)
    named = F.when(F.substring("roles", F.col("part") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return each.select(
        "conv_id",
        "at",
        "part",
        "edit",
        F.when(original, F.col("turn")).alias("turn"),
        F.when(original, F.col("role")).alias("was_role"),
        F.when(original, F.col("fault")).alias("fault"),
        cost.cast("long").alias("cost"),
        F.when(F.col("edit") == "K", F.col("role")).when(~deleted, named).alias("role"),
        F.when(~original, "").when(~deleted, F.col("text")).alias("text"),
    )


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(log: DataFrame) -> DataFrame:
    """One row for each dialogue of an edit log: its faults, what the repair cost, all edits, and a checksum of the result.

    ``gaps`` counts the missing turn numbers between the first and the last,
    and ``illegal`` the neighbours whose roles can't follow each other.  A
    dialogue is read turn by turn, since its checksum can't be made from parts.
    """
    columns = ["conv_id", "turn", "was_role", "fault", "cost", "edit", "role", "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_type = None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal conv_type
            for batch in batches:
                conv_type = batch.schema.field(0).type
                yield batch

        for conv_id, turns in itertools.groupby(rows(typed()), key=lambda r: r[0]):
            before, total, illegal, audit = None, 0, 0, []
            low = high = last = None
            distinct, faults, content, joint = 0, dict.fromkeys(FAULTS, 0), hashlib.sha256(), ""
            for _, turn, was_role, fault, cost, edit, role, text in turns:
                total += cost
                audit.append(edit)
                if edit != "I":
                    initial = (was_role or " ")[0]
                    illegal += before is not None and before + initial not in PROPER_PAIRS
                    before = initial
                    if fault:
                        faults[fault] += 1
                    if turn is not None:
                        low, high = turn if low is None else low, turn
                        distinct += turn != last
                        last = turn
                if edit != "D":
                    content.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            gaps = min(high - low + 1 - distinct, (1 << 63) - 1) if distinct else 0
            values = [gaps, *faults.values(), illegal, total, "".join(audit), content.hexdigest()]
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], conv_type), *(pa.array([v]) for v in values)], ["conv_id", *_NAMES])

    schema = T.StructType([log.schema["conv_id"], *T.StructType.fromDDL(_REPORT).fields])
    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return ordered.select(*columns).mapInArrow(run, schema)


_NAMES = [field.split()[0] for field in _REPORT.split(", ")]
