"""Dialogues rendered from every speaker's side.

For each participant there is one text in which that speaker is the assistant
and all others are users with their names, with the character spans that the
loss should cover: what the speaker says, and the mark that ends it.  Messages
of ``system`` stay as they are, and nobody plays them.

A message reads ``<|im_start|>user name=Ann``, a line break, its text and
``<|im_end|>`` with a line break.  Where a text or a name has ``<|`` itself, a
backslash goes between the two characters.

A dialogue is one example for each speaker, unless it has more than
``EXAMPLE_BYTES`` of text.  Then it makes several, each for those who speak in
it, so a dialogue of any length is spread over tasks.  All but the first open
with the ``PART_TURNS`` turns before as context, which the loss doesn't cover.
Messages go by turn, then role and text.  One that repeats exactly appears once.
A null text is empty.  A message without a role is an unnamed user's.  One
without a turn or a conversation stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXAMPLE_BYTES = 1 << 16
PART_TURNS = 64  # long dialogues are divided between parts of so many turns
NARRATOR = "system"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _message(m: Column, speaker: Column) -> Column:
    name = F.regexp_replace(_escaped(m["role"]), r"\s+", " ")
    head = F.when(m["role"] == speaker, "assistant").when(m["role"] == NARRATOR, NARRATOR).when(m["role"].isNotNull(), F.concat(F.lit("user name="), name)).otherwise("user")
    return F.struct(
        F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
        F.concat(_escaped(F.coalesce(m["text"], F.lit(""))), F.lit("<|im_end|>\n")).alias("body"),
        F.coalesce((m["role"] == speaker) & ~m["context"], F.lit(False)).alias("own"),
    )


def _placed(messages: DataFrame, example_bytes: int, part_turns: int) -> DataFrame:
    """Each message with its example, and once more as context where the next example follows."""
    messages = messages.withColumn("part", F.floor(F.col("turn") / part_turns))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.coalesce(F.octet_length("role"), F.lit(0))
    parts = messages.filter("conv_id IS NOT NULL AND part IS NOT NULL").groupBy("conv_id", "part").agg(F.sum(size).alias("n"))
    dialogue = Window.partitionBy("conv_id")
    before = F.sum("n").over(dialogue.orderBy("part")) - F.col("n")
    example = F.when(F.sum("n").over(dialogue) <= example_bytes, F.lit(0)).otherwise(F.floor(before / example_bytes))
    parts = parts.withColumn("example", example.cast("long")).withColumn("next", F.lead("example").over(dialogue.orderBy("part")))
    own = F.struct(F.coalesce("example", F.lit(0)).alias("example"), F.lit(False).alias("context"))
    context = F.struct(F.col("next").alias("example"), F.lit(True).alias("context"))
    places = F.when(F.col("next") > F.col("example"), F.array(own, context)).otherwise(F.array(own))
    return messages.join(parts, ["conv_id", "part"], "left").withColumn("place", F.explode(places)).select("conv_id", "turn", "role", "text", "place.*")


def chat_perspectives(turns: DataFrame, example_bytes: int = EXAMPLE_BYTES, part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, example, perspective, text, targets (start, end) and n_messages from (conv_id, turn, role, text)."""
    alone = F.col("conv_id").isNull() | F.col("turn").isNull()
    messages = turns.select("conv_id", "turn", "role", "text").distinct()
    placed = _placed(messages, example_bytes, part_turns).withColumn("alone", F.when(alone, F.xxhash64("turn", "role", "text")))
    examples = placed.groupBy("conv_id", "example", "alone").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "context"))).alias("messages"))
    speaking = F.filter("messages", lambda m: ~m["context"] & m["role"].isNotNull() & (m["role"] != NARRATOR))
    speakers = F.array_distinct(F.transform(speaking, lambda m: m["role"]))
    sides = examples.withColumn("perspective", F.explode(speakers))
    sides = sides.withColumn("messages", F.transform("messages", lambda m: _message(m, F.col("perspective"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(s: Column, m: Column) -> Column:
        body = s["at"] + F.length(m["head"])
        end = body + F.length(m["body"])
        span = F.array(F.struct(body.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    return sides.select(
        "conv_id",
        "example",
        "perspective",
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("messages", start, step, lambda s: s["spans"]).alias("targets"),
        F.size("messages").alias("n_messages"),
    )
