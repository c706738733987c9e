"""Combinations of words that recur together: weighted closed frequent itemsets.

A set is closed when no word can be added without losing one of its
supporters, so each group of supporters is reported once, by all the words it
shares.  The search starts from the empty set and adds one word at a time;
the shared words of the supporters that remain are the next closed set.
Texts are bit masks over the frequent words, so the shared words are one
``bit_and`` that Spark combines in the tasks before it shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 62


def _mask(frequent: list[str]) -> Column:
    """``words`` as an array of bit masks over ``frequent``."""
    chunks = [frequent[i:i + _BITS] for i in range(0, len(frequent), _BITS)]
    return F.array(*(
        F.lit(0).cast("bigint") + reduce(Column.__add__, (
            F.when(F.array_contains("words", word), F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
            for i, word in enumerate(chunk)
        )) for chunk in chunks
    ))


def _is_set(masks: str, at: Column) -> Column:
    chunk = F.get(masks, F.floor(at / _BITS).cast("int"))
    return F.getbit(chunk, (at % _BITS).cast("int")) == 1


def closed_word_sets(texts: DataFrame, min_share: float) -> DataFrame:
    """Closed word sets whose supporters among the ``target`` texts carry at least ``min_share`` of their records.

    ``texts`` has distinct texts as ``words`` (array), ``records`` and
    ``target``, and is read several times, so pass a stored table.  The result
    has ``words`` (ascending), ``agents`` and ``records`` of the target
    supporters, and ``labelled_records`` of all others.  Frequent words are at
    most ``1 / min_share`` times the words of a text, so the Spark driver can
    hold their list.  Texts with the same frequent words are searched as one.
    """
    schema = "words array<string>, agents bigint, records bigint, labelled_records bigint"
    spark = texts.sparkSession
    target = texts.filter("target")
    least = min_share * (target.agg(F.sum("records")).first()[0] or 0)
    per_word = target.select("records", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.sum("records").alias("records"))
    frequent = sorted((r["word"] for r in per_word.filter(F.col("records") >= least).collect()), key=str.encode)
    if not frequent:
        return spark.createDataFrame([], schema)

    chunks = range(-(-len(frequent) // _BITS))
    none = F.array(*(F.lit(0).cast("bigint") for _ in chunks))
    rows = texts.groupBy(_mask(frequent).alias("has"), "target").agg(
        F.count(F.lit(1)).alias("agents"), F.sum("records").alias("records")
    ).filter(F.col("has") != none).withColumn("found", none).checkpoint(eager=True)
    levels = []
    while True:
        positions = F.sequence(F.lit(0), F.lit(len(frequent) - 1))
        to_add = F.filter(positions, lambda at: _is_set("has", at) & ~_is_set("found", at))
        grown = rows.withColumn("added", F.explode(to_add))
        shared = F.array(*(F.bit_and(F.when(F.col("target"), F.get("has", F.lit(i)))) for i in chunks))
        sets = grown.groupBy("found", "added").agg(
            F.sum(F.when(F.col("target"), F.col("records"))).alias("weight"), shared.alias("next")
        ).filter(F.col("weight") >= least).select("found", "added", "next")
        supports = reduce(Column.__and__, (
            F.get("has", F.lit(i)).bitwiseAND(F.get("next", F.lit(i))) == F.get("next", F.lit(i)) for i in chunks
        ))
        reached = grown.join(sets, ["found", "added"]).filter(supports)
        rows = reached.select("has", "target", "agents", "records", F.col("next").alias("found")).distinct()
        for level in levels:
            rows = rows.join(level.select("found").distinct(), "found", "left_anti")
        rows = rows.checkpoint(eager=True)
        if rows.isEmpty():
            break
        levels.append(rows)
    every = reduce(DataFrame.unionByName, levels)
    names = F.array(*map(F.lit, frequent))
    positions = F.sequence(F.lit(0), F.lit(len(frequent) - 1))
    words = F.transform(F.filter(positions, lambda at: _is_set("found", at)), lambda at: F.get(names, at))
    return every.groupBy("found").agg(
        F.sum(F.when(F.col("target"), F.col("agents"))).alias("agents"),
        F.sum(F.when(F.col("target"), F.col("records"))).alias("records"),
        F.coalesce(F.sum(F.when(~F.col("target"), F.col("records"))), F.lit(0)).alias("labelled_records"),
    ).select(words.alias("words"), "agents", "records", "labelled_records")
