"""Reading, writing and mapping over the corpus tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrates.llm.words import slices
from adrates.workspace import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage, so a lost executor costs a reread and not the work
    behind the table.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_texts(docs: DataFrame, rows: int, total: int, most: int) -> DataFrame:
    """Distinct texts that are not empty as (key, text), the first by hash: at most ``rows``, with ``total`` bytes together.

    A text counts with ``most`` bytes at most, however long it is.  There is always one, if any.
    """
    size = F.octet_length("text")
    texts = docs.filter(size > 0).select(F.xxhash64("text").alias("key"), "text")
    first = texts.groupBy("key").agg(F.max(F.least(size, F.lit(most))).alias("n")).orderBy("key").limit(rows).collect()
    left, keys = total, []
    for r in first:
        left -= r["n"]
        if left < 0 and keys:
            break
        keys.append(r["key"])
    return texts.filter(F.col("key") <= keys[-1]).dropDuplicates(["key"]) if keys else texts.limit(0)


def map_texts(docs: DataFrame, keep: Sequence[str], function: Callable[[pa.Array], Sequence[pa.Array]], fields: str) -> DataFrame:
    """Apply ``function`` to the ``text`` of all rows, a few MB at a time.

    Each row comes out as the columns ``keep`` in a struct ``row``, so that no
    name can clash, beside the new ``fields``.
    """
    new = T.StructType.fromDDL(fields)
    names = [f"k{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                made = function(few.column("text"))
                yield pa.RecordBatch.from_arrays([*(few.column(n) for n in names), *made], [*names, *new.names])

    kept = docs.select(*(F.col(f"`{k}`").alias(n) for k, n in zip(keep, names, strict=True)), "text")
    schema = T.StructType([*kept.drop("text").schema.fields, *new.fields])
    return kept.mapInArrow(run, schema).select(F.struct(*(F.col(n).alias(k) for k, n in zip(keep, names, strict=True))).alias("row"), *new.names)
