"""From raw documents to token blocks: one stage after another over the whole corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
stay, with their own columns.  The last returns each document's place in the
token blocks.  ``run`` writes every stage's result as Parquet and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrates.llm.decontamination import benchmark_overlap
from adrates.llm.mixing import mixture
from adrates.llm.near_duplicates import near_duplicates
from adrates.llm.quality import ACCEPTED_SCORE, quality_scores
from adrates.llm.queries import BYTE_BPE, END_ID
from adrates.llm.tables import read_table, stored
from adrates.llm.token_blocks import documents_of, write_token_blocks
from adrates.llm.tokenizer import tokenizer_path


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts go."""
    return quality_scores(docs, docs.columns).filter(f"score >= {ACCEPTED_SCORE}").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 hundredths of its shingles; rows without doc_id stay."""
    kept = near_duplicates(docs, percent=80).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.union(docs.filter("doc_id IS NULL"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of any benchmark item."""
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), docs.columns)
    return found.filter("n_hit = 0").select("row.*")


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return mixture(docs, docs.columns).filter("kept").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token blocks' documents: place, length and checksum."""
    return documents_of(write_token_blocks(docs, tokenizer_path(BYTE_BPE), END_ID))


STAGES = [
    ("quality", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mixture", sample_mixture),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
