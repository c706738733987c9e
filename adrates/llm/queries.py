"""Each operator over the whole corpus tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrates.llm.chat_perspectives import chat_perspectives
from adrates.llm.decontamination import benchmark_overlap
from adrates.llm.exact_search import exact_top_k
from adrates.llm.mixing import mixture
from adrates.llm.near_duplicates import near_duplicates
from adrates.llm.packing import pack_documents, pieces_of
from adrates.llm.quality import ACCEPTED_SCORE, quality_scores
from adrates.llm.secret_scan import BASE_KINDS, secret_spans, spans_text
from adrates.llm.tables import read_table
from adrates.llm.token_blocks import documents_of, write_token_blocks
from adrates.llm.token_counts import token_counts
from adrates.llm.tokenizer import tokenizer_path
from adrates.llm.toxicity import toxicity_scores, train_toxicity
from adrates.llm.whitening import whiten

BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2
WINDOW_END_ID = 0


def token_block_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token blocks and list each document as read back from them."""
    docs = read_table(spark, data_dir, "documents")
    return documents_of(write_token_blocks(docs, tokenizer_path(BYTE_BPE), END_ID))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 512 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_BPE), limit=512)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def benchmark_overlap_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark text, how much of it, and from which items."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows of highest inner product for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return exact_top_k(vectors, vectors.filter("id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores learned from four fifths of the labels; the rest is held out for measuring."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned without labels."""
    scores = quality_scores(read_table(spark, data_dir, "documents"))
    return scores.select("row.doc_id", "score", "posterior", (F.col("score") >= ACCEPTED_SCORE).alias("accepted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts and places."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight in the target mixture, and whether the sample keeps it."""
    found = mixture(read_table(spark, data_dir, "documents"), ["doc_id", "source", "lang"])
    return found.select("row.*", "topic", "n_tokens", "weight", "probability", "kept")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from every speaker's side."""
    return chat_perspectives(read_table(spark, data_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading principal components of every embedding, each scaled to variance one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    model, whitened = whiten(vectors, components=4)
    each = whitened.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = [] if model is None else (model.variances / model.total_variance).tolist()
    explained = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "at")
    n, error = (0, 0.0) if model is None else (model.n, model.identity_error)
    whole = (F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), *whole)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training windows and list each piece as read back from them."""
    return pieces_of(pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_BPE), WINDOW_END_ID))
