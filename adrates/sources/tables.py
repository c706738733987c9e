"""Readers for the ad-serving tables and raw text files.

Every reader declares its schema, so nothing is inferred and a scan reads only
the columns a plan needs (Parquet column pruning and filter pushdown apply).
Paths are always arguments: a *data directory* holds one Parquet dataset per
table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PLACEMENT_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

CREATIVES_SCHEMA = T.StructType(
    [
        T.StructField("creative_id", T.LongType()),
        T.StructField("advertiser", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("ad_format", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
    ]
)

SCHEMAS = {
    "ad_log_lines": AD_LOG_SCHEMA,
    "placement_lines": PLACEMENT_LINES_SCHEMA,
    "creatives": CREATIVES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log."""
    return read_table(spark, data_dir, "ad_log_lines")


def placement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "placement_lines")


def creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creatives")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """A raw text log, one row per line (ended by a line feed alone), with the file it came from.

    Rows get ``log_file`` from the file path, ``log_line`` the line text and
    ``log_offset`` left null (text splits do not expose byte offsets).
    """
    from pyspark.sql import functions as F

    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast("bigint").alias("log_offset"),
        F.col("value").alias("log_line"),
    )


def read_placement_text(spark: SparkSession, path: str) -> DataFrame:
    """A raw placement file, one row per line, numbered from 1 within each file.

    The placement file is a small fixed dimension, so each file is read whole
    and split into lines, which gives exact line numbers without a global sort.
    """
    from pyspark.sql import functions as F

    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line rather than starting an empty one; an empty file has no lines.
    ended = F.col("value").endswith("\n") | (F.col("value") == "")
    lines = F.when(ended, F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return whole.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
