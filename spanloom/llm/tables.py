"""Corpus table readers and tokenizer paths. A corpus directory contains one ``<table>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spanloom.plans.layout import MAX_FAN_OUT
from spanloom.sources.dataset import table_path
from spanloom.sources.folder import Folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

SMALL_TABLE_BYTES = 16 * 1024 * 1024

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table for expensive processing, repartitioning it if it is too small for Spark to split."""
    df = read_corpus(spark, data_dir, table_name)
    num_partitions = min(MAX_FAN_OUT, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(num_partitions)
        if Folder(spark, table_path(data_dir, table_name)).size() < SMALL_TABLE_BYTES
        else df
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
