"""Corpus table readers and settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lakeproducts.llm.bpe import Vocabulary

TOXICITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `conversations` table."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set reserved for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load `RANK_FILE` from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` env variable."""
    return Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
