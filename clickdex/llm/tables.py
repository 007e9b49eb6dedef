"""Input tables for the training-data queries, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickdex.llm.bpe_vocabulary import Vocabulary

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
