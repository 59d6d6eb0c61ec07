"""Reading the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.tables import table_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def default_tokenizer() -> str:
    """The vocabulary file that jobs use unless they are given another one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
