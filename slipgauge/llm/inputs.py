"""Input tables, tokenizer paths and the holdout split for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from slipgauge.errors import InputError

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# The token id appended to each document in a packed sequence.
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer's path under ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the language ID model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
