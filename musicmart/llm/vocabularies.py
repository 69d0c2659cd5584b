"""Locate and read tokenizer files."""

import os

from pyspark.sql import SparkSession

from musicmart.storage.location import Location

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer from a local path or Spark-readable URI, defaulting to ``$TOKENIZER_DIR/<default_name>``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_bytes()
