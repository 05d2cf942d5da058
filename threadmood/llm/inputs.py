"""Readers for corpus tables and tokenizer files."""

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadmood.session import apply_defaults
from threadmood.sources.tables import get_table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    apply_defaults(spark)
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``: a ``quality`` of 0 or 1 for a subset of ``doc_id`` values."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def doc_id() -> Column:
    """Return the ``doc_id`` column as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def load_tokenizer(path: str) -> Tokenizer | SentencePieceProcessor:
    """Load a SentencePiece ``.model`` or a ``tokenizers`` JSON file, cached per process."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path)
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
