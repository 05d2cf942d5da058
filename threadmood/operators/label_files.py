"""Validation and parsing of labelled comment CSV files, given as one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    struct,
    substr,
    when,
)

from threadmood.functions import csv_text
from threadmood.functions.text import null_if_missing

HEADER = "clean_comment,category"


def _split_into_records(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with a validation ``verdict`` and, if 'ok', the body's ``records``."""
    text = col("csv_text")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    validation_error = (
        when(text == "", "empty")
        .when(~text.rlike(rf"\A{HEADER}(\r?\n|\z)"), "bad_header")
        .when(n_quotes % 2 == 1, "cut_off")
        .when(text.rlike(rf"\A{HEADER}(?:\r?\n)*+\z"), "no_records")
    )
    body = substr(text, lit(len(HEADER) + 1))
    return (
        files_df.withColumn("verdict", validation_error.otherwise("ok"))
        .withColumn("records", when(col("verdict") == "ok", csv_text.records(body)))
        .drop("csv_text")
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, with total and malformed record counts for readable files."""
    malformed = F.filter("records", lambda record: ~csv_text.has_two_cells(record))
    return _split_into_records(files_df).select(
        "file_id",
        "verdict",
        array_size("records").cast("bigint").alias("n_records"),
        array_size(malformed).cast("bigint").alias("n_malformed"),
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each record into typed ``clean_comment`` and ``category``, keeping its file's columns.

    A malformed record has a ``reason`` and its raw text in ``record``. An unreadable file yields
    one row with its ``verdict`` as the reason.
    """
    record = col("record")
    passthrough_cols = [name for name in files_df.columns if name != "csv_text"]
    reason = when(col("verdict") != "ok", col("verdict")).when(
        ~csv_text.has_two_cells(record), "malformed_record"
    )

    def get_field(position: int) -> Column:
        return csv_text.unquote(col("cells")[position - 1])

    return (
        _split_into_records(files_df)
        .select(
            *passthrough_cols,
            "verdict",
            posexplode_outer("records").alias("index", "record"),
        )
        .withColumn("reason", reason)
        .withColumn("cells", array(csv_text.cell(record, 1), csv_text.cell(record, 2)))
        .select(
            *passthrough_cols,
            (col("index") + 1).alias("record_no"),
            null_if_missing(get_field(1)).alias("clean_comment"),
            csv_text.whole_number(get_field(2)).alias("category"),
            "reason",
            when(col("reason").isNotNull(), record).alias("record"),
        )
    )


def find_new_examples(records_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the text and category pairs not in the corpus, each with its earliest source file."""
    join_keys = ["clean_comment", "category"]
    first_file_id = F.min(struct("received_at", "file_id"))["file_id"]
    candidates_df = records_df.groupBy(*join_keys).agg(
        first_file_id.alias("first_file_id")
    )
    return candidates_df.join(corpus_df, join_keys, "left_anti")
