"""Jobs that validate, export and extend the labelled corpus."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    substring_index,
)

from threadmood.functions.text import null_if_missing
from threadmood.operators import corpus, label_files
from threadmood.operators.normalising import Lexicon
from threadmood.operators.word_clouds import word_clouds
from threadmood.plans.inputs import read_clean_corpus
from threadmood.session import run_concurrently
from threadmood.sources.csv_files import read_csv, write_csv
from threadmood.sources.landing import read_files, write_files
from threadmood.sources.stored import ManifestTable
from threadmood.sources.tables import (
    SCHEMAS,
    read_table,
    save_table,
    save_with_quarantine,
)
from threadmood.workspace import materialise, new_shared_path


def get_ingest_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corpus rows dropped by each cleaning step, and the rows retained."""
    return corpus.count_drop_reasons(read_table(spark, data_dir, "labelled_comments"))


def round_trip_labelled_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to CSV and read it back, unchanged except that missing texts become ''."""
    out_dir = out_dir or new_shared_path(spark, "corpus-export")
    write_csv(read_table(spark, data_dir, "labelled_comments"), f"{out_dir}/corpus_csv")
    loaded = read_csv(spark, f"{out_dir}/corpus_csv", SCHEMAS["labelled_comments"])
    text_or_empty = coalesce(null_if_missing(col("clean_comment")), lit(""))
    return loaded.withColumn("clean_comment", text_or_empty)


def compute_balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give every class the same total weight in training."""
    return corpus.compute_class_weights(read_clean_corpus(spark, data_dir))


def hash_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a roughly 80/20 train/test split of the clean corpus, using MD5 for stable assignment."""
    out_dir = out_dir or new_shared_path(spark, "hash-split")
    split_corpus = corpus.split_by_hash(read_clean_corpus(spark, data_dir))
    return save_table(split_corpus, f"{out_dir}/hash_split", ["split"]).drop(
        "clean_comment"
    )


def _normalise_split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    split_corpus = corpus.split_by_hash(read_clean_corpus(spark, data_dir))
    return Lexicon.read(spark, data_dir).normalise(split_corpus, "clean_comment")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test class distributions, and count texts left empty by normalisation."""
    return corpus.compute_class_balance(_normalise_split_corpus(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find train/test leakage caused by distinct raw texts that normalise to the same text."""
    return corpus.find_leaked_texts(_normalise_split_corpus(spark, data_dir))


def find_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalised texts with conflicting labels, which make some model errors unavoidable."""
    return corpus.find_label_conflicts(_normalise_split_corpus(spark, data_dir))


def build_word_cloud_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one word cloud per sentiment class of the clean corpus."""
    lexicon = Lexicon.read(spark, data_dir)
    return word_clouds(
        read_clean_corpus(spark, data_dir), ["category"], "clean_comment", lexicon
    )


def validate_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming CSV file and report the reason for any failure."""
    return label_files.validate_files(read_table(spark, data_dir, "label_files"))


def read_label_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write incoming CSV files to a new landing directory and load them, quarantining rejects."""
    out_dir = out_dir or new_shared_path(spark, "label-files")
    landing_dir = f"{out_dir}/delivered/{uuid.uuid4().hex}"
    incoming_files = read_table(spark, data_dir, "label_files").select(
        format_string("%d.csv", "file_id").alias("file_path"),
        col("csv_text").cast("binary").alias("content"),
    )
    empty_files = (
        write_files(incoming_files, landing_dir)
        .filter("n_bytes = 0")
        .select("file_path", lit(""))
    )
    file_id = substring_index("file_path", ".", 1).cast("bigint")
    file_contents = (
        read_files(spark, landing_dir).union(empty_files).select(file_id, "text")
    )
    parsed = label_files.parse_files(file_contents.toDF("file_id", "csv_text"))
    records = save_with_quarantine(parsed, f"{out_dir}/records")
    return records.select("file_id", "clean_comment", "category")


def merge_label_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge records from incoming files into the stored clean corpus, skipping duplicates.

    Files are marked as applied only after their records are written, and applying a file is
    idempotent, so the job can be safely interrupted at any point.
    """
    out_dir = out_dir or new_shared_path(spark, "corpus-merge")
    corpus_table = ManifestTable(
        spark,
        f"{out_dir}/corpus",
        "clean_comment string, category int, first_file_id bigint",
    )
    applied_files = ManifestTable(spark, f"{out_dir}/applied_files", "file_id bigint")
    quarantine = ManifestTable(
        spark,
        f"{out_dir}/rejected_records",
        "file_id bigint, record_no int, reason string, record string, clean_comment string, "
        "category int",
        key=["file_id", "record_no"],
    )
    if corpus_table.is_new():
        null_file_id = lit(None).cast("bigint").alias("first_file_id")
        corpus_table.write(
            read_clean_corpus(spark, data_dir).select(
                "clean_comment", "category", null_file_id
            )
        )

    incoming_files = read_table(spark, data_dir, "label_files").drop("file_name")
    pending_files = incoming_files.join(applied_files.read(), "file_id", "left_anti")
    reason = coalesce("reason", corpus.invalid_reason())
    records = materialise(
        label_files.parse_files(pending_files).withColumn("reason", reason), "records"
    )
    new_examples = label_files.find_new_examples(
        records.filter(isnull("reason")), corpus_table.read()
    )
    run_concurrently(
        spark,
        lambda: corpus_table.write(new_examples),
        lambda: quarantine.write(records.filter(isnotnull("reason"))),
    )
    applied_files.write(pending_files.select("file_id"))
    return corpus_table.read()
