"""Check that incremental jobs produce the same table regardless of how the input is batched."""

import pytest

from tests.support import assert_matches_sql, read_table_rows, write_tables
from threadmood.plans import (
    corpus,
    corpus_sql,
    features,
    features_sql,
    runs,
    runs_sql,
)
from threadmood.sources.stored import ManifestTable
from threadmood.sources.tables import SCHEMAS


@pytest.fixture
def in_batches(spark, awkward_data, tmp_path):
    """Return a helper that runs a job once per slice of a table, reusing the output directory."""
    tables = {name: read_table_rows(awkward_data, name) for name in SCHEMAS}

    def run_batches(job, table, sort_key, batches):
        rows = sorted(tables[table], key=sort_key)
        for batch_id, batch in enumerate(batches):
            data_dir = write_tables(
                tmp_path / f"batch{batch_id}", **{**tables, table: rows[batch]}
            )
            result_df = job(spark, data_dir, str(tmp_path / "out"))
        return result_df

    return run_batches


def test_label_file_merge_is_incremental_and_idempotent(
    spark, awkward_data, in_batches, tmp_path
):
    batches = [slice(0, 2), slice(0, None), slice(5, 9)]
    merged = in_batches(
        corpus.merge_label_files, "label_files", lambda r: (r[2], r[0]), batches
    )
    assert_matches_sql(merged, awkward_data, corpus_sql.MERGE_LABEL_FILES)
    applied = ManifestTable(
        spark, f"{tmp_path}/out/applied_files", "file_id bigint"
    ).read()
    assert_matches_sql(applied, awkward_data, "SELECT file_id FROM label_files")
    rejected = ManifestTable(
        spark, f"{tmp_path}/out/rejected_records", "reason string"
    ).read()
    assert {row.reason for row in rejected.collect()} == {
        *("empty", "bad_header", "cut_off", "no_records", "malformed_record"),
        *("null_text", "null_category", "stray_category", "blank"),
    }


def test_model_version_numbers_are_stable_across_batches(awkward_data, in_batches):
    batches = [slice(0, 8), slice(4, None), slice(0, 8)]
    registry = in_batches(
        runs.register_model_versions, "model_runs", lambda r: (r[2], r[0]), batches
    )
    assert_matches_sql(registry, awkward_data, runs_sql.REGISTER_MODEL_VERSIONS)


def test_only_new_files_create_a_vocabulary_version(awkward_data, in_batches, tmp_path):
    batches = [slice(0, 0), slice(0, None), slice(0, None)]
    changes = in_batches(
        features.refresh_vocabulary, "label_files", lambda r: r[0], batches
    )
    assert_matches_sql(changes, awkward_data, features_sql.REFRESH_VOCABULARY)
    assert (
        len(list(tmp_path.glob("out/vocabularies/version=*/vocabulary.parquet"))) == 3
    )
