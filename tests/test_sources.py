import csv
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support import assert_same_rows, make_timestamp, rows_of, write_tables
from threadmood import workspace
from threadmood.operators.label_files import parse_files
from threadmood.plans.corpus import read_label_files
from threadmood.sources import files, landing
from threadmood.sources.stored import ManifestTable
from threadmood.sources.tables import save_table


def make_csv_edge_case_texts(n):
    """Generate random strings from characters that commonly break CSV parsing."""
    rng = random.Random(11)
    tokens = [*'aé😀 \t,"\\\n\r#\0\ufeff', '""', "\r\n"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(n)] + [
        'x"\n' * 50_000
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parse_files_round_trips_csv_writer_output(spark, line_end):
    records = [
        (text, n % 3 - 1) for n, text in enumerate(make_csv_edge_case_texts(1500))
    ]
    content = io.StringIO()
    writer = csv.writer(content, lineterminator=line_end)
    writer.writerows([("clean_comment", "category"), *records])
    parsed_df = parse_files(
        spark.createDataFrame([(content.getvalue(),)], "csv_text string")
    )
    assert (
        rows_of(parsed_df.orderBy("record_no").select("clean_comment", "category"))
        == records
    )


def test_save_table_only_overwrites_its_own_output(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path / "ours"))
    assert save_table(spark.range(2), str(tmp_path / "ours")).count() == 2
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        save_table(spark.range(2), str(tmp_path / "theirs"))
    assert (tmp_path / "theirs/notes.txt").read_text() == "keep"


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return ManifestTable(
            spark, str(tmp_path / "a table"), "id int, text string", key=["id"]
        )

    @staticmethod
    def frame(table, *rows):
        return table.spark.createDataFrame(rows, table.schema).coalesce(1)

    def test_upsert_keeps_latest_row_per_key_after_compaction(self, table):
        assert table.is_new() and rows_of(table.read()) == []
        table.write(self.frame(table, (1, "a"), (2, "b"), (None, "x")))
        table.write(self.frame(table, (2, "hidden"), (None, "y")))
        table.write(self.frame(table, (2, None), (3, "c")))
        table.compact()
        assert all("level=1" in path for path in table.read().inputFiles())
        table.write(self.frame(table, (3, "d")))
        assert_same_rows(
            rows_of(table.read()), [(1, "a"), (2, None), (3, "d"), (None, "y")]
        )

    def test_duplicate_commit_is_ignored(self, table):
        table.write(self.frame(table, (1, "a")), commit=4)
        table.write(self.frame(table, (2, "b")), commit=4)
        assert rows_of(table.read()) == [(1, "a")]

    def test_uncommitted_data_is_not_read(self, table):
        table.write(self.frame(table, (1, "a")))
        save_table(
            self.frame(table, (1, "half"), (9, "half")),
            f"{table.path}/level=0/commit=1",
        )
        assert rows_of(table.read()) == [(1, "a")]
        table.write(self.frame(table, (2, "b")))
        assert sorted(rows_of(table.read())) == [(1, "a"), (2, "b")]

    def test_truncated_manifest_falls_back_to_previous_commit(self, table):
        table.write(self.frame(table, (1, "a")))
        table.write(self.frame(table, (1, "b")))
        with open(f"{table.path}/manifest-0.json", "r+") as manifest:
            manifest.truncate(9)
        assert rows_of(table.read()) == [(1, "a")]
        table.write(self.frame(table, (1, "c")), commit=1)
        assert rows_of(table.read()) == [(1, "c")]

    def test_read_scans_few_directories_after_many_commits(self, table, monkeypatch):
        original_store = ManifestTable._store

        def store_without_spark_job(self, rows, part):
            if part.level:
                return original_store(self, rows, part)
            pq.write_to_dataset(rows, self._folder(part))
            return part

        monkeypatch.setattr(ManifestTable, "_store", store_without_spark_job)
        for n in range(1030):
            table.write(
                pa.table({"id": pa.array([n % 3], pa.int32()), "text": [str(n)]}), n
            )
            assert n % 5 or len(table._manifest()[1]) <= 33
        assert sorted(rows_of(table.read())) == [(0, "1029"), (1, "1027"), (2, "1028")]
        parts = table._manifest()[1]
        assert len(parts) == 4 + 6 and table._scan(parts).count() == 4 * 3 + 6


def test_rerun_reads_only_current_label_files(spark, tmp_path):
    for file_id in (1, 2):
        file_row = (
            file_id,
            "labels.csv",
            make_timestamp(),
            f"clean_comment,category\ntext {file_id},1\n",
        )
        data_dir = write_tables(tmp_path / str(file_id), label_files=[file_row])
        records = rows_of(read_label_files(spark, data_dir, str(tmp_path / "out")))
        assert records == [(file_id, f"text {file_id}", 1)]


def test_write_files_preserves_bytes_and_stays_in_output_directory(spark, tmp_path):
    contents = {"../up": b"\x00\xff", "a b%": b"", "plain": b"x\r"}
    df = spark.createDataFrame(list(contents.items()), "name string, content binary")
    files_df = df.withColumn(
        "file_path", concat(landing.escape_path_segment(col("name")), lit(".gz"))
    )
    out_dir = tmp_path / "out 100%"
    written = landing.write_files(files_df, str(out_dir)).collect()
    assert {
        row.name: (out_dir / row.file_path).read_bytes() for row in written
    } == contents
    assert len(list(out_dir.iterdir())) == len(contents)


def test_scratch_table_deletes_only_its_own_directory(spark):
    with workspace.scratch_table(spark.range(5), "numbers") as scratch_df:
        saved_df, (path, *_) = (
            workspace.materialise(scratch_df, "numbers"),
            scratch_df.inputFiles(),
        )
    assert not files.exists(spark, path) and saved_df.count() == 5


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
