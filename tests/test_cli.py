import pytest

from tests.support import assert_matches_sql
from threadmood import cli
from threadmood.plans.corpus_sql import HASH_SPLIT


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path = str(tmp_path / "result")
    cli.main(
        [
            "hash_split",
            "--data-dir",
            tiny_data,
            "--out-dir",
            str(tmp_path),
            "--save",
            path,
        ]
    )
    assert (tmp_path / "hash_split/split=train").is_dir()
    assert_matches_sql(spark.read.parquet(path), tiny_data, HASH_SPLIT)
