import runpy
import sys


def test_cli_runs_operator_and_saves_output(spark, tiny_data, tmp_path, monkeypatch):
    args = ["token_counts", "--data-dir", tiny_data, "--save", f"{tmp_path}/counts"]
    monkeypatch.setattr(sys, "argv", ["threadmood.llm", *args])
    monkeypatch.setattr("threadmood.cli.build_session", lambda: spark)
    runpy.run_module("threadmood.llm", run_name="__main__")
    n_docs = spark.read.parquet(f"{tiny_data}/documents.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/counts").count() == n_docs
