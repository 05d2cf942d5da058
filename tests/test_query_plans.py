"""Check the physical plan properties that the jobs rely on to scale."""

import re
from dataclasses import replace

import pytest
from threadmood.operators.corpus import split_at_random
from threadmood.plans import corpus, features, runs
from threadmood.plans.inputs import read_clean_corpus
from threadmood.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) \w*{name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        features.comment_term_counts,
        features.token_fates,
        corpus.split_leakage_audit,
        corpus.split_class_balance,
    ],
)
def test_each_text_is_tokenised_once(spark, tiny_data, plan_of, job):
    assert plan_of(job(spark, tiny_data)).count("translate(") == 1


@pytest.mark.parametrize(
    "job",
    [
        runs.confusion_matrices,
        runs.classification_reports,
    ],
)
def test_plan_branches_share_one_file_scan(spark, tiny_data, plan_of, job):
    result_df = job(spark, tiny_data)
    result_df.collect()
    final_plan, _ = plan_of(result_df, "simple").split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_split_deduplicates_corpus_only_once(spark, tiny_data, plan_of):
    split_df = split_at_random(read_clean_corpus(spark, tiny_data), 0.2)
    assert count_operators(plan_of(split_df), "Aggregate") == 0
