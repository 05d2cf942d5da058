import csv
import json
import math
import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    run_sql,
)
from threadmood.models.sentiment_model import SentimentModel
from threadmood.operators.corpus import split_at_random
from threadmood.plans.inputs_sql import CORPUS_TEXTS
from threadmood.settings import load_settings


def read_corpus_columns(data_dir, columns):
    return run_sql(data_dir, f"SELECT {columns} FROM {CORPUS_TEXTS}")[1]


@pytest.mark.parametrize(
    "n_rows, share, n_test", [(1, 0.2, 1), (16, 0.2, 4), (100, 0.07, 7)]
)
def test_split_rounds_test_size_up_without_float_error(spark, n_rows, share, n_test):
    df = spark.range(n_rows).toDF("row_id")
    assert split_at_random(df, share).filter("split = 'test'").count() == n_test


@pytest.mark.parametrize("learner", ["linear", "boosted"])
@pytest.mark.parametrize(
    "rows",
    [[("good", 1)] * 30, [("good", 1), ("bad", -1)] * 30, [("", 1), ("a", -1)]],
    ids=["one class", "two classes", "no terms"],
)
def test_training_handles_degenerate_corpora(
    spark, lexicon, quick_params, tmp_path, learner, rows
):
    df = spark.createDataFrame(rows, "normalised_text string, category int").coalesce(1)
    model = SentimentModel.train(
        df, lexicon, load_settings(spark, quick_params), learner
    )
    model.save(spark, str(tmp_path))
    predictions = (
        SentimentModel.load(spark, str(tmp_path))
        .predict(df, "predicted", True)
        .collect()
    )
    assert {row.predicted for row in predictions} <= {category for _, category in rows}
    assert all(
        row.predicted == row.category
        for row in predictions
        if len(row.normalised_text) > 1
    )
    assert all(
        math.isclose(r.p_negative + r.p_neutral + r.p_positive, 1) for r in predictions
    )
