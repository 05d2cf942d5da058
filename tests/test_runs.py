import pytest

from tests.support import make_timestamp, rows_of, write_tables
from threadmood.plans import runs
from threadmood.settings import Settings, load_settings

COMPLETE_PARAMS_YAML = """
data_ingestion: {test_size: 1}
model_builder:
  ngram_range:
    - 1
    - 2
  # max_features: 5
  max_features: 700  # a comment
  learning_rate: 0.5
  max_depth: -1
  n_estimators: 9
  other: ignored
"""
EXPECTED_PARAMS = (1.0, 1, 2, 700, 0.5, -1, 9)


def without(*indices):
    return (
        *(None if i in indices else value for i, value in enumerate(EXPECTED_PARAMS)),
        False,
    )


# One valid and several deliberately malformed parameter files, with their expected parsed values.
PARAMETER_FILES = {
    COMPLETE_PARAMS_YAML: (*EXPECTED_PARAMS, True),
    COMPLETE_PARAMS_YAML.replace("0.5", "auto"): without(4),
    COMPLETE_PARAMS_YAML.replace("700", "2147483648"): without(3),
    COMPLETE_PARAMS_YAML.replace("700", "'700'"): without(3),
    COMPLETE_PARAMS_YAML.replace(": 9", ": 9.0"): without(6),
    COMPLETE_PARAMS_YAML.replace("-1", "true"): without(5),
    COMPLETE_PARAMS_YAML.replace("- 2", "- two"): without(1, 2),
    COMPLETE_PARAMS_YAML.replace("- 2", "- 2\n    - 3"): without(1, 2),
    COMPLETE_PARAMS_YAML.replace("{test_size: 1}", "[1]"): without(0),
    COMPLETE_PARAMS_YAML + "broken: [1, 3": without(*range(7)),
    COMPLETE_PARAMS_YAML + "day: 2024-02-30": without(*range(7)),
    "just text": without(*range(7)),
    None: without(*range(7)),
}


def test_parameter_files_are_parsed_without_defaults(spark, tmp_path):
    rows = [
        (str(n), "m", make_timestamp(), text, "p")
        for n, text in enumerate(PARAMETER_FILES)
    ]
    actual = rows_of(
        runs.read_run_parameters(spark, write_tables(tmp_path, model_runs=rows))
    )
    assert {int(row[0]): row[1:] for row in actual} == dict(
        enumerate(PARAMETER_FILES.values())
    )


def test_default_settings_round_trip_through_yaml(spark, tmp_path):
    settings = load_settings(spark)
    assert settings == Settings(0.2, 1, 3, 10_000, 0.09, 20, 367)
    (tmp_path / "params.yaml").write_text(settings.to_yaml())
    assert load_settings(spark, f"{tmp_path}/params.yaml") == settings


@pytest.mark.parametrize(
    "text", [COMPLETE_PARAMS_YAML, COMPLETE_PARAMS_YAML.replace("test_size", "size")]
)
def test_load_settings_rejects_invalid_or_missing_test_size(spark, tmp_path, text):
    (tmp_path / "params.yaml").write_text(text)
    with pytest.raises(ValueError, match="test_size"):
        load_settings(spark, f"{tmp_path}/params.yaml")


def test_runs_are_ranked_per_model_name_with_id_tiebreak(spark, tmp_path):
    names = {"b": "m", "B": "m", "c": "m", "d": "M", "without pairs": "m"}
    params = {"c": COMPLETE_PARAMS_YAML}
    run_rows = [
        (run, name, make_timestamp(), params.get(run), None)
        for run, name in names.items()
    ]
    predictions = {
        "b": (1, 1),
        "B": (0, 0),
        "c": (0, 1),
        "d": (1, 0),
        "unlisted": (0, 1),
    }
    pairs = [
        (run, *pair)
        for run, labels in predictions.items()
        for pair in enumerate(labels)
    ]
    holdout_rows = [(n, *pair) for n, pair in enumerate([*pairs, ("b", None, 1)])]
    data_dir = write_tables(tmp_path, model_runs=run_rows, holdout_pairs=holdout_rows)
    null_params = (None,) * 4
    assert sorted(rows_of(runs.rank_model_runs(spark, data_dir))) == [
        ("B", "m", 2, 1 / 3, 0.5, 2, *null_params),
        ("b", "m", 3, 1 / 3, 0.5, 2, *null_params),
        ("c", "m", 1, 1.0, 1.0, 2, *EXPECTED_PARAMS[3:]),
        ("d", "M", 1, 0.0, 0.0, 2, *null_params),
    ]
