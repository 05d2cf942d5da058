"""Jobs for past training runs: parameters, evaluation metrics, run log and model registry."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, isnotnull

from threadmood.models.boosting import BoostedClassifier
from threadmood.operators import evaluation, tracking
from threadmood.operators.ordering import number_rows
from threadmood.session import run_concurrently
from threadmood.settings import Settings
from threadmood.sources.tables import read_table, save_table
from threadmood.workspace import materialise, new_shared_path


def _count_holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_outcomes(read_table(spark, data_dir, "holdout_pairs"))


def read_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's parameter file into typed settings and flag runs with missing values."""
    setting_cols = [setting.name for setting in fields(Settings)]
    is_complete = forall(array(*setting_cols), isnotnull).alias("is_complete")
    runs_df = tracking.with_settings(read_table(spark, data_dir, "model_runs"))
    return runs_df.select("run_id", *setting_cols, is_complete)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled confusion matrix of every evaluated run."""
    return evaluation.confusion_matrix(_count_holdout_outcomes(spark, data_dir))


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1, macro/weighted averages and accuracy."""
    return evaluation.classification_report(_count_holdout_outcomes(spark, data_dir))


def log_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every run's metrics, parameters and tags into the run log, and return its metrics."""
    run_log = tracking.run_log(
        spark, f"{out_dir or new_shared_path(spark, 'run-log')}/run_log"
    )
    entries_df = tracking.log_entries(
        read_table(spark, data_dir, "model_runs"),
        evaluation.named_metrics(classification_reports(spark, data_dir)),
        BoostedClassifier.description["model_type"],
    )
    run_log.write(entries_df)
    metrics_df = run_log.read().filter(col("kind") == "metric")
    return metrics_df.selectExpr(
        "run_id", "name AS metric_name", "model_name", "value AS metric_value"
    )


def rank_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's runs by macro F1, with their hyperparameters, to select one for serving."""
    param_cols = ["max_features", "learning_rate", "max_depth", "n_estimators"]
    runs_df = tracking.with_settings(read_table(spark, data_dir, "model_runs"))
    run_metrics_df = (
        runs_df.select("run_id", "model_name", *param_cols)
        .join(
            evaluation.run_quality(_count_holdout_outcomes(spark, data_dir)), "run_id"
        )
        .withColumn("shortfall", 1 - F.round("macro_f1", 9))
    )
    materialised_df = materialise(run_metrics_df, "rated-runs")
    return number_rows(
        materialised_df, ["model_name"], ["shortfall", "run_id"], "run_rank"
    ).select(
        "run_id",
        "model_name",
        "run_rank",
        "macro_f1",
        "accuracy",
        "n_pairs",
        *param_cols,
    )


def register_model_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register a new model version for each finished run, and save failed runs separately."""
    out_dir = out_dir or new_shared_path(spark, "registry")
    runs_df = read_table(spark, data_dir, "model_runs").drop("params_yaml")
    registry = tracking.model_registry(spark, f"{out_dir}/registry")
    run_concurrently(
        spark,
        lambda: tracking.register_runs(runs_df, registry),
        lambda: save_table(
            runs_df.filter(~tracking.has_model()), f"{out_dir}/runs_without_model"
        ),
    )
    return registry.read()
