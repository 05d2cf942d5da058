"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from threadmood.plans import (
    comments,
    corpus,
    experiments,
    features,
    images,
    pages,
    requests,
    runs,
    scoring,
    sentiment,
    serving,
    training,
)
from threadmood.session import build_session
from threadmood.streaming import jobs as streams

Jobs = Mapping[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    training,
    experiments,
    scoring,
    serving,
    requests,
    pages,
    corpus,
    features,
    runs,
    comments,
    sentiment,
    images,
    streams,
)

_OPTIONS = {
    "data_dir": "folder of the input tables",
    "out_dir": "folder to write to and resume from; by default a new one in spark.checkpoint.dir",
    "params": "YAML parameter file; by default the package's own",
    "corpus": "labelled Parquet table or header CSV; by default the table in the data folder",
    "model_dir": "folder of a saved model; by default the one in the output folder, or a new one",
    "training_dir": "output folder of the training stages, which holds the registry",
    "model_version": "the model's version in the registry",
    "learner": "'linear' or 'boosted'",
    "host": "host name of the video site",
    "inbox": "folder to watch; by default the table in the data folder is replayed",
    "tokenizer_dir": "folder of tokenizer files on every executor; by default TOKENIZER_DIR",
    "comments_per_commit": "how many comments a backfill scores before it saves its progress",
}


def get_all_jobs() -> Jobs:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. Defaults to the sentiment jobs."""
    parser = argparse.ArgumentParser(
        "threadmood", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Keyword-only parameters take Python objects, which only other jobs can pass.
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=int if parameter.annotation in (int, int | None) else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--save", help="new Parquet folder to write the result to"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
