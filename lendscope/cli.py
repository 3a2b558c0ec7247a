"""Command-line interface: ``python -m lendscope <command> --data <folder>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lendscope import storage
from lendscope.plans import (
    calibration,
    datasets,
    drift,
    encoding,
    evaluation,
    features,
    lending,
    profiling,
    retraining,
    scoring,
    training,
)
from lendscope.session import build_session
from lendscope.settings import DEFAULTS, load_settings
from lendscope.streaming import applications, files, requests, scores

JOB_MODULES = (
    *(datasets, features, profiling, drift, encoding, training, retraining, scoring),
    *(evaluation, calibration, lending, applications, requests, scores, files),
)
SHORT_COMMANDS = {
    "train": "train_model",
    "score": "score_applications",
    "evaluate": "evaluate_models",
}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, then show and optionally save its result. On invalid input, print an error and return 1."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, config_path, output_dir, result_path, num_rows, master = (
        options.pop(name)
        for name in ("job", "data", "config", "output", "result", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lendscope").setLevel(logging.INFO)
    try:
        settings = load_settings(config_path) if config_path else DEFAULTS
        settings = replace(settings, output_dir=output_dir or settings.output_dir)
        result_df = job(build_session(master), data_dir, settings, **options)
        (
            storage.write_table(result_df, result_path) if result_path else result_df
        ).show(num_rows, truncate=40)
    except (FileExistsError, FileNotFoundError, LookupError, ValueError) as error:
        print(f"lendscope: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        default=".",
        help="folder of the input tables (default: the current one)",
    )
    common.add_argument("--config", help="settings file in TOML, JSON or YAML")
    common.add_argument("--output", help="folder for saved tables, models and reports")
    common.add_argument("--result", help="also save the whole result here, as Parquet")
    common.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets one")

    parser = argparse.ArgumentParser(
        prog="lendscope", description="Credit-scoring jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in get_all_jobs().items():
        aliases = [
            alias for alias, job_name in SHORT_COMMANDS.items() if job_name == name
        ]
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            aliases=aliases,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                is_string = param.annotation in (str, str | None)
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=str if is_string else json.loads,
                    default=argparse.SUPPRESS,
                    help=f"{'text' if is_string else 'JSON value'} (default: {json.dumps(param.default)})",
                )
    return parser
