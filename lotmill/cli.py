"""Command-line interface for running the full pipeline, individual jobs and SQL queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lotmill.catalog import register_views
from lotmill.config import DEFAULTS, CsvSettings, Settings
from lotmill.errors import InputError
from lotmill.plans import (
    cleaning,
    estimates,
    features,
    forecasting,
    full_run,
    ingestion,
    maintenance,
    modeling,
    quality,
    reports,
    scoring,
)
from lotmill.plans.stages import Run, run_stages
from lotmill.session import build_session
from lotmill.sources.files import Location
from lotmill.sources.warehouse import Warehouse
from lotmill.streaming import listings, requests, updates
from lotmill.streaming.runner import Pace

_BATCH_MODULES = (
    ingestion,
    cleaning,
    quality,
    features,
    forecasting,
    reports,
    estimates,
    modeling,
    scoring,
)
_JOB_MODULES = (*_BATCH_MODULES, maintenance, full_run, listings, updates, requests)

_SHOW_MAX_ROWS = 100
_SHOW_TRUNCATE_CHARS = 40


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are `spark` and `data_dir`."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 on `InputError`. Other exceptions propagate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotmill").setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        print(f"lotmill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--current-year",
        type=int,
        default=DEFAULTS.current_year,
        help="the year that ages count to",
    )
    settings_parser.add_argument(
        "--training-only-averages",
        action="store_true",
        help="keep held-out prices out of the models' features",
    )
    settings_parser.add_argument(
        "--random-split",
        action="store_true",
        help="test models on a seeded random fifth, not by id",
    )
    settings_parser.add_argument(
        "--date-format",
        action="append",
        help="accept dates in this pattern too, such as dd/MM/yyyy",
    )
    settings_parser.add_argument(
        "--keep-extras",
        action="store_true",
        help="keep unknown CSV columns, in the column extras",
    )
    settings_parser.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted CSV fields hold line breaks",
    )
    settings_parser.add_argument(
        "--plain-csv",
        action="store_true",
        help="don't gzip the cleaned and the feature table's CSV",
    )
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data",
        required=True,
        help="the folder of input tables, or the output of a run",
    )
    io_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    parser = argparse.ArgumentParser(
        prog="lotmill",
        description="Prepare, check, analyse and price used-car listings.",
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[settings_parser],
        help="take a raw delivery through all stages, or resume that",
    )
    run_parser.add_argument(
        "--input",
        required=True,
        help="a CSV file, a folder of CSV files, or a .parquet table",
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="the folder for tables, exports, reports and the model",
    )
    run_parser.add_argument(
        "--skip-training", action="store_true", help="stop after the forecast tables"
    )
    run_parser.set_defaults(command=_run_stages)

    job_parser = subparsers.add_parser(
        "job", parents=[io_parser, settings_parser], help="run one job"
    )
    job_parser.add_argument(
        "name", choices=jobs(), metavar="NAME", help="see the command jobs"
    )
    job_parser.add_argument("--output", help="the folder for what the job publishes")
    job_parser.add_argument(
        "--csv", help="for ingestion jobs: read this CSV file or folder"
    )
    job_parser.add_argument(
        "--trained-in",
        help="for scoring jobs: use the model saved in this output folder",
    )
    job_parser.add_argument(
        "--every",
        help='for streams: keep running, with a batch at this interval, such as "1 minute"',
    )
    job_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[io_parser], help="run Spark SQL, with each table under its name"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    return replace(
        DEFAULTS,
        current_year=options.current_year,
        training_only_averages=options.training_only_averages,
        random_split=options.random_split,
        date_formats=(*DEFAULTS.date_formats, *(options.date_format or ())),
        csv=CsvSettings(multiline=options.multiline, keep_extras=options.keep_extras),
        export_compression="none" if options.plain_csv else DEFAULTS.export_compression,
    )


def _run_stages(options: argparse.Namespace) -> None:
    spark = build_session()
    context = Run(
        Location(spark, options.input),
        Warehouse(spark, options.output),
        _settings(options),
    )
    summary = run_stages(
        context, full_run.DATA_STAGES if options.skip_training else full_run.ALL_STAGES
    )
    for name, stage_result in summary["stages"].items():
        counts = ", ".join(
            f"{label}={value}" for label, value in stage_result["counts"].items()
        )
        print(f"{name:<16}{stage_result['duration_sec']:>8.1f} s  {counts}")
    for path, exists in summary["outputs"].items():
        print(f"{'written' if exists else 'MISSING':<9}{path}")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    job_params = inspect.signature(job).parameters
    optional_args = {
        "--output": ("output_dir", options.output),
        "--csv": ("csv_path", options.csv),
        "--trained-in": ("trained_in", options.trained_in),
        "--every": ("pace", options.every and Pace(interval=options.every)),
    }
    kwargs = {"settings": _settings(options)} if "settings" in job_params else {}
    for flag, (param, value) in optional_args.items():
        if value is None:
            continue
        if param not in job_params:
            raise InputError(f"the job {options.name} does not take {flag}")
        kwargs[param] = value
    _show_or_write(job(build_session(), options.data, **kwargs), options.result)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    register_views(spark, options.data)
    _show_or_write(spark.sql(options.statement), options.result)


def _show_or_write(result: DataFrame, path: str | None) -> None:
    if path is None:
        result.show(_SHOW_MAX_ROWS, truncate=_SHOW_TRUNCATE_CHARS)
    else:
        result.write.parquet(path)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:<32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs().items()
        )
    )
