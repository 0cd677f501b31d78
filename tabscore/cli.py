"""Command-line interface: ``tabscore JOB DATA_DIR [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tabscore.plans.contest import jobs as contest
from tabscore.plans.contest.evaluation import UnknownEntrant
from tabscore.plans.costs import jobs as costs
from tabscore.plans.exams import jobs as exams
from tabscore.plans.gradebooks import jobs as gradebooks
from tabscore.plans.maps import jobs as maps
from tabscore.plans.movies import jobs as movies
from tabscore.plans.salary import feature_jobs, model_jobs, submission_jobs
from tabscore.plans.salary.saved_models import predict_salaries
from tabscore.plans.trends import jobs as trends
from tabscore.plans.uploads import jobs as uploads
from tabscore.session import build_session
from tabscore.sources.csv_files import MULTI_LINE_SETTING
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import PATH_SETTING
from tabscore.streaming import jobs as streams

_MODULES = [
    contest,
    uploads,
    exams,
    gradebooks,
    costs,
    feature_jobs,
    model_jobs,
    submission_jobs,
]
_MODULES += [movies, maps, trends, streams]
_CONVERTERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in ``argv``, looking it up in ``jobs`` (default: this package's jobs)."""
    options = vars(
        _build_parser(
            jobs or discover_jobs() | {"predict_salaries": predict_salaries}
        ).parse_args(argv)
    )
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabscore").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    for name, path in options.pop("table"):
        spark.conf.set(PATH_SETTING.format(name), path)
    if options.pop("multi_line_csv"):
        spark.conf.set(MULTI_LINE_SETTING, "true")
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    try:
        result_df = job(spark, **options)
    except UnknownEntrant as exc:
        raise SystemExit(str(exc)) from None
    if output_dir:
        output_path = Outputs(spark, output_dir).publish(
            f"{job.__name__}.parquet", result_df.write.parquet
        )
        result_df = spark.read.schema(result_df.schema).parquet(output_path)
    result_df.show(show_limit, truncate=40)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabscore", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--table",
            type=_named_path,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a table's own path",
        )
        subparser.add_argument(
            "--multi-line-csv",
            action="store_true",
            help="CSV fields may hold line breaks",
        )
        subparser.add_argument(
            "--output-dir", help="where to keep the result and the job's other files"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=PATH")
    return name, path


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a scalar job parameter. For optional types, ``none`` is parsed as ``None``."""
    param_type, *optional_types = typing.get_args(parameter.annotation) or [
        parameter.annotation
    ]
    flag = "--" + parameter.name.replace("_", "-")

    def parse_value(text: str) -> object:
        return (
            None if optional_types and text == "none" else _CONVERTERS[param_type](text)
        )

    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=parse_value, required=True)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif param_type in _CONVERTERS:
        parser.add_argument(
            flag,
            type=parse_value,
            default=parameter.default,
            help="default: %(default)s",
        )
