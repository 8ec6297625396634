"""Run a job from the command line; its keyword options become flags."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from formbook import plans
from formbook.session import build_session
from formbook.settings import OUTPUT_DIR_KEY, TEAM_SOURCES_KEY, TIME_FORMAT_KEY
from formbook.workspace import get_configured_output

Jobs = dict[str, Callable[..., DataFrame]]


def jobs_in(module: ModuleType) -> Jobs:
    """Return the module's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def all_jobs() -> Jobs:
    """Discover the jobs in all public modules of ``formbook.plans``."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{name}")
        for name in module_names
        if not name.startswith("_")
    )
    return {name: job for module in modules for name, job in jobs_in(module).items()}


def _argument_options(annotation: object) -> dict:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="formbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save-as",
            help="write the result to this new Parquet folder instead of showing it",
        )
        params = inspect.signature(job).parameters
        if "time_format" not in params:
            command.add_argument(
                "--time-format",
                dest=TIME_FORMAT_KEY,
                metavar="FORMAT",
                help="iso, auto or a pattern",
            )
        if "team_sources" not in params:
            command.add_argument(
                "--team-sources",
                dest=TEAM_SOURCES_KEY,
                metavar="TABLE",
                nargs="+",
                help="best first",
            )
        for param in params.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = f"--{param.name.replace('_', '-')}"
                arg_options = _argument_options(param.annotation)
                command.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job specified on the command line and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    input_settings = {
        TIME_FORMAT_KEY: options.pop(TIME_FORMAT_KEY, None),
        TEAM_SOURCES_KEY: ",".join(options.pop(TEAM_SOURCES_KEY, None) or ()),
    }
    spark = build_session(
        {name: value for name, value in input_settings.items() if value}
    )
    if (
        "output_dir" in options
        and get_configured_output(spark, options["output_dir"]) is None
    ):
        raise SystemExit(
            f"{job.__name__}: give --output-dir or set {OUTPUT_DIR_KEY}, where jobs share models and tables"
        )
    try:
        result = job(spark, **options)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(truncate=False)
