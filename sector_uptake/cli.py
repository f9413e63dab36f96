"""Command-line interface: ``python -m sector_uptake JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from sector_uptake.plans import (
    adoption,
    audits,
    classification,
    comparison,
    detection,
    discovery,
    evaluation,
    intake,
    maintenance,
    monitoring,
    privacy,
    publishing,
    reports,
    sensitivity,
    study,
    taxonomy,
    trends,
    usage,
)
from sector_uptake.session import build_session
from sector_uptake.sources.absent import SchemaError, as_schema_errors
from sector_uptake.sources.outputs import Outputs
from sector_uptake.sources.rules import RuleError
from sector_uptake.streaming import adoption as adoption_streams
from sector_uptake.streaming import detection as detection_streams
from sector_uptake.streaming import publishing as publishing_streams

Job = Callable[..., DataFrame]
JOB_MODULES = (
    study,
    reports,
    publishing,
    adoption,
    intake,
    maintenance,
    privacy,
    monitoring,
    taxonomy,
    detection,
    discovery,
    audits,
    classification,
    evaluation,
    sensitivity,
    trends,
    comparison,
    usage,
    detection_streams,
    publishing_streams,
    adoption_streams,
)


def get_jobs() -> dict[str, Job]:
    return discover_jobs(*JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions whose first two parameters are ``spark`` and ``input_dir``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sector-uptake", description="Adoption of coding agents by industry."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            nargs="+",
            help="folders with the tables; the first wins",
        )
        subparser.add_argument(
            "--output", required=True, help="folder for what the job writes"
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave out under spark-submit",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="result rows to print (default: %(default)s)",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword-only parameters."""
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            option_type = (typing.get_args(hints[name]) or [hints[name]])[0]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=date.fromisoformat if option_type is date else option_type,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If the job does not write its own output, write its result to ``<job>.parquet``."""
    options = vars(build_parser().parse_args(argv))
    name, input_dirs, output_dir, master, show_rows = map(
        options.pop, ("job", "input", "output", "master", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("sector_uptake").setLevel(logging.INFO)
    spark = build_session(master)
    job = get_jobs()[name]
    try:
        with as_schema_errors():
            if "output_dir" in inspect.signature(job).parameters:
                result_df = job(spark, input_dirs, output_dir, **options)
            else:
                result_df = Outputs(spark, output_dir).write_table(
                    name, job(spark, input_dirs, **options)
                )
    except (FileNotFoundError, RuleError, SchemaError) as exc:
        raise SystemExit(f"{name}: {exc}") from exc
    if show_rows:
        result_df.show(show_rows, truncate=60)
