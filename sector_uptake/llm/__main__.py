"""Command-line interface: ``python -m sector_uptake.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from sector_uptake.cli import discover_jobs
from sector_uptake.llm import jobs
from sector_uptake.session import build_session
from sector_uptake.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``<job>.parquet``."""
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="python -m sector_uptake.llm", description="Training data preparation."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs_by_name.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("--input", required=True, help="folder with the tables")
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result and what the job writes",
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave out under spark-submit",
        )
    options = parser.parse_args(argv)

    spark = build_session(options.master)
    job = jobs_by_name[options.job]
    job_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    Outputs(spark, options.output).write_table(
        options.job, job(spark, options.input, **job_kwargs)
    ).show(truncate=60)


if __name__ == "__main__":
    main()
