"""Command-line interface: `python -m tallymill <job> --input <folder> [--output <folder>]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

import tallymill
from tallymill.plans.analysis import jobs as analysis
from tallymill.plans.api import jobs as api
from tallymill.plans.audits import jobs as audits
from tallymill.plans.exchange import jobs as exchange
from tallymill.plans.extraction import jobs as extraction
from tallymill.plans.loading import jobs as loading
from tallymill.plans.loading import store_jobs
from tallymill.plans.validation import jobs as validation
from tallymill.session import build_session
from tallymill.sources.outputs import Outputs
from tallymill.streaming import api as api_streams
from tallymill.streaming import indicators as indicator_streams
from tallymill.streaming.runner import Pace

Jobs = dict[str, Callable[..., DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs exported by `modules`, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


JOBS = collect_jobs(
    extraction,
    validation,
    loading,
    store_jobs,
    audits,
    analysis,
    api,
    indicator_streams,
    api_streams,
    exchange,
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    package: ModuleType = tallymill,
) -> None:
    """Run a job, write its result to `<output>/results/<job>` if `--output` is set, and show the first rows."""
    args = _build_parser(jobs, package).parse_args(argv)
    job = jobs[args.job]
    job_kwargs = {}
    if _accepts_parameter(job, "output_dir"):
        job_kwargs["output_dir"] = args.output
    if _accepts_parameter(job, "store_dir"):
        job_kwargs["store_dir"] = args.store
    if _accepts_parameter(job, "pace"):
        job_kwargs["pace"] = Pace(interval=args.interval, max_files=args.max_files)

    spark = build_session(args.cores)
    result_df = job(spark, args.input, **job_kwargs)
    if args.output:
        result_df = Outputs(spark, args.output).write_table(
            f"results/{args.job}", result_df
        )
    result_df.show(args.show, truncate=60)


def _build_parser(jobs: Jobs, package: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            help="folder that holds the tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output",
            required=_accepts_parameter(job, "output_dir"),
            help="folder for all that the job writes",
        )
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this many local threads instead of a cluster",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        if _accepts_parameter(job, "store_dir"):
            subparser.add_argument(
                "--store",
                help="work on this store as it is, instead of loading the input first",
            )
        if _accepts_parameter(job, "pace"):
            subparser.add_argument(
                "--interval",
                help="keep running and look for new files this often, e.g. '5 minutes'",
            )
            subparser.add_argument("--max-files", type=int, help="files per batch")
    return parser


def _accepts_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
