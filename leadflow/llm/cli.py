"""Command-line interface: ``python -m leadflow.llm <job> <input> <new output folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadflow.llm import queries, warc
from leadflow.session import build_session

REPORTS = {
    "licenses": queries.license_scan,
    "encode": queries.bpe_round_trip,
    "exact-copies": queries.exact_copies,
    "toxicity": queries.toxicity_grades,
    "near-copies": queries.near_copies,
    "token-counts": queries.tokens_by_field,
    "personal-data": queries.personal_data,
    "benchmark-overlap": queries.benchmark_overlap,
    "languages": queries.languages,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="leadflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB", dest="job")
    help_by_job = {
        name: (report.__doc__, "the corpus folder") for name, report in REPORTS.items()
    }
    help_by_job["arc-to-warc"] = (
        "Convert ARC files to WARC files.",
        "a folder or pattern of ARC files",
    )
    for name, (summary, input_help) in help_by_job.items():
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument("input", help=input_help)
        job_parser.add_argument("output", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job in REPORTS:
        REPORTS[args.job](spark, args.input).write.parquet(args.output)
    else:
        warc.convert_arc_to_warc(spark, args.input, args.output)
