"""Command-line interface for the corpus jobs. Run ``python -m webindex.llm --help`` to list them."""

import argparse
import json
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from webindex.errors import WebIndexError
from webindex.session import build_session
from webindex.sources.scratch import scratch_scope
from webindex.sources.snapshots import validate_output_paths, publish


def main(
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> int:
    """Run the selected job on a data folder and print the published path as JSON."""
    parser = argparse.ArgumentParser(
        description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="where to publish the result"
        )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    try:
        validate_output_paths(spark, args.output)
        with scratch_scope(spark):
            snapshot = publish(jobs[args.job](spark, args.data), args.output)
    except WebIndexError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    print(json.dumps({"published": snapshot.path}))
    return 0
