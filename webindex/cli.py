"""Command-line interface. Run ``python -m webindex COMMAND --help`` for details on each job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from webindex.errors import OptionError, WebIndexError
from webindex.operators.rank import DEFAULT_CONFIG, TELEPORT_CONFIG, PageRankConfig
from webindex.plans import (
    build,
    cells,
    exports,
    learning,
    resumable_rank,
    stages,
    upkeep,
)
from webindex.plans.update import UpdateResult
from webindex.queries.catalog import QUERIES
from webindex.session import build_session
from webindex.sources.scratch import scratch_scope
from webindex.sources.snapshots import Snapshot, publish
from webindex.streaming import links, monitoring, pages
from webindex.streaming.job import FILES_PER_BATCH, StreamJob


def publish_query(spark: SparkSession, name: str, data: str, output: str) -> Snapshot:
    """Run a named query, such as a report, over a data directory and publish its result."""
    return publish(QUERIES[name](spark, data), output)


def follow(
    job: StreamJob,
    log: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> Snapshot | None:
    """Run a streaming job on all available input, or indefinitely if ``interval`` is set.

    Without ``log``, only publish the job's current result. This is safe while the job is running
    in another process.
    """
    if not (log or output):
        raise OptionError("give a log to follow, an output to publish to, or both")
    if log:
        job.start(log, files_per_batch, interval).awaitTermination()
    return publish(job.result(), output) if output else None


JOBS: dict[str, Callable] = {
    "build": build.build_all,
    "refresh": build.refresh_all,
    "stages": stages.run_stages,
    "clean": build.clean_pages,
    "merge-crawl": build.merge_crawl,
    "rank": build.rank_pages,
    "rank-with-resume": resumable_rank.rank_with_resume,
    "keywords": build.renew_keywords,
    "index": build.index_pages,
    "merge-index": build.merge_index,
    "validate-crawl": upkeep.validate_crawl,
    "prune-index": upkeep.prune_index,
    "purge-gone": upkeep.purge_gone,
    "derive-inlinks": upkeep.derive_inlinks,
    "validate-cells": cells.validate_dump,
    "clean-cells": cells.clean_dump,
    "import-crawl": cells.import_crawl,
    "import-pages": cells.import_pages,
    "import-index": cells.import_index,
    "export-pages": cells.export_pages,
    "export-index": cells.export_index,
    "export-edges": exports.export_edges,
    "sort-index": exports.export_sorted_index,
    "group-index": exports.export_grouped_index,
    "term-index": exports.export_term_index,
    "completions": exports.export_completions,
    "learn-spam": learning.train_spam_model,
    "learn-topics": learning.train_topic_model,
    "learn-relevance": learning.train_relevance_model,
    "learn-changes": learning.train_change_model,
    "learn-clusters": learning.train_keyword_clusters,
    "query": publish_query,
}

STREAMS: dict[str, type[StreamJob]] = {
    "follow-pages": pages.PageStream,
    "follow-index": pages.IndexStream,
    "follow-ranks": pages.RankStream,
    "follow-links": links.LinkStream,
    "follow-discoveries": links.DiscoveryStream,
    "follow-counts": monitoring.FetchCountStream,
    "follow-history": monitoring.HistoryStream,
    "follow-cells": monitoring.CellStream,
}

# Each command's options are generated from its function signature.
OPTION_HELP = {
    "crawl": "the crawl table",
    "pages": "the page table",
    "postings": "the index table",
    "dump": "the cell dump",
    "log": "the log's folder of Parquet files",
    "reviews": "the table of page reviews",
    "judgments": "the table of relevance judgments",
    "data": "a folder that holds the standard tables as <table>.parquet",
    "name": "the query: %(choices)s",
    "output": "where to publish the result; an update without it is made in place",
    "pages_output": "where to publish the page table",
    "index_output": "where to publish the index",
    "quarantine": "where to publish what is rejected",
    "counts": "where to publish the counts",
    "folder": "the job's own folder, for its tables, models and saved progress",
    "keyword_rule": "what follows the title in a keyword: %(choices)s",
    "only": "the one stage to run: %(choices)s",
    "stop_after": "the last stage or iteration to run",
    "files_per_batch": "the most log files in one batch",
    "interval": "keep running and look for new files this often, e.g. '5 minutes'",
    "tolerance": "the largest relative error of any rank",
    "follow_up_hours": "how long after its discovery a fetch of a URL counts",
    "late_after_seconds": "the delay from which a fetch counts as late",
    "test_from": "the ISO time from which fetches are held out; UTC unless it names a zone",
    "cluster_count": "the number of clusters",
    "block_bytes": "cut each keyword's postings into records of about this size, by URL range",
}
CHOICES = {"name": QUERIES, "keyword_rule": build.KEYWORD_RULES, "only": stages.STAGES}
RULE_OPTIONS = {
    "iterations": (
        int,
        "how often rank is passed on (default 9, or 10 with --teleport)",
    ),
    "damping": (float, "the share of received rank that a page keeps (default 0.85)"),
    "initial": (float, "the rank of a page that has none (default 1.0)"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "webindex", description="Build and maintain a web index."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        if name in STREAMS:
            _add_options(subparser, follow)
        if inspect.signature(job).return_annotation is UpdateResult:
            subparser.add_argument(
                "--report", help="where to publish the report, if it is wanted"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and print a JSON summary of its output."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session()
    name = options["command"]
    try:
        with scratch_scope(spark):
            if name in STREAMS:
                result = _call_with_options(
                    follow, _call_with_options(STREAMS[name], spark, options), options
                )
            else:
                result = _call_with_options(JOBS[name], spark, options)
            if options.get("report"):
                publish(result.report, options["report"])
    except WebIndexError as error:
        print(f"webindex {name}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(_summarize_result(result)))
    return 0


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the Spark session or the streaming job."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_options(subparser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_option_parameters(function):
        if parameter.annotation is PageRankConfig:
            subparser.add_argument(
                "--teleport", action="store_true", help="give every page a floor"
            )
            for name, (arg_type, help_text) in RULE_OPTIONS.items():
                subparser.add_argument(f"--{name}", type=arg_type, help=help_text)
            continue
        arg_types = get_args(parameter.annotation) or [parameter.annotation]
        required = parameter.default is parameter.empty
        help_suffix = (
            "" if required or parameter.default is None else " (default %(default)s)"
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=next(arg_type for arg_type in arg_types if arg_type is not NoneType),
            required=required,
            default=parameter.default,
            choices=CHOICES.get(parameter.name),
            metavar=parameter.name.upper(),
            help=OPTION_HELP[parameter.name] + help_suffix,
        )


def _call_with_options(function: Callable, first_arg: object, options: dict):
    names = [parameter.name for parameter in _get_option_parameters(function)]
    return function(
        first_arg,
        *[
            _build_rank_rule(options) if name == "rule" else options[name]
            for name in names
        ],
    )


def _build_rank_rule(options: dict) -> PageRankConfig:
    overrides = {
        name: options[name] for name in RULE_OPTIONS if options[name] is not None
    }
    return replace(
        TELEPORT_CONFIG if options["teleport"] else DEFAULT_CONFIG, **overrides
    )


def _summarize_result(result: Snapshot | UpdateResult | DataFrame | None) -> dict:
    match result:
        case UpdateResult(table=table):
            return _summarize_result(table)
        case Snapshot(path=path, facts=metadata):
            return {"published": path, **metadata}
        case DataFrame():
            return {"stages": [row.asDict() for row in result.take(len(stages.STAGES))]}
    return {}
