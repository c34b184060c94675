"""Resumable PageRank that publishes every iteration so an interrupted run can continue."""

from dataclasses import replace

from pyspark.sql import SparkSession

from webindex.errors import OptionError, ResumeError
from webindex.operators.rank import (
    DEFAULT_CONFIG,
    PageRankConfig,
    iterate_ranks,
    open_ranking_graph,
    upsert_ranks,
)
from webindex.sources import snapshots
from webindex.sources.tables import scan_pages, get_table_version


def rank_with_resume(
    spark: SparkSession,
    pages: str,
    output: str,
    rule: PageRankConfig = DEFAULT_CONFIG,
    stop_after: int | None = None,
) -> snapshots.Snapshot:
    """Run PageRank and publish a (url, rank) table that records its completed iteration count.

    Resumes from the last iteration published to ``output`` and is a no-op if all are complete.
    ``stop_after`` ends the run early once that many iterations, including prior runs, are done.
    """
    if stop_after is not None and stop_after < 1:
        raise OptionError("stop_after must be at least 1")
    run_params = {
        "pages": get_table_version(spark, pages),
        "damping": rule.damping,
        "initial": rule.initial,
        "teleport": rule.teleport,
    }
    snapshot = snapshots.latest(spark, output)
    if snapshot and snapshot.facts.get("run") != run_params:
        raise ResumeError(f"{output} holds ranks of other pages or by another rule")
    completed = snapshot.facts["iterations"] if snapshot else 0
    remaining = min(stop_after or rule.iterations, rule.iterations) - completed
    if remaining <= 0:
        return snapshot

    pages_df = scan_pages(spark, pages)
    with open_ranking_graph(
        upsert_ranks(pages_df, snapshot.read()) if snapshot else pages_df
    ) as graph:
        iterations = iterate_ranks(
            graph, replace(rule, iterations=remaining), keep_all=True
        )
        for iteration, ranked in enumerate(iterations, start=completed + 1):
            previous_snapshot, metadata = snapshot, {
                "run": run_params,
                "iterations": iteration,
            }
            snapshot = snapshots.publish(ranked.select("url", "rank"), output, metadata)
            if iteration > completed + 1:
                previous_snapshot.withdraw()
    return snapshot
