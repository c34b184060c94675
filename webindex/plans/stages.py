"""Run the build as four restartable stages that exchange data only through persisted tables.

Each stage publishes one snapshot, whose manifest also records the stage and its row counts. This
keeps the metadata consistent with the data, and an interrupted stage's output is never read.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webindex.errors import OptionError, ResumeError
from webindex.operators.clean import clean_crawl
from webindex.operators.index import build_index, sort_index
from webindex.operators.rank import DEFAULT_CONFIG, PageRankConfig, pagerank
from webindex.plans.build import KEYWORD_RULES
from webindex.sources import snapshots
from webindex.sources.tables import scan_crawl, scan_pages, get_table_version

STAGES = ("clean", "rank", "keyword", "index")
PAGES_TABLE, INDEX_TABLE = "pages", "index"
RECORD_SCHEMA = (
    "struct<stage: string, attempt: int, rows_read: bigint, rows_written: bigint>"
)


@dataclass(frozen=True)
class _Stage:
    transform: Callable[[DataFrame], DataFrame]
    table: str
    # Only rows with a non-null value in this column count toward the stage's rows_written.
    product: str


def run_stages(
    spark: SparkSession,
    crawl: str,
    folder: str,
    only: str | None = None,
    stop_after: str = STAGES[-1],
    rule: PageRankConfig = DEFAULT_CONFIG,
    keyword_rule: str = "url",
) -> DataFrame:
    """Run the pending build stages in ``folder`` and return one row per completed stage.

    ``only`` runs a single stage, and ``stop_after`` names the last stage to run. The outputs are
    the ``pages`` and ``index`` tables in ``folder``. Resuming raises ``ResumeError`` if the crawl
    or the configuration used by a completed stage has changed.
    """
    if not {only or stop_after, stop_after} <= set(STAGES):
        raise OptionError(f"the stages are {', '.join(STAGES)}")
    stages = {
        "clean": _Stage(clean_crawl, PAGES_TABLE, "url"),
        "rank": _Stage(lambda pages_df: pagerank(pages_df, rule), PAGES_TABLE, "rank"),
        "keyword": _Stage(KEYWORD_RULES[keyword_rule], PAGES_TABLE, "keyword"),
        "index": _Stage(
            lambda pages_df: sort_index(build_index(pages_df)), INDEX_TABLE, "keyword"
        ),
    }
    completed = load_completed_stages(spark, folder)
    inputs = {
        "clean": {"crawl": get_table_version(spark, crawl)},
        "rank": {"rank rule": asdict(rule)},
        "keyword": {"keyword rule": keyword_rule},
        "index": {},
    }
    for name, metadata in completed.items():
        if metadata.get("inputs") != inputs[name]:
            raise ResumeError(
                f"{folder} holds a build with another {', '.join(inputs[name])}"
            )
    attempt = 1 + max(
        (metadata["attempt"] for metadata in completed.values()), default=0
    )

    for name in [only] if only else STAGES[: STAGES.index(stop_after) + 1]:
        if name in completed:
            continue
        if STAGES.index(name) > len(completed):
            raise ResumeError(
                f"stage {name} needs stage {STAGES[len(completed)]} to finish first"
            )
        pages_path = f"{folder}/{PAGES_TABLE}"
        input_df = (
            scan_pages(spark, pages_path) if completed else scan_crawl(spark, crawl)
        )
        metadata = {"stage": name, "attempt": attempt, "inputs": inputs[name]}
        completed[name] = _run_stage(stages[name], input_df, folder, metadata)
    records = F.from_json(
        F.lit(json.dumps(list(completed.values()))), f"array<{RECORD_SCHEMA}>"
    )
    return spark.tvf.inline(records)


def load_completed_stages(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Return the metadata of each completed stage, keyed by stage name in execution order."""
    metadata_by_stage = {
        snapshot.facts.get("stage"): snapshot.facts
        for table in (PAGES_TABLE, INDEX_TABLE)
        for snapshot in snapshots.history(spark, f"{folder}/{table}")
    }
    return {
        name: metadata_by_stage[name] for name in STAGES if name in metadata_by_stage
    }


def _run_stage(stage: _Stage, rows: DataFrame, folder: str, metadata: dict) -> dict:
    with snapshots.publishing() as publication:
        snapshot = publication.write(stage.transform(rows), f"{folder}/{stage.table}")
        written_df = snapshot.read().dropna(subset=stage.product)
        snapshot.facts.update(
            metadata, rows_read=rows.count(), rows_written=written_df.count()
        )
    return snapshot.facts
