"""Validate fetch log rows and derive the version history of each page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webindex import schemas
from webindex.functions.text import fingerprint, or_empty
from webindex.operators.clean import filter_fetched, rekey_by_url
from webindex.operators.skew import with_window_columns, skew_join
from webindex.sources.scratch import checkpoint

FETCH_ORDER = ("fetched_at", "fetch_id")

# ``before`` is the total fetch count of all earlier versions of the URL.
VERSIONS_SCHEMA = schemas.build_schema(
    url=schemas.STRING,
    version=schemas.INT,
    title=schemas.STRING,
    fetches=schemas.LONG,
    valid_from=schemas.TIMESTAMP,
    valid_to=schemas.TIMESTAMP,
    digest=schemas.BINARY,
    before=schemas.LONG,
)


def filter_valid_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return successful fetches with a ``url`` and a timestamp. Duplicate deliveries are kept."""
    return rekey_by_url(filter_fetched(fetch_log)).filter(
        F.col("fetched_at").isNotNull()
    )


def filter_invalid_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return successful fetches that are missing a URL or a timestamp."""
    return filter_fetched(fetch_log).filter(
        (or_empty("base_url") == "") | F.col("fetched_at").isNull()
    )


def fingerprint_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return valid fetches with their title and a ``digest`` of their content."""
    title = or_empty("title").alias("title")
    digest = fingerprint("content").alias("digest")
    return filter_valid_fetches(fetch_log).select("url", *FETCH_ORDER, title, digest)


def compute_version_updates(
    new_fetches: DataFrame, existing_fetches: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the versions that ``new_fetches`` add or change, as :data:`VERSIONS_SCHEMA` rows.

    A version is a run of a URL's consecutive distinct fetches with the same title and content. Each
    URL is recomputed only from its earliest new fetch onward: ``existing_fetches`` from that time
    on are replayed, and the row of ``versions`` that was active then summarizes the prior history.
    """
    cutoffs = new_fetches.groupBy("url").agg(F.min("fetched_at").alias("since"))
    replayed_fetches = (
        skew_join(existing_fetches, cutoffs, "url")
        .filter("fetched_at >= since")
        .select(new_fetches.columns)
    )
    prior_version = F.when(
        F.col("valid_from") < F.col("since"), F.struct(*VERSIONS_SCHEMA.names[1:])
    )
    active_versions = (
        skew_join(versions, cutoffs, "url")
        .groupBy("url")
        .agg(
            F.max(prior_version).alias("held"),
            F.max(F.col("before") + F.col("fetches")).alias("total"),
        )
        .filter("held IS NOT NULL")
        .join(replayed_fetches.groupBy("url").count(), "url", "left")
    )
    weight = F.col("total") - F.zeroifnull("count") - F.col("held.before")
    active_versions = checkpoint(
        active_versions.select("url", "held.*", weight.alias("weight"))
    )
    seed_fetches = active_versions.selectExpr(
        "url", "valid_from fetched_at", "title", "digest", "weight"
    )
    distinct_fetches = (
        replayed_fetches.union(new_fetches).distinct().withColumn("weight", F.lit(1))
    )
    recomputed_versions = _collapse_into_versions(
        distinct_fetches.unionByName(seed_fetches, allowMissingColumns=True)
    )
    offsets = active_versions.selectExpr(
        "url", "version - 1 past_versions", "before past_fetches"
    )
    renumbered_columns = {
        "version": (F.col("version") + F.zeroifnull("past_versions")).cast("int"),
        "before": F.col("before") + F.zeroifnull("past_fetches"),
    }
    return (
        skew_join(recomputed_versions, offsets, "url", "left")
        .withColumns(renumbered_columns)
        .select(VERSIONS_SCHEMA.names)
    )


def _collapse_into_versions(fingerprints: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged fetches into versions, counting each row ``weight`` times."""
    fetches = with_window_columns(
        fingerprints, "url", FETCH_ORDER, ["weight"], ["title", "digest"]
    )
    is_unchanged = (F.col("title") == F.col("previous_title")) & (
        F.col("digest") == F.col("previous_digest")
    )
    version_starts = fetches.filter((F.col("position") == 1) | ~is_unchanged).select(
        "url",
        "title",
        "digest",
        "total_weight",
        F.col("fetched_at").alias("valid_from"),
        (F.col("running_weight") - F.col("weight")).alias("before"),
    )
    # Sort newest first so that the previous row holds the next version.
    versions = with_window_columns(
        version_starts, "url", [F.desc("before")], previous=["before", "valid_from"]
    )
    return versions.withColumns(
        {
            "version": F.col("group_size") - F.col("position") + 1,
            "fetches": F.coalesce("previous_before", "total_weight") - F.col("before"),
            "valid_to": F.col("previous_valid_from"),
        }
    )
