"""Table readers that validate the schema before any processing starts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webindex import schemas
from webindex.errors import LocationError, SchemaError
from webindex.sources import snapshots
from webindex.sources.files import Location


def validate_schema(
    actual: StructType, expected: StructType, path: str, optional: Collection[str] = ()
) -> None:
    """Raise on missing or mistyped columns, which Spark would read as nulls or fail on later."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    errors = []
    for column in expected:
        expected_type = column.dataType.simpleString()
        if column.name not in actual_types and column.name not in optional:
            errors.append(f"column {column.name} is missing")
        elif actual_types.get(column.name, expected_type) != expected_type:
            errors.append(
                f"column {column.name} is {actual_types[column.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns in ``schema`` from a published table, Parquet directory or Parquet file.

    Columns listed in ``optional`` are read as null if the table lacks them.
    """
    snapshot = snapshots.latest(spark, path)
    if snapshot and snapshot.facts.get("partial"):
        raise LocationError(
            f"{path} is the working table of a stream; read that job's result"
        )
    if snapshot:
        data_path = snapshot.path
        actual_schema = snapshot.schema
    elif snapshots.has_non_snapshot_data(Location(spark, path)):
        data_path = path
        actual_schema = spark.read.parquet(path).schema
    else:
        raise LocationError(f"there is no finished table at {path}")
    validate_schema(actual_schema, schema, path, optional)
    return spark.read.schema(schema).parquet(data_path)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*columns)


def get_table_version(spark: SparkSession, path: str) -> str:
    """Return a version ID for the table: its latest snapshot path or a hash of its file listing."""
    if snapshot := snapshots.latest(spark, path):
        return snapshot.path
    if not snapshots.has_non_snapshot_data(Location(spark, path)):
        raise LocationError(f"there is no finished table at {path}")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"files {digest}"


def scan_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Read the crawl table."""
    return read_table(spark, path, schemas.CRAWL_SCHEMA)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages table. ``rank`` and ``keyword`` are null until their jobs have run."""
    return read_table(spark, path, schemas.PAGES_SCHEMA, optional=("rank", "keyword"))


def scan_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the keyword index, one row per posting."""
    return read_table(spark, path, schemas.INDEX_SCHEMA)


def scan_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide-column table dump, one row per cell version."""
    return read_table(spark, path, schemas.CELLS_SCHEMA)
