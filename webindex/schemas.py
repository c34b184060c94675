"""Table schemas and crawler status codes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUS_FETCHED = 2
STATUS_GONE = 3
REDIRECT_STATUSES = (4, 5)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
LINK_MAP = MapType(STRING, STRING)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CRAWL_SCHEMA = build_schema(
    row_key=STRING,
    base_url=STRING,
    status=INT,
    title=STRING,
    content=STRING,
    outlinks=LINK_MAP,
    inlinks=LINK_MAP,
)

PAGES_SCHEMA = build_schema(
    url=STRING,
    title=STRING,
    content=STRING,
    out_degree=INT,
    in_degree=INT,
    outlinks=LINK_MAP,
    inlinks=LINK_MAP,
    rank=DOUBLE,
    keyword=STRING,
)

INDEX_SCHEMA = build_schema(keyword=STRING, url=STRING, rank=DOUBLE, content=STRING)

RANKS_SCHEMA = build_schema(url=STRING, rank=DOUBLE)

CELLS_SCHEMA = build_schema(
    row_key=STRING, family=STRING, qualifier=STRING, value=BINARY, written_at=TIMESTAMP
)

FETCH_LOG_SCHEMA = build_schema(
    fetch_id=LONG,
    base_url=STRING,
    status=INT,
    title=STRING,
    content=STRING,
    outlinks=LINK_MAP,
    inlinks=LINK_MAP,
    fetched_at=TIMESTAMP,
    logged_at=TIMESTAMP,
)

SEARCH_LOG_SCHEMA = build_schema(search_id=LONG, phrase=STRING, searched_at=TIMESTAMP)

START_URLS_SCHEMA = build_schema(url=STRING, topic=STRING)

PAGE_REVIEWS_SCHEMA = build_schema(
    review_id=LONG, url=STRING, topic=STRING, is_spam=BooleanType()
)

JUDGMENTS_SCHEMA = build_schema(judgment_id=LONG, phrase=STRING, url=STRING, grade=INT)
