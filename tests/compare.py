"""Order-insensitive assertions on result rows, with floating-point tolerance."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from webindex.queries.inputs import TABLE_SCHEMAS, get_table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    _assert_rows_equal(collect_rows(df), expected, tolerance)


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert _type_signature(pa.struct(actual.schema)) == _type_signature(
        pa.struct(expected.schema)
    )
    _assert_rows_equal(_to_tuples(actual), _to_tuples(expected), 1e-9)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in table.columns))
    )


def _type_signature(dtype: pa.DataType):
    """Return field names and types, ignoring nullability, which differs between the engines."""
    if pa.types.is_struct(dtype):
        return [(field.name, _type_signature(field.type)) for field in dtype]
    return (
        [_type_signature(dtype.value_type)] if pa.types.is_list(dtype) else str(dtype)
    )


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if isinstance(value, str | bytes | int)
    ]
    return exact_values, [
        str(value) for value in row if not isinstance(value, dict | list)
    ]


def _assert_rows_equal(actual, expected, tolerance: float) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r:.700}, expected {expected_row!r:.700}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-14
        )
    if isinstance(actual, tuple):
        return all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return actual == expected
