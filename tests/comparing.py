"""Helpers for comparing Spark results with reference SQL run on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.definitions import load_sql_definition
from tillhouse.sources.schemas import SCHEMAS


def run_sql_query(
    query: str, source_dir: str, **extra_tables: DataFrame | pa.Table
) -> pa.Table:
    """Run a DuckDB query over the tables in a source directory and any extra named tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        for name, data in extra_tables.items():
            connection.register(name, to_arrow(data))
        return pa.table(connection.sql(query))


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-floating-point columns with nulls last."""
    table = to_arrow(data)
    sort_key_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is None, row[index]) for index in sort_key_indices
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_definition(
    actual: DataFrame | pa.Table, name: str, source_dir: str
) -> None:
    assert_same_rows(actual, run_sql_query(load_sql_definition(name), source_dir))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
