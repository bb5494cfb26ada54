"""Compare a job's output with the result of its reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse import sql_definitions

INPUT_TABLES = (
    "pos_lines",
    "pos_feed",
    "pos_exports",
    "store_regions",
    "field_dictionary",
)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table)
        return conn.sql(sql_definitions.build_statement(name)).to_arrow_table()


def assert_matches_reference(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_reference_sql(name, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats have a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in key_indices]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
