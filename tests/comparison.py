"""Helpers for comparing a Spark result with its reference SQL or with another result."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.definitions import sql_definition
from hazeline.schemas import TABLE_SCHEMAS
from hazeline.sources.dataset import table_path


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in tables:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against a dataset."""
    return run_sql(sql_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n"
            f"{expected.take(mismatches[:2]).to_pylist()}"
        )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(pc.add(column, np.pi), 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
        )
        return nulls_match & is_close
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
