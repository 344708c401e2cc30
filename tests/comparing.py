"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def assert_estimates_close(
    actual: DataFrame, expected: pa.Table, column: str, tolerance: float
) -> None:
    """Assert that rows match, allowing estimation error in ``column``, which must be last.

    Each estimate may differ by the relative ``tolerance`` or by 2, whichever is larger.
    """
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.drop_columns(column), expected.drop_columns(column))
    estimates = actual[column].to_numpy()
    exact_values = expected[column].to_numpy()
    assert np.all(
        np.abs(estimates - exact_values) <= np.maximum(exact_values * tolerance, 2)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_operator_input_plan(df: DataFrame, operator: str) -> str:
    """Return the physical plan subtrees below every operator with the given name."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    input_nodes, operator_depth = [], None
    for line in output.getvalue().splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if operator_depth is not None and depth > operator_depth:
            input_nodes.append(node)
        else:
            operator_depth = depth if node.startswith(operator) else None
    return "\n".join(input_nodes)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
