"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_reference_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            # Parquet statistics exclude NaN, so DuckDB must be told not to rely on them.
            scan = f"read_parquet('{table_path}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match; floating-point values may differ by ``tolerance``."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column, expected_column = actual[name], expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"{name} is null in different rows"
            np.testing.assert_allclose(
                actual_column.drop_null(),
                expected_column.drop_null(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                i
                for i in range(len(actual_column))
                if actual_column[i] != expected_column[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
