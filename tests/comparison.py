"""Run reference SQL with DuckDB, and compare tables regardless of row order."""

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from cohortwise.queries import plain_sql


def run_sql(
    data_dir: str, query: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run a query over the Parquet tables in ``data_dir``. ``filters`` maps table names to SQL predicates."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            condition = (filters or {}).get(path.stem, "true")
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}' WHERE {condition}"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(
    data_dir: str, name: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run the named reference SQL query."""
    return run_sql(data_dir, plain_sql.build_statement(name), filters)


def index_by_customer(table: pa.Table) -> pd.DataFrame:
    """Convert the table to a pandas DataFrame indexed and sorted by customer ID."""
    return (
        table.to_pandas().set_index("customer_id", verify_integrity=True).sort_index()
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name
