"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayline.sources.tables import SCHEMAS
from wayline.statements import get_statement

# Results have microsecond or micrometre precision, and boundary values may round either way.
ABSOLUTE, RELATIVE = 2e-6, 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that `result_df` matches the named SQL statement's output on `data_dir`, which must be non-empty."""
    expected = (
        connect_duckdb(data_dir).sql(get_statement(statement_name)).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(result_df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            # Areas need a wider tolerance: a micrometre of boundary error changes a square kilometre by 0.001 m^2.
            atol = ABSOLUTE * (1000 if field.name == "area_m2" else 1)
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                RELATIVE,
                atol,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"{field.name} differs"


def _normalize_table(table: pa.Table) -> pa.Table:
    tz_naive_fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    table = table.cast(pa.schema(tz_naive_fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
