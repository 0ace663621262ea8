"""Helpers for comparing results and building small test tables."""

import json
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gridspark.sources import tables

INPUT_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.Table)
]
ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(table.path(data_dir))
            files = path / "**" / "*.parquet" if path.is_dir() else path
            columns = ", ".join(table.columns)
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT {columns} FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [_base_type_name(field) for field in actual.schema] == [
        _base_type_name(field) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_columns = [
        field.name
        for field in actual.schema
        if _base_type_name(field) not in ("double", "list")
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if _base_type_name(field) == "double":
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"values differ in {field.name}"


def _base_type_name(field: pa.Field) -> str:
    return str(field.type).partition("<")[0].partition(", tz")[0]


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def collect_single_row(df) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def as_arrow(table: tables.Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark, table: tables.Table, rows: list[tuple]):
    return spark.createDataFrame(as_arrow(table, rows))


def append_file(data_dir, table: tables.Table, rows: list[tuple] | pa.Table) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    path = Path(table.path(data_dir))
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else as_arrow(table, rows)
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_tables(data_dir, **rows: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        append_file(data_dir, table, rows.pop(table.name, []))
    assert not rows, f"no such tables: {list(rows)}"
    return str(data_dir)


def make_response(
    response_id: int,
    dataset: str,
    body: dict | str | None,
    fetched: str = "2025-11-15T20:45",
    window: tuple[str, str] = ("2025-09-01", "2025-12-01"),
    status: int | None = 200,
    location: str | None = None,
) -> tuple:
    """Build one ``feed_responses`` row."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return response_id, dataset, location, *map(utc, window), utc(fetched), status, text


def files_by_partition(data_dir, table: tables.Table) -> dict[str, set[str]]:
    """Return a table's data file names by partition. The names change whenever a partition is rewritten."""
    partitions = Path(table.path(data_dir)).glob(f"{tables.PARTITION_COLUMN}=*")
    return {
        p.name.partition("=")[2]: {file.name for file in p.glob("*.parquet")}
        for p in partitions
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stopped
