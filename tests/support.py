"""Shared test helpers for building small tables and comparing results."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.schemas import INPUTS
from plumeline.sources.table import Table


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-01-15 for time-only values such as ``"10:20"``."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-15 {text}")


def reading(
    ts,
    value=1.0,
    status="Good",
    *,
    tag="S.SO2",
    plant="North",
    type="Emission",
    run=None,
) -> tuple:
    ts, run = (parse_ts(time) if isinstance(time, str) else time for time in (ts, run))
    return (
        ts,
        plant,
        type,
        tag,
        None if value is None else float(value),
        status,
        run or ts or parse_ts("00:00"),
    )


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUTS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point rounding."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns + float_columns:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_columns:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches
            | pc.not_equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )[:3]
        assert not len(mismatches), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )


def list_data_files(table: Table) -> set[str]:
    """Return the table's data file paths. Spark file names are unique, so an unchanged set means no rewrites."""
    return {str(file) for file in Path(table.location.path).rglob("part-*")}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    raise Stopped("made-up stop")
