"""Helpers for comparing Spark results with expected rows, and plans with their reference SQL."""

import importlib
import inspect
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.schemas import TABLE_SCHEMAS

PLAN_MODULES = (
    "loading",
    "logs",
    "reading",
    "analytics",
    "monitoring",
    "forecasting",
    "live",
)


def _collect_plans_and_sql():
    plans, statements = {}, {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"wattlake.plans.{module_name}")
        sql_module = importlib.import_module(f"wattlake.plans.{module_name}_sql")
        for name, plan in inspect.getmembers(module, inspect.isfunction):
            is_public = plan.__module__ == module.__name__ and not name.startswith("_")
            if is_public and plan.__annotations__["return"] is DataFrame:
                plans[name] = plan
                if hasattr(sql_module, name.upper()):
                    statements[name] = getattr(sql_module, name.upper())
    return plans, statements


PLANS, STATEMENTS = _collect_plans_and_sql()


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC, regardless of the system or session time zone."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return _to_tuples(_normalize_timestamps(df.select(*columns or ["*"]).toArrow()))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df: DataFrame):
    return _normalize_timestamps(df.toArrow()).to_pandas()


def _as_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        return collect_rows(rows)
    return _to_tuples(rows) if isinstance(rows, pa.Table) else list(rows)


def _values_match(actual, expected, tolerance) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = _as_rows(actual)
    expected = _as_rows(expected)

    def sort_key(row):
        exact_values = [
            str(v) for v in row if v is not None and not isinstance(v, float)
        ]
        return exact_values, [v for v in row if isinstance(v, float)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        matches = (
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return _normalize_timestamps(conn.sql(sql).to_arrow_table())


def assert_plan_matches_sql(spark, data_dir, name: str) -> int:
    """Assert that a plan and its SQL give the same columns, types and rows; return the row count."""
    actual = _normalize_timestamps(PLANS[name](spark, str(data_dir)).toArrow())
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows
