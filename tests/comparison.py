"""Compare Spark results with rows from DuckDB or plain Python, ignoring row order."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from aislerank.definitions import prepend_dependency_ctes
from aislerank.sources.schemas import RAW_TABLE_SCHEMAS

INPUT_TABLES = [
    *RAW_TABLE_SCHEMAS,
    "serve_log",
    "explanation_cache",
    "ranker_terms",
    "writer_replies",
]


def run_sql(
    data_dir: str, query: str, rewrite: Callable[[str], str] = str
) -> list[dict]:
    """Run a DuckDB query against the input tables and the library's CTEs, and return its rows.

    `rewrite` transforms the full SQL, including the CTEs, before execution, e.g. to change dates.
    """
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        result = conn.sql(rewrite(prepend_dependency_ctes(query)))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match on the expected columns, with a tolerance of 1e-9 for floats."""
    if isinstance(actual, DataFrame):
        actual = [row.asDict(recursive=True) for row in actual.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return

    columns = list(expected[0])
    float_columns = [
        c
        for c in columns
        if any(isinstance(row[c], float) for row in actual + expected)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(row[column]) for column in columns if column not in float_columns
        ]
        return exact_values, [round(row[column] or 0, 6) for column in float_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for column in columns:
            a, b = actual_row[column], expected_row[column]
            if column in float_columns and a is not None and b is not None:
                is_match = math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            else:
                is_match = a == b
            assert (
                is_match
            ), f"{column} is {a!r}, expected {b!r}\n{actual_row}\n{expected_row}"
