"""Helpers for comparing results with reference SQL and inspecting query plans."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdfast.settings import BROADCAST_BYTES_KEY, SEGMENT_ROWS_KEY

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(tables_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over a directory of Parquet tables; return the Spark dtypes and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        result = conn.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        dtypes = list(zip(result.columns, spark_types))
        return dtypes, result.fetchall()


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order."""
    expected_dtypes, expected = run_sql(tables_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        (tuple(a), tuple(e)) for a, e in zip(actual, expected) if not _is_close(a, e)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_once(
    owner: type, method: str, on_call: int, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after a method's nth call and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("injected stop")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="injected stop"
    ):
        yield


def area_under_roc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2)


def large_table_settings(segment_rows: int) -> dict[str, int]:
    """Return settings that force small tables through the code paths for large, skewed tables."""
    return {
        SEGMENT_ROWS_KEY: segment_rows,
        BROADCAST_BYTES_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
