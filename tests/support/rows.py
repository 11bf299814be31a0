"""Helpers for comparing query results regardless of row order."""

from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that ``df`` matches ``expected`` on the columns of ``df``, ignoring order but counting duplicates."""
    assert_same(collect_rows(df), expected, df.columns)


def assert_same(actual: list[dict], expected: list[dict], columns: list[str]) -> None:
    actual_counts, expected_counts = (
        Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"{columns}\nunexpected: {_format_sample(unexpected)}\nmissing: {_format_sample(missing)}"


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return repr(value) if isinstance(value, list | dict) else value


def _format_sample(rows: list) -> str:
    return f"{len(rows)}, such as {str(sorted(rows, key=repr)[:3])[:900]}"


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("position", column_fn(df.value)).collect())
    ]
