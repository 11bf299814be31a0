"""Ways to have a costly expression evaluated only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, transform


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return get(transform(array(value), lambda bound: use(bound)), 0)


def evaluate_once(value: Column) -> Column:
    """``value`` as a top-level column that later filters read instead of computing it again.

    Catalyst pushes a filter below a projection by copying the projected expression into it, which
    for a parsed document means one more parse per condition. It pushes nothing below a generator.
    """
    return explode(array(value))


def all_once(rows: DataFrame) -> DataFrame:
    """The same rows, with every column computed ``once``. None can be pruned afterwards, so select them first."""
    return rows.selectExpr("inline(array(struct(*)))")
