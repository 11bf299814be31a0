"""Array expressions that Spark lacks, composed from built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)

from leadflow.functions.evaluation import bind


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, which doubles the stride on each pass. This takes O(n log n) steps, whereas
    appending to an array in a fold would take O(n^2).
    """

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, index: value + coalesce(get(acc, index - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        max_exponent = floor(log2(size(values) + 1)).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, add_shifted)

    return bind(numbers.cast("array<int>"), scan)
