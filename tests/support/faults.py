"""Stopping jobs at chosen points, and watching what they send, read and shuffle."""

from collections import Counter
from contextlib import contextmanager, suppress
from itertools import count
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    """Stands for the end of the process."""


@contextmanager
def stopping_after(writes: int):
    """Let the block finish this many writes, of any table or queue, and stop it right after the last."""
    done = count(1)

    def interrupted(write):
        def write_and_count(*args, **options):
            write(*args, **options)
            if next(done) == writes:
                raise Stopped

        return write_and_count

    replaced = {
        name: interrupted(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **replaced), suppress(Stopped):
        try:
            yield
        except StreamingQueryException as error:
            raise Stopped if Stopped.__name__ in str(error) else error from None
        raise AssertionError(f"the job made fewer than {writes} writes")


def track_calls(sender) -> Counter:
    """Count from now on how often ``sender`` hands each call to its endpoint."""
    endpoint, sent = sender.endpoint, Counter()

    def post(calls, body, form):
        sent.update(map(tuple, calls.select(*form.key).collect()))
        return endpoint.post(calls, body, form)

    sender.endpoint = SimpleNamespace(post=post, chunk_size=endpoint.chunk_size)
    return sent


def count_shuffled_rows(spark, action) -> int:
    """How many rows the tasks of a local session write to shuffles while ``action`` runs."""
    return _measure_metric_delta(spark, "shuffleRecordsWritten", action)


def count_input_rows(spark, action) -> int:
    """How many rows the tasks of a local session read from tables while ``action`` runs."""
    return _measure_metric_delta(spark, "recordsRead", action)


def _measure_metric_delta(spark, metric: str, action) -> int:
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    counter = executor.metricRegistry().counter(metric)
    before = counter.getCount()
    action()
    return counter.getCount() - before
