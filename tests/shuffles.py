"""Helpers for collecting shuffle metrics from a job's writes. All transactions are synthetic."""

import contextlib
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import bronze_rows


def transactions(spark, sender_ids, **overrides):
    """Build one Bronze row per numeric sender ID, spread over three days."""
    return bronze_rows(
        spark, *({"nameorig": f"C{n}", "step": n % 72, **overrides} for n in sender_ids)
    )


@contextlib.contextmanager
def shuffled_by_writes():
    """Count the ``rows`` and compressed ``bytes`` shuffled by all writes in the ``with`` block."""
    shuffle_metrics = Counter()

    def with_metrics(write):
        def measure_and_write(writer, *args, **kwargs):
            execution = writer._df.select("*")._jdf.queryExecution()
            execution.toRdd().count()
            for exchange in _find_exchanges(execution.executedPlan()):
                shuffle_metrics["rows"] += (
                    exchange.metrics().apply("shuffleRecordsWritten").value()
                )
                shuffle_metrics["bytes"] += (
                    exchange.metrics().apply("shuffleBytesWritten").value()
                )
            write(writer, *args, **kwargs)

        return measure_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_metrics(getattr(DataFrameWriter, name))
            )
        yield shuffle_metrics


def _find_exchanges(node):
    if node.nodeName() == "Exchange":
        yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from _find_exchanges(child)
