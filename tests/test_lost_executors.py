"""Test that jobs return the same results when shuffle output and cached blocks are lost mid-run."""

import contextlib
import threading

import pytest

from tests.support import assert_same_rows, run_queries
from txnlake.queries import fraud_model, layers, network, raw

# One job each for random sampling, caching, iteration and merging.
QUERIES = [
    raw.sample_expand_job,
    fraud_model.fraud_forest_train_job,
    network.money_flow_rank,
    layers.silver_merge_job,
]

EXECUTOR_LOSS_INTERVAL_SECONDS = 1.5


@contextlib.contextmanager
def losing_executors(spark):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    stop_event = threading.Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_executor_state():
        while not stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.fixture(scope="module")
def runs(spark, small_dir):
    baseline = run_queries(spark, small_dir, QUERIES)
    with losing_executors(spark):
        return run_queries(spark, small_dir, QUERIES), baseline


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_matches_baseline_after_executor_loss(runs, query):
    assert_same_rows(*(run[query].result() for run in runs))
