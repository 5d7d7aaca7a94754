"""Helpers for building test tables and comparing results. Accounts and amounts are synthetic."""

import contextlib
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from txnlake.operators import numbering, running, skew
from txnlake.schema import BRONZE_SCHEMA, DAY_BUCKET, RAW_SCHEMA, SILVER_SCHEMA

NAN = float("nan")


def april_timestamp(day, hour=0):
    return datetime(2024, 4, day, hour, tzinfo=UTC)


DEFAULT_ROW = {
    "step": 1,
    "type": "PAYMENT",
    "amount": 100.0,
    "nameorig": "C1",
    "oldbalanceorg": 500.0,
    "newbalanceorig": 400.0,
    "namedest": "M1",
    "oldbalancedest": 0.0,
    "newbalancedest": 100.0,
    "isfraud": 0,
    "isflaggedfraud": 0,
    "ingest_timestamp": april_timestamp(1),
    "source_file": "landing/first",
}


def make_df(spark, schema, rows):
    """Build a DataFrame with one row per dict, filling missing fields from ``DEFAULT_ROW``."""
    data = [
        {**DEFAULT_ROW, "transaction_id": f"t{n}", **row} for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(data, to_arrow_schema(schema)))


def raw_rows(spark, *rows):
    return make_df(spark, RAW_SCHEMA, rows)


def bronze_rows(spark, *rows):
    return make_df(spark, BRONZE_SCHEMA, rows)


def silver_rows(spark, *rows):
    """Build a Silver DataFrame. Transaction IDs default to t0, t1 and so on."""
    return make_df(spark, SILVER_SCHEMA, rows)


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def stored(rows: DataFrame, path):
    rows.write.parquet(path)
    return path


def list_data_files(path):
    """Map each Parquet file under ``path`` to its modification time."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def list_partition_files(path):
    """Return the data files visible to readers of a table partitioned by day."""
    return set(Path(path).glob(f"{DAY_BUCKET}=*/*.parquet"))


def get_partition_days(files):
    return sorted({file.parent.name.removeprefix(f"{DAY_BUCKET}=") for file in files})


@contextlib.contextmanager
def unreadable_day(path, day):
    """Temporarily corrupt a day partition's files so that any attempt to read them fails."""
    contents = {
        file: file.read_bytes()
        for file in list_data_files(f"{path}/{DAY_BUCKET}={day}")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def run_queries(spark, data_dir, queries):
    """Return an Arrow table future per query. Concurrency hides job latency on small data."""

    def run(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(run, query) for query in queries}


@contextlib.contextmanager
def large_table_paths(spark):
    """Force large-table code paths: disable broadcasts and lower hot-key and range thresholds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_ROWS", 0)
        patch.setattr(skew, "ROWS_PER_SLICE", 3)
        patch.setattr(running, "ROWS_PER_RANGE", 7)
        patch.setattr(numbering, "COPIES_PER_CHUNK", 5)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def records(rows: DataFrame):
    return rows.toArrow().to_pylist()


def read_input_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_complete_records(data_dir, table_name):
    """Return input rows with a non-null sender, type and amount, excluding NaN amounts."""
    rows = read_input_records(data_dir, table_name)
    non_null_rows = (
        row for row in rows if None not in (row["nameorig"], row["type"], row["amount"])
    )
    return [row for row in non_null_rows if not math.isnan(row["amount"])]


def values(rows: DataFrame, *columns):
    """Collect columns as sorted tuples, or a single column as a sorted list. Nulls sort first."""
    sorted_rows = sorted(
        (tuple(record.values()) for record in records(rows.select(*columns))),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def to_multiset(rows, columns):
    """Count each combination of values in ``columns``, treating NaNs as equal."""
    return Counter(tuple(_normalize_nan(row[name]) for name in columns) for row in rows)


def _normalize_nan(value):
    return ("NaN",) if isinstance(value, float) and math.isnan(value) else value


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]

    def sort_key(row):
        rounded = [
            "" if row[name] is None else f"{row[name] + 0.0:.7e}"
            for name in double_cols
        ]
        return [(row[name] is None, str(row[name])) for name in exact_cols], rounded

    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=sort_key) for table in (actual, expected))
    ):
        assert [actual_row[name] for name in exact_cols] == [
            expected_row[name] for name in exact_cols
        ]
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in double_cols
        ), (actual_row, expected_row)


def _is_close(actual, expected):
    if actual is None or expected is None or math.isnan(expected):
        return _normalize_nan(actual) == _normalize_nan(expected)
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)


def pairwise_auc(rows, score_col="fraud_probability"):
    """Compute ROC AUC by comparing every fraud score with every non-fraud score."""
    positive_scores = [row[score_col] for row in rows if row["isfraud"] == 1]
    negative_scores = [row[score_col] for row in rows if row["isfraud"] == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def get_physical_plan(rows: DataFrame):
    return rows._jdf.queryExecution().executedPlan().toString()
