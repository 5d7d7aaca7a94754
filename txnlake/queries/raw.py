"""Queries that build raw tables by CSV ingestion, type casting, upsampling and sampling."""

import contextlib
import math

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import cleaning, expansion
from txnlake.operators.numbering import index_by_key
from txnlake.plans import raw, silver
from txnlake.queries.workspace import RAW, SILVER, TEXT_DELIVERY, Workspace, read_input
from txnlake.schema import TRANSACTION_ID
from txnlake.sources.batches import BATCH_ID, Batch
from txnlake.sources.csv import read_transactions_csv

GROWTH_FACTOR = 5
BATCHES = 10


class SimulatedFailure(Exception):
    """Failure injected between a write and its commit to exercise restart recovery."""


def sample_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV sample as typed rows, quarantining malformed lines."""
    workspace = Workspace(spark, data_dir)
    raw.load_csv(
        spark,
        workspace.csv_sample(),
        workspace.path("typed"),
        workspace.path("quarantine"),
    )
    return workspace.read("typed")


SAMPLE_CSV_LOAD_SQL = r"""
WITH split AS (
    SELECT list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS f
    FROM sample_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,){11}')
), valid AS (
    SELECT f FROM split
    WHERE len(list_filter([f[1], f[10], f[11]], lambda v: v IS NOT NULL AND NOT (
            regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INTEGER) IS NOT NULL))) = 0
      AND len(list_filter([f[3], f[5], f[6], f[8], f[9]], lambda v:
            NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
)
SELECT try_cast(f[1] AS INTEGER) AS step, f[2] AS type, try_cast(f[3] AS DOUBLE) AS amount,
       f[4] AS nameorig, try_cast(f[5] AS DOUBLE) AS oldbalanceorg,
       try_cast(f[6] AS DOUBLE) AS newbalanceorig, f[7] AS namedest,
       try_cast(f[8] AS DOUBLE) AS oldbalancedest, try_cast(f[9] AS DOUBLE) AS newbalancedest,
       try_cast(f[10] AS INTEGER) AS isfraud, try_cast(f[11] AS INTEGER) AS isflaggedfraud
FROM valid
"""


def sample_expand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample the CSV sample 5x in ten batches, with provenance columns on each row."""
    workspace = Workspace(spark, data_dir)
    sample_path = workspace.csv_sample()
    row_count, batch_size = expansion_size(spark, sample_path)
    raw.expand_sample(
        spark,
        sample_path,
        workspace.path("raw"),
        row_count,
        batch_size,
        provenance=True,
    )
    return _batch_id_first(workspace.read("raw"))


def expansion_size(
    spark: SparkSession, sample_path: str, batches: int = BATCHES
) -> tuple[int, int]:
    """Return the target row count and batch size for 5x upsampling."""
    row_count = GROWTH_FACTOR * read_transactions_csv(spark, sample_path).rows.count()
    return row_count, _batch_size(row_count, batches)


def resumable_batch_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw table in ten batches, fail between a write and its commit, then resume."""
    workspace = Workspace(spark, data_dir)
    copy_args = (
        spark,
        workspace.input_path(RAW),
        workspace.path("copy"),
        _batch_size(workspace.input(RAW).count()),
    )

    def fail_on_fourth_batch(batch: Batch) -> None:
        if batch.number == 3:
            raise SimulatedFailure

    with contextlib.suppress(SimulatedFailure):
        raw.copy_in_batches(*copy_args, after_write=fail_on_fourth_batch)
    raw.copy_in_batches(*copy_args)
    return _batch_id_first(workspace.read("copy"))


def cast_text_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string-typed input to the raw schema and count the cast failures in each row."""
    return cleaning.cast_and_count_failures(read_input(spark, data_dir, TEXT_DELIVERY))


CAST_TEXT_DELIVERY_SQL = r"""
WITH trimmed AS (
    SELECT type, nameorig, namedest, list_transform(
        [step, isfraud, isflaggedfraud,
         amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest],
        lambda v: regexp_replace(v, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS texts
    FROM text_transactions
), parsed AS (
    SELECT *,
        list_transform(texts[1:3], lambda v:
            try_cast(regexp_extract(v, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS i,
        list_transform(texts[4:8], lambda v: CASE WHEN regexp_full_match(
            v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
            THEN try_cast(v AS DOUBLE) END) AS d
    FROM trimmed
)
SELECT i[1] AS step, type, d[1] AS amount, nameorig, d[2] AS oldbalanceorg, d[3] AS newbalanceorig,
       namedest, d[4] AS oldbalancedest, d[5] AS newbalancedest, i[2] AS isfraud,
       i[3] AS isflaggedfraud,
       CAST(list_count(texts) - list_count(i) - list_count(d) AS INTEGER) AS unreadable_fields
FROM parsed
"""


def resample_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample Silver uniformly with replacement to exactly half its row count, rounded up."""
    silver_df = read_input(spark, data_dir, SILVER).select(
        TRANSACTION_ID, "step", "type", "amount"
    )
    population = index_by_key(silver_df, TRANSACTION_ID)
    return expansion.resample(population, range(math.ceil(population.count / 2)))


def inject_account_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew Silver's sender key by reassigning 30% of rows to five hot accounts."""
    skewed_df = expansion.inject_account_skew(
        read_input(spark, data_dir, SILVER), 0.3, hot_accounts=5
    )
    return skewed_df.select(TRANSACTION_ID, "original_nameorig", "nameorig", "moved")


def account_dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a development sample with the full history of 10% of Silver's senders."""
    workspace = Workspace(spark, data_dir)
    silver.cut_dev_sample(
        spark, workspace.input_path(SILVER), workspace.path("sample"), share=0.1
    )
    return workspace.read("sample")


def _batch_id_first(df: DataFrame) -> DataFrame:
    return df.select(BATCH_ID, *df.drop(BATCH_ID).columns)


def _batch_size(row_count: int, batches: int = BATCHES) -> int:
    return max(1, math.ceil(row_count / batches))
