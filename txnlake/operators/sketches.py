"""Sketch-based approximate aggregations that shuffle fixed-size sketches instead of rows."""

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from txnlake.functions.clock import day_bucket
from txnlake.functions.keys import concat_key_fields
from txnlake.functions.predicates import has_step
from txnlake.operators.accounts import SIDES
from txnlake.operators.cleaning import cast_types, drop_incomplete
from txnlake.schema import DAY_BUCKET, SOURCE_FILE

# 2^15 registers give a standard error of about 0.6% in 32 KB.
HLL_PRECISION = 15

# A KLL sketch of this size has a normalized rank error of about 0.01%.
QUANTILE_SKETCH_SIZE = 32_768
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HOT_ACCOUNT_SHARE = 0.005

# Top-k sketches of this size undercount an account by less than a third of the hot threshold.
_LISTED_PER_SHARE = 5
_TRACKED_PER_LISTED = 10

# Sketches are merged in two stages: within groups of this many scan tasks, then across groups.
SCAN_TASKS_PER_MERGE = 1_000


def daily_sender_sketches(df: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``senders`` per day. Store the result to merge days later."""
    dated_df = df.where(has_step()).withColumn(DAY_BUCKET, day_bucket())
    sketches_df = _summarise(
        dated_df, [DAY_BUCKET], _distinct_sketch(col("nameorig")), hll_union_agg
    )
    return sketches_df.toDF(DAY_BUCKET, "transaction_count", "senders")


def active_senders(sketches_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct senders per day and over the ``window_days`` days ending on that day."""
    is_current_day = col("age") == 0
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy((col(DAY_BUCKET) + col("age")).alias(DAY_BUCKET))
        .agg(
            F.max(when(is_current_day, col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.max(when(is_current_day, hll_sketch_estimate("senders"))).alias(
                "daily_senders"
            ),
            hll_sketch_estimate(hll_union_agg("senders")).alias("weekly_senders"),
        )
        .where(col("transaction_count").isNotNull())
    )


def duplicate_rates(bronze_df: DataFrame) -> DataFrame:
    """Estimate the fraction of complete rows per source that a merge will drop as duplicates.

    Equal key strings produce equal IDs, so counting the strings avoids computing SHA-256.
    """
    complete_df = drop_incomplete(cast_types(bronze_df))
    distinct_count = least(hll_sketch_estimate("sketch"), "row_count")
    return (
        _summarise(
            complete_df,
            [SOURCE_FILE],
            _distinct_sketch(concat_key_fields()),
            hll_union_agg,
        )
        .select(SOURCE_FILE, "row_count", distinct_count.alias("distinct_transactions"))
        .withColumn(
            "duplicate_share", 1 - col("distinct_transactions") / col("row_count")
        )
    )


def amount_quantiles(df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of ``amount`` per day and type. Each is an observed value."""
    sketch_agg = kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE)
    merge_fn = functools.partial(kll_merge_agg_double, k=QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit(list(AMOUNT_QUANTILES.values()))
    )
    return _summarise(
        df.withColumn(DAY_BUCKET, day_bucket()),
        [DAY_BUCKET, "type"],
        sketch_agg,
        merge_fn,
    ).select(
        DAY_BUCKET,
        "type",
        col("row_count").alias("transaction_count"),
        *(estimates[index].alias(name) for index, name in enumerate(AMOUNT_QUANTILES)),
    )


def hot_accounts(df: DataFrame, min_share: float = HOT_ACCOUNT_SHARE) -> DataFrame:
    """Find accounts that are the sender, or the receiver, in more than ``min_share`` of the rows.

    Frequent-items sketches yield at most about ``2 / min_share`` candidates per side, with no false
    negatives. A second scan counts only those candidates to remove false positives.
    """
    total_count = df.count()
    top_k = math.ceil(_LISTED_PER_SHARE / min_share)
    top_k_aggs = (
        expr(f"approx_top_k({account_col}, {top_k}, {_TRACKED_PER_LISTED * top_k})")
        for account_col in SIDES.values()
    )
    candidates = (
        _with_merge_group(df)
        .groupBy("_neighbours")
        .agg(array(*top_k_aggs).alias("sides"))
        .select(posexplode("sides").alias("side", "items"))
        .select("side", inline("items"))
        .groupBy("side", "item")
        .agg(F.sum("count").alias("rows"))
        .where(col("rows") > min_share * total_count / 2)
        .collect()
    )
    candidate_ids = [candidate["item"] for candidate in candidates]
    senders_df, receivers_df = (
        df.where(col(account_col).isin(candidate_ids)).select(
            lit(side).alias("side"), col(account_col).alias("account_id")
        )
        for side, account_col in SIDES.items()
    )
    return (
        senders_df.union(receivers_df)
        .groupBy("side", "account_id")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") > min_share * total_count)
        .withColumn("total_rows", lit(total_count).cast("bigint"))
    )


def _summarise(
    df: DataFrame,
    group_cols: list[str],
    sketch_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute ``row_count`` and ``sketch`` per group with a two-stage aggregation."""
    return (
        _with_merge_group(df)
        .groupBy(*group_cols, "_neighbours")
        .agg(count("*").alias("row_count"), sketch_agg.alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("row_count"), merge_fn("sketch").alias("sketch"))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add an ID for each group of scan tasks whose sketches are merged in the first stage."""
    return df.withColumn(
        "_neighbours", floor(spark_partition_id() / SCAN_TASKS_PER_MERGE)
    )


def _distinct_sketch(string_col: Column) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(string_col), HLL_PRECISION)
