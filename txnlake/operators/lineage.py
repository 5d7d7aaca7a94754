"""Lineage audits for late-arriving, duplicate, corrected and relabelled transactions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from txnlake.functions.clock import MICROS_PER_HOUR, day_bucket
from txnlake.functions.keys import concat_key_fields, transaction_id
from txnlake.functions.measures import sum_if
from txnlake.functions.predicates import has_destination, has_step, is_fraud
from txnlake.operators.cleaning import cast_types, drop_incomplete
from txnlake.operators.running import accumulate, max_before
from txnlake.operators.skew import lookup
from txnlake.operators.unions import union_by_name
from txnlake.schema import (
    DAY_BUCKET,
    TRANSACTION_ID,
    SOURCE_FILE,
    INGEST_TIMESTAMP,
    RAW_COLUMNS,
)
from txnlake.sources.scratch import Scratch, materialize


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Count late rows per load: those dated on or before the latest day in any earlier load."""
    load_days, max_load_count = Scratch(bronze.sparkSession).store_counted(
        bronze.groupBy(INGEST_TIMESTAMP, day_bucket().alias(DAY_BUCKET)).count()
    )
    loads = load_days.groupBy(INGEST_TIMESTAMP).agg(F.max(DAY_BUCKET).alias("last_day"))
    watermarks = accumulate(
        loads, max_load_count, col(INGEST_TIMESTAMP), prior_day=max_before("last_day")
    )
    is_late = col(DAY_BUCKET) <= col("prior_day")
    return (
        load_days.join(watermarks, INGEST_TIMESTAMP)
        .groupBy(INGEST_TIMESTAMP)
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(col(DAY_BUCKET).isNull(), "count").alias("undated_rows"),
            F.max("prior_day").alias("prior_day"),
            sum_if(is_late, "count").alias("late_rows"),
            count_if(is_late).alias("reopened_days"),
            F.min(when(is_late, col(DAY_BUCKET))).alias("oldest_late_day"),
        )
    )


def redeliveries(bronze: DataFrame) -> DataFrame:
    """Find transactions delivered more than once and count their distinct versions.

    Distinct counts multiply shuffle volume, so they run only on rows with a duplicate key hash.
    """

    def count_distinct_with_nulls(*column_names: str) -> Column:
        # Wrap in a struct so that null counts as a distinct value.
        return count_distinct(struct(*column_names))

    valid_df = drop_incomplete(cast_types(bronze))
    key_hash = xxhash64(concat_key_fields()).alias("key_hash")
    duplicate_hashes = (
        valid_df.groupBy(key_hash).count().where(col("count") > 1).select("key_hash")
    )
    # Pre-aggregate exact duplicates so a heavily duplicated transaction cannot skew the join.
    deliveries = valid_df.groupBy(key_hash, *RAW_COLUMNS, INGEST_TIMESTAMP).count()
    return (
        deliveries.join(materialize(duplicate_hashes), "key_hash", "left_semi")
        .groupBy(transaction_id().alias(TRANSACTION_ID))
        .agg(
            F.sum("count").alias("deliveries"),
            count_distinct_with_nulls(INGEST_TIMESTAMP).alias("load_count"),
            count_distinct_with_nulls(*RAW_COLUMNS).alias("versions"),
            count_distinct_with_nulls("type").alias("type_versions"),
            count_distinct_with_nulls("isfraud").alias("label_versions"),
            F.min(INGEST_TIMESTAMP).alias("first_seen"),
            F.max(INGEST_TIMESTAMP).alias("last_seen"),
        )
        .where(col("deliveries") > 1)
    )


def superseded_amounts(silver: DataFrame) -> DataFrame:
    """Find rows that a later load resent with a different amount, which Silver double-counts.

    A first pass over hashes and ingest timestamps finds the few (sender, receiver, step) keys that
    appear in multiple loads. Only rows with those keys are compared.
    """
    join_keys = ["nameorig", "namedest", "step"]
    hashed = silver.where(has_destination() & has_step()).select(
        TRANSACTION_ID,
        *join_keys,
        "amount",
        INGEST_TIMESTAMP,
        xxhash64(*join_keys).alias("movement_hash"),
    )
    scratch = Scratch(silver.sparkSession)
    resent_hashes, resent_count = scratch.store_counted(
        hashed.groupBy("movement_hash")
        .agg((F.min(INGEST_TIMESTAMP) < F.max(INGEST_TIMESTAMP)).alias("resent"))
        .where("resent")
    )
    versions, version_count = scratch.store_counted(
        lookup(
            hashed, resent_hashes, ["movement_hash"], "inner", table_rows=resent_count
        )
    )
    version = struct(INGEST_TIMESTAMP, TRANSACTION_ID, "amount")
    latest_per_key = versions.groupBy(*join_keys).agg(F.max(version).alias("newest"))
    latest = col("newest")
    return (
        lookup(versions, latest_per_key, join_keys, "inner", table_rows=version_count)
        .where(
            (col(INGEST_TIMESTAMP) < latest[INGEST_TIMESTAMP])
            & (col("amount") != latest["amount"])
        )
        .select(
            TRANSACTION_ID,
            "amount",
            latest[TRANSACTION_ID].alias("newer_id"),
            latest["amount"].alias("newer_amount"),
        )
    )


def trace_fraud_lineage(keyed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all deliveries and verdicts for transactions labelled as fraud in any input table."""
    tagged_dfs = (
        df.withColumn("source_table", lit(name)) for name, df in keyed_tables.items()
    )
    records = union_by_name(tagged_dfs).select(
        TRANSACTION_ID, "source_table", INGEST_TIMESTAMP, SOURCE_FILE, "isfraud"
    )
    fraud_ids = materialize(records.where(is_fraud()).select(TRANSACTION_ID).distinct())
    # Pre-aggregate duplicates so a heavily duplicated transaction cannot skew the join.
    record_counts = records.groupBy(*records.columns).agg(count("*").alias("copies"))
    return record_counts.join(fraud_ids, TRANSACTION_ID, "left_semi")


def review_outcomes(silver: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Summarize Silver's review coverage, outcomes and latency per transaction type.

    ``verdicts`` holds the latest verdict for each transaction, so the join is one-to-one. Verdicts
    with no matching Silver row count only as ``unmatched_verdicts``, under their own type.
    """
    reviews = verdicts.selectExpr(
        f"{TRANSACTION_ID} AS reviewed_id",
        "type AS reviewed_type",
        "isfraud AS verdict",
        f"{INGEST_TIMESTAMP} AS reviewed_at",
    )
    in_silver = col(TRANSACTION_ID).isNotNull()
    verdict = when(in_silver, col("verdict"))
    is_reviewed = in_silver & col("reviewed_id").isNotNull()
    was_fraud = is_fraud().eqNullSafe(True)
    hours_to_review = (
        unix_micros("reviewed_at") - unix_micros(INGEST_TIMESTAMP)
    ) / MICROS_PER_HOUR
    return (
        silver.join(reviews, col(TRANSACTION_ID) == col("reviewed_id"), "full")
        .groupBy(coalesce("type", "reviewed_type").alias("type"))
        .agg(
            count(TRANSACTION_ID).alias("transaction_count"),
            count_if(is_reviewed).alias("reviewed"),
            count_if(was_fraud & (verdict == 1)).alias("fraud_confirmed"),
            count_if(~was_fraud & (verdict == 1)).alias("fraud_discovered"),
            count_if(was_fraud & (verdict == 0)).alias("fraud_cleared"),
            count_if(is_reviewed & verdict.isNull()).alias("verdicts_withdrawn"),
            avg(hours_to_review).alias("avg_hours_to_review"),
            count_if(~in_silver).alias("unmatched_verdicts"),
        )
    )
