"""Dry-run previews and row count reconciliation for the Bronze-to-Silver merge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from txnlake.functions.keys import transaction_id
from txnlake.functions.measures import zero_if_null, sum_if
from txnlake.functions.predicates import is_incomplete
from txnlake.operators.cleaning import cast_types
from txnlake.operators.running import accumulate, sum_before
from txnlake.operators.upsert import BY_ID, MergeKey, candidate_rows, possible_matches
from txnlake.schema import TRANSACTION_ID, INGEST_TIMESTAMP, RAW_COLUMNS
from txnlake.sources.scratch import Scratch


def preview_changes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each keyed change with its merge action: insert, update or unchanged."""
    existing_row = col("stored")
    changed_cols = col("changed_columns")
    diff_exprs = (
        when(~col(name).eqNullSafe(existing_row[name]), name) for name in RAW_COLUMNS
    )
    action = (
        when(changed_cols.isNull(), "insert")
        .when(changed_cols == "", "unchanged")
        .otherwise("update")
    )
    is_older = coalesce(
        col(INGEST_TIMESTAMP) < existing_row[INGEST_TIMESTAMP], lit(False)
    )
    target_df = silver.select(
        TRANSACTION_ID, struct(*RAW_COLUMNS, INGEST_TIMESTAMP).alias("stored")
    )
    return (
        changes.join(target_df, TRANSACTION_ID, "left")
        .withColumn(
            "changed_columns",
            when(existing_row.isNotNull(), concat_ws(",", *diff_exprs)),
        )
        .select(
            TRANSACTION_ID,
            action.alias("merge_action"),
            changed_cols,
            is_older.alias("source_is_older"),
        )
    )


def reconcile_row_counts(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one row counting the Bronze rows a merge would drop, deduplicate, update or insert."""
    source_df = cast_types(bronze).select(_id_if_complete(), lit(1).alias("copies"))
    target_df = silver.select(TRANSACTION_ID, lit(1).alias("stored"))
    counts_by_id = (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(TRANSACTION_ID)
        .agg(count("copies").alias("copies"), count("stored").alias("stored"))
    )
    is_upserted = col(TRANSACTION_ID).isNotNull() & (col("copies") > 0)
    insert_count = count_if(is_upserted & (col("stored") == 0))
    return counts_by_id.agg(
        zero_if_null(F.sum("copies")).alias("rows_read"),
        sum_if(col(TRANSACTION_ID).isNull(), "copies").alias("dropped_missing"),
        sum_if(is_upserted, col("copies") - 1).alias("removed_duplicates"),
        count_if(is_upserted & (col("stored") > 0)).alias("rows_updated"),
        insert_count.alias("rows_inserted"),
        (zero_if_null(F.sum("stored")) + insert_count).alias("silver_rows"),
    )


def reconcile_row_counts_by_load(
    silver: DataFrame, bronze: DataFrame, scratch: Scratch, merge_key: MergeKey = BY_ID
) -> DataFrame:
    """Return row counts per load, as if the loads were merged sequentially, oldest first.

    No loop is needed: the first load containing a transaction inserts it, unless it already exists
    in Silver, and every other load containing it counts as an update.
    """
    typed_df = cast_types(bronze)
    source_counts = scratch.store_counted(
        typed_df.groupBy(INGEST_TIMESTAMP, _id_if_complete()).count()
    )
    existing_ids = possible_matches(
        candidate_rows(silver, typed_df, merge_key).select(TRANSACTION_ID),
        source_counts,
    )
    counts_by_load = source_counts.rows.groupBy(INGEST_TIMESTAMP).agg(
        F.sum("count").alias("rows_read"),
        sum_if(col(TRANSACTION_ID).isNull(), "count").alias("dropped_missing"),
        count(TRANSACTION_ID).alias("transactions"),
    )
    inserts_by_load = (
        source_counts.rows.where(col(TRANSACTION_ID).isNotNull())
        .groupBy(TRANSACTION_ID)
        .agg(F.min(INGEST_TIMESTAMP).alias(INGEST_TIMESTAMP))
        .join(existing_ids, TRANSACTION_ID, "left_anti")
        .groupBy(INGEST_TIMESTAMP)
        .agg(count("*").alias("rows_inserted"))
    )
    loads_df, load_count = scratch.store_counted(
        counts_by_load.join(inserts_by_load, INGEST_TIMESTAMP, "left").fillna(
            0, "rows_inserted"
        )
    )
    cumulative_df = accumulate(
        loads_df, load_count, col(INGEST_TIMESTAMP), earlier=sum_before("rows_inserted")
    )
    return cumulative_df.select(
        INGEST_TIMESTAMP,
        "rows_read",
        "dropped_missing",
        "rows_inserted",
        (col("transactions") - col("rows_inserted")).alias("rows_updated"),
        (col("earlier") + col("rows_inserted") + silver.count()).alias("silver_rows"),
    )


def _id_if_complete() -> Column:
    return when(~is_incomplete(), transaction_id()).alias(TRANSACTION_ID)
