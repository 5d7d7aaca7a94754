"""Type casting, key generation and deduplication of raw transactions."""

import functools
import operator
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StringType

from txnlake.functions.keys import KEY_FIELDS, concat_key_fields, transaction_id
from txnlake.functions.names import find_missing_names, columns
from txnlake.functions.numbers import parse_double, parse_int
from txnlake.functions.predicates import is_incomplete
from txnlake.schema import (
    TRANSACTION_ID,
    SOURCE_FILE,
    INGEST_TIMESTAMP,
    RAW_COLUMNS,
    RAW_SCHEMA,
)

_TEXT_PARSERS = {IntegerType(): parse_int, DoubleType(): parse_double}


def add_lineage_columns(
    rows: DataFrame, source_name: str, load_time: datetime | None = None
) -> DataFrame:
    """Add the ingest timestamp (the current time by default) and the configured source name."""
    loaded_at = current_timestamp() if load_time is None else lit(load_time)
    return rows.withColumns(
        {INGEST_TIMESTAMP: loaded_at, SOURCE_FILE: lit(source_name)}
    )


def cast_types(rows: DataFrame) -> DataFrame:
    """Cast any raw columns present to their schema types. Invalid values become null."""
    return rows.withColumns(_cast_expressions(rows))


def cast_and_count_failures(rows: DataFrame) -> DataFrame:
    """Cast as in :func:`cast_types` and count each row's failed casts in ``unreadable_fields``."""
    casts = _cast_expressions(rows)
    non_null_count = functools.reduce(
        operator.add, (col(name).isNotNull().cast("int") for name in casts), lit(0)
    )
    return (
        rows.withColumn("unreadable_fields", non_null_count)
        .withColumns(casts)
        .withColumn("unreadable_fields", col("unreadable_fields") - non_null_count)
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows missing a sender, type or amount. Anomalies such as negative amounts are kept."""
    return rows.where(~is_incomplete())


def with_transaction_id(rows: DataFrame) -> DataFrame:
    return rows.select(
        transaction_id().alias(TRANSACTION_ID),
        *columns(find_missing_names(rows.columns, [TRANSACTION_ID])),
    )


def rows_with_mismatched_ids(rows: DataFrame) -> DataFrame:
    """The rows whose id does not follow from their content; all of them if a field is absent."""
    if find_missing_names(KEY_FIELDS, rows.columns):
        return rows
    return rows.where(~col(TRANSACTION_ID).eqNullSafe(transaction_id()))


def clean(rows: DataFrame) -> DataFrame:
    """Cast types, drop incomplete rows and add transaction IDs.

    Casting runs first so that rows with an unparseable amount are also dropped.
    """
    return with_transaction_id(drop_incomplete(cast_types(rows)))


def version_order(column_names: Iterable[str]) -> Column:
    """Build a struct sort key that is greatest for the transaction version to keep.

    Versions are ordered by ingest timestamp. Ties are broken by comparing ``column_names`` in
    order, with null lowest and NaN highest, so the result does not depend on input order.
    """
    return struct(
        INGEST_TIMESTAMP,
        *columns(find_missing_names(column_names, [TRANSACTION_ID, INGEST_TIMESTAMP])),
    )


def keep_latest(rows: DataFrame, *groups: Column) -> DataFrame:
    """Deduplicate by transaction and ``groups``, keeping the latest row by :func:`version_order`.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated transactions
    do not cause skew.
    """
    return _latest_per_key(rows, rows.columns, col(TRANSACTION_ID), *groups).select(
        columns(rows.columns)
    )


def latest_versions(rows: DataFrame, *groups: Column) -> DataFrame:
    """Prepare raw rows for a merge: clean them, deduplicate them and add transaction IDs.

    Equivalent to ``keep_latest(clean(rows), *groups)``, but shuffles the short key string instead
    of the ID. The ID is computed only after deduplication, and is pruned if it is never read.
    """
    if missing := find_missing_names(
        [*KEY_FIELDS, "type", INGEST_TIMESTAMP], rows.columns
    ):
        raise ValueError(
            f"Rows without the columns {missing} cannot be keyed and deduplicated"
        )
    valid_df = drop_incomplete(cast_types(rows.drop(TRANSACTION_ID)))
    keyed_df = valid_df.withColumn("_key_text", concat_key_fields())
    # Put the hash first so the sort-based aggregation compares numbers instead of strings.
    group_keys = (xxhash64("_key_text"), col("_key_text"), *groups)
    latest_df = _latest_per_key(keyed_df, valid_df.columns, *group_keys)
    return latest_df.select(
        transaction_id(col("_key_text")).alias(TRANSACTION_ID),
        *columns(valid_df.columns),
    )


def _latest_per_key(
    rows: DataFrame, column_names: Iterable[str], *group_keys: Column
) -> DataFrame:
    latest_version = F.max(version_order(column_names)).alias("_winner")
    return rows.groupBy(*group_keys).agg(latest_version).select("*", "_winner.*")


def _cast_expressions(rows: DataFrame) -> dict[str, Column]:
    casts = {}
    for field in rows.schema:
        name = field.name.lower()
        if name not in RAW_COLUMNS:
            continue
        target_type = RAW_SCHEMA[name].dataType
        if isinstance(field.dataType, StringType) and target_type in _TEXT_PARSERS:
            casts[name] = _TEXT_PARSERS[target_type](col(field.name))
        elif field.dataType != target_type or field.name != name:
            casts[name] = col(field.name).try_cast(target_type)
    return casts
