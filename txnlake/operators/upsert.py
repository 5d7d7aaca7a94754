"""Key-based upserts. Keys are unique on each side, so there is no key skew."""

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc

from txnlake.functions.keys import step_in_key
from txnlake.functions.names import find_missing_names, columns
from txnlake.operators.cleaning import version_order
from txnlake.operators.key_filter import KeyBloomFilter
from txnlake.operators.layout import distinct_days, filter_by_days
from txnlake.operators.skew import fits_broadcast
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID
from txnlake.sources.scratch import CountedDataFrame


class DuplicateKeyError(ValueError):
    """Raised when duplicate source keys would make an upsert nondeterministic."""


@dataclass(frozen=True)
class MergeKey:
    """The columns that identify a row. As in SQL, nulls never match unless ``nulls_match`` is set.

    If all rows with a given key have the same step or a null one, ``step`` returns that step for a
    source row, which enables partition pruning.
    """

    names: tuple[str, ...]
    nulls_match: bool = False
    step: Callable[[], Column] | None = None

    def renamed(self) -> list[Column]:
        """Return the key columns aliased for the right side of a join."""
        return [col(name).alias(f"_other_{name}") for name in self.names]

    def matches(self) -> Column:
        equals = Column.eqNullSafe if self.nulls_match else operator.eq
        conditions = (equals(col(name), col(f"_other_{name}")) for name in self.names)
        return functools.reduce(operator.and_, conditions)


# BY_ID matches on an arbitrary ID. BY_CONTENT requires the ID to be a hash of the row's own fields.
BY_ID = MergeKey((TRANSACTION_ID,))
BY_CONTENT = MergeKey((TRANSACTION_ID,), step=step_in_key)


def require_unique(source_df: DataFrame, key: MergeKey = BY_ID) -> None:
    """Raise ``DuplicateKeyError`` if two source rows would match the same target row."""
    keyed_df = (
        source_df if key.nulls_match else source_df.dropna(subset=list(key.names))
    )
    most_frequent = keyed_df.groupBy(*key.names).count().orderBy(desc("count")).first()
    if most_frequent and most_frequent["count"] > 1:
        *key_values, count = most_frequent
        raise DuplicateKeyError(
            f"The source has the key {key_values} {count} times; deduplicate it first"
        )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Update matched target rows, insert unmatched source rows and keep unmatched target rows.

    A matched row takes every source value, including nulls. Target-only columns keep their values,
    and source-only columns are added to the schema.
    """
    incoming_df = with_target_only_columns(target_df, source_df, key)
    return unmatched_target_rows(target_df, source_df, key).unionByName(
        incoming_df, allowMissingColumns=True
    )


def candidate_rows(
    target_df: DataFrame, source_df: DataFrame, key: MergeKey
) -> DataFrame:
    """Prune the target to the days that ``source_df`` can match, if ``key.step`` is set."""
    if key.step is None:
        return target_df
    return filter_by_days(
        target_df, distinct_days(source_df.select(key.step().alias("step"))) | {None}
    )


def matched_rows(
    target_df: DataFrame, source_df: DataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Return the target rows that an upsert of ``source_df`` would replace."""
    return target_df.join(source_df.select(key.renamed()), key.matches(), "left_semi")


def unmatched_target_rows(
    target_df: DataFrame, source_df: DataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Return the target rows that an upsert of ``source_df`` would leave unchanged."""
    return target_df.join(source_df.select(key.renamed()), key.matches(), "left_anti")


def possible_matches(
    target_df: DataFrame, source: CountedDataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Prefilter the target against a materialized ``source`` without shuffling the target.

    The result contains every match and may include a few false positives.
    """
    if fits_broadcast(source.count):
        return matched_rows(target_df, broadcast(source.rows), key)
    return KeyBloomFilter(source.rows, key.names, source.count).passed(target_df)


def find_matches(
    target_df: DataFrame, source: CountedDataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Return :func:`matched_rows` for a materialized ``source``, shuffling only possible matches."""
    candidates_df = possible_matches(target_df, source, key)
    return (
        candidates_df
        if fits_broadcast(source.count)
        else matched_rows(candidates_df, source.rows, key)
    )


def drop_matches(
    target_df: DataFrame, source: CountedDataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Return :func:`unmatched_target_rows` for materialized inputs, shuffling only possible matches.

    If the target has a day column, Bloom filter false positives are rebalanced by day.
    """
    if fits_broadcast(source.count):
        return unmatched_target_rows(target_df, broadcast(source.rows), key)
    bloom_filter = KeyBloomFilter(source.rows, key.names, source.count)
    false_positives_df = unmatched_target_rows(
        bloom_filter.passed(target_df), source.rows, key
    )
    if DAY_BUCKET in target_df.columns:
        false_positives_df = false_positives_df.hint("rebalance", DAY_BUCKET)
    return bloom_filter.rejected(target_df).union(false_positives_df)


def with_target_only_columns(
    target_df: DataFrame, source_df: DataFrame, key: MergeKey = BY_ID
) -> DataFrame:
    """Add the target-only columns to the source rows, with nulls for unmatched rows.

    The target is filtered to its matches first, so a small source never forces a full shuffle.
    """
    target_only_cols = columns(find_missing_names(target_df.columns, source_df.columns))
    if not target_only_cols:
        return source_df
    matched_df = matched_rows(target_df, source_df, key).select(
        *key.renamed(), *target_only_cols
    )
    return source_df.join(matched_df, key.matches(), "left").select(
        *columns(source_df.columns), *target_only_cols
    )


def newer_rows(
    target_df: DataFrame, source_df: DataFrame, source_count: int | None = None
) -> DataFrame:
    """Return the source rows that are missing from the target or newer than the target's version.

    Pass ``source_count`` for a materialized source so that only its possible matches are shuffled.
    """
    version = version_order(
        name
        for name in source_df.columns
        if not find_missing_names([name], target_df.columns)
    )
    if source_count is None:
        candidates_df = matched_rows(target_df, source_df)
    else:
        candidates_df = possible_matches(
            target_df, CountedDataFrame(source_df, source_count)
        )
    existing_df = candidates_df.select(*BY_ID.renamed(), version.alias("_stored"))
    return source_df.join(
        existing_df, BY_ID.matches() & (version <= col("_stored")), "left_anti"
    )
