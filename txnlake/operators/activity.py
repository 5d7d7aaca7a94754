"""Hourly and rolling-window activity aggregates per account."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from txnlake.functions.clock import HOURS_PER_DAY, step_as_long
from txnlake.functions.measures import zero_if_null
from txnlake.functions.predicates import has_step
from txnlake.operators.ids import identifying_columns
from txnlake.operators.skew import IS_ROW, SLICE, HotKeys, apply_timeline_window
from txnlake.schema import TRANSACTION_ID

HOUR_COUNT = "hour_count"
HOUR_AMOUNT = "hour_amount"


def hourly_activity(df: DataFrame, *account_cols: str) -> DataFrame:
    """Aggregate transaction count and amount to one row per account and step (hour)."""
    return (
        df.dropna(subset=[*account_cols, "step"])
        .groupBy(*account_cols, "step")
        .agg(count("*").alias(HOUR_COUNT), F.sum("amount").alias(HOUR_AMOUNT))
    )


def with_trailing_activity(
    df: DataFrame,
    account_cols_by_prefix: Mapping[str, str],
    hours: int = HOURS_PER_DAY,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``<prefix>_count`` and ``<prefix>_amount``: account totals over the preceding hours.

    ``account_cols_by_prefix`` maps each output prefix to an account column. ``history`` holds extra
    transactions that are included in the totals but not returned. The current hour is excluded to
    prevent look-ahead leakage. Both columns are null when the step or account is null.

    For non-skewed accounts, the window aggregates rows directly. A hot account's rows are split
    across many tasks, each of which aggregates a replica of the account's hourly totals instead.
    """
    enriched = df
    for prefix, account_col in account_cols_by_prefix.items():
        hot_keys = HotKeys.find(df, [account_col])
        hourly_totals = hourly_activity(hot_keys.filter(df), account_col)
        if history is not None:
            hourly_totals = hourly_totals.union(hourly_activity(history, account_col))
        enriched = _with_trailing_totals(
            enriched, hourly_totals, hot_keys, prefix, hours
        )
    return enriched


def _with_trailing_totals(
    df: DataFrame, hourly_totals: DataFrame, hot_keys: HotKeys, prefix: str, hours: int
) -> DataFrame:
    [account_col] = hot_keys.on
    has_window_keys = has_step() & col(account_col).isNotNull()
    is_non_skewed_row = col(IS_ROW) & (col(SLICE) == 0)
    sum_inputs = {
        f"{prefix}_count": when(is_non_skewed_row, 1).otherwise(col(HOUR_COUNT)),
        f"{prefix}_amount": when(is_non_skewed_row, col("amount")).otherwise(
            col(HOUR_AMOUNT)
        ),
    }

    def build_trailing_sums(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.orderBy(step_as_long()).rangeBetween(-hours, -1)
        return {
            name: F.sum(value).over(trailing_window)
            for name, value in sum_inputs.items()
        }

    summed = apply_timeline_window(
        df, hourly_totals, hot_keys, build_trailing_sums, identifying_columns(df)
    )
    return summed.withColumns(
        {name: when(has_window_keys, zero_if_null(name)) for name in sum_inputs}
    )


def rolling_account_activity(df: DataFrame, hours: int = HOURS_PER_DAY) -> DataFrame:
    """Return each transaction's sender and receiver activity over the preceding hours."""
    enriched = with_trailing_activity(
        df, {"orig": "nameorig", "dest": "namedest"}, hours
    )
    return enriched.select(
        TRANSACTION_ID, "orig_count", "orig_amount", "dest_count", "dest_amount"
    )
