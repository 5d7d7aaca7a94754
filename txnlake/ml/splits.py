"""Time-based splits, so that test data is always later than training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from txnlake.functions.clock import day_bucket
from txnlake.functions.predicates import has_step, is_labelled
from txnlake.schema import DAY_BUCKET

# By default, train on the first 24 days.
CUTOFF_STEP = 576


def is_usable() -> Column:
    """Return whether a row has a step and a 0 or 1 label, as required for training and testing."""
    return has_step() & is_labelled()


def usable_rows_between_steps(
    df: DataFrame, after: int | None = None, through: int | None = None
) -> DataFrame:
    """Filter to usable rows with ``after < step <= through``."""
    return between_steps(df.where(is_usable()), after, through)


def between_steps(df: DataFrame, after: int | None, through: int | None) -> DataFrame:
    """Filter to rows with ``after < step <= through``, pruning day partitions outside the range."""
    day = col(DAY_BUCKET) if DAY_BUCKET in df.columns else day_bucket()
    if after is not None:
        df = df.where((col("step") > after) & (day >= day_bucket(lit(after + 1))))
    if through is not None:
        df = df.where((col("step") <= through) & (day <= day_bucket(lit(through))))
    return df


def unusable(df: DataFrame) -> DataFrame:
    return df.where(~is_usable().eqNullSafe(True))
