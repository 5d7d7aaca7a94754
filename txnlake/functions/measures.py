"""The aggregate measures of the Gold layer, defined once for batch and streaming reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when


def transaction_count() -> Column:
    return count("*").alias("transaction_count")


def total_amount() -> Column:
    return F.sum("amount").alias("total_amount")


def avg_amount() -> Column:
    return avg("amount").alias("avg_amount")


def total_volume() -> Column:
    return F.sum("amount").alias("total_volume")


def fraud_count() -> Column:
    """Sum the fraud labels. The result is null if every label in the group is null."""
    return F.sum("isfraud").alias("fraud_count")


def fraud_rate() -> Column:
    """Divide the fraud count by the total row count, so unlabelled rows count as non-fraud."""
    return try_divide(F.sum("isfraud"), count("*")).alias("fraud_rate")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, e.g. for a sum over no rows."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(when(condition, value)))


def rollup_sums(*names: str) -> list[Column]:
    """Roll up pre-aggregated counts or sums, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]
