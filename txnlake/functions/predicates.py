"""Row-level predicates for transactions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnan, lit

from txnlake.schema import TRANSACTION_TYPES

# A transfer above this amount counts as large.
LARGE_TRANSFER_AMOUNT = 200_000.0


def is_fraud() -> Column:
    return col("isfraud") == 1


def is_labelled() -> Column:
    return col("isfraud").isin(0, 1)


def is_transfer() -> Column:
    return col("type") == "TRANSFER"


def is_cash_out() -> Column:
    return col("type") == "CASH_OUT"


def has_step() -> Column:
    return col("step").isNotNull()


def has_destination() -> Column:
    return col("namedest").isNotNull()


def has_valid_type() -> Column:
    """Check whether ``type`` exactly matches a valid type. A null type yields false, not null."""
    return coalesce(col("type").isin(*TRANSACTION_TYPES), lit(False))


def has_negative_amount() -> Column:
    return col("amount") < 0


def is_amount_missing() -> Column:
    return col("amount").isNull() | isnan("amount")


def is_incomplete() -> Column:
    """Check for a missing sender, type or amount, which excludes a row from Silver. Never null."""
    return col("nameorig").isNull() | col("type").isNull() | is_amount_missing()


def is_one_of(col_name: str, values: Iterable[int | None]) -> Column:
    """Build an integer ``isin`` predicate that also matches null if ``values`` contains ``None``."""
    values = set(values)
    # A SQL string sends long lists (e.g. years of days) in one Py4J call instead of one per value.
    values_sql = ", ".join(f"{value:d}" for value in sorted(values - {None}))
    in_values = expr(f"{col_name} IN ({values_sql})") if values_sql else lit(False)
    return in_values | col(col_name).isNull() if None in values else in_values
