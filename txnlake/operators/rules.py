"""Row-level business rules for transactions. None of them requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from txnlake.functions.predicates import LARGE_TRANSFER_AMOUNT, is_transfer
from txnlake.schema import TRANSACTION_ID

BALANCE_TOLERANCE = 0.01


def closing_origin_balance() -> Column:
    """Return the sender's expected closing balance, floored at 0.

    Every transaction type debits the sender. A null opening balance yields 0.
    """
    return greatest(col("oldbalanceorg") - col("amount"), lit(0.0))


def closing_destination_balance() -> Column:
    return col("oldbalancedest") + col("amount")


def check_balances(df: DataFrame, tolerance: float = BALANCE_TOLERANCE) -> DataFrame:
    """Compute expected closing balances and flag mismatches with the stored balances."""
    expected_orig = closing_origin_balance()
    expected_dest = closing_destination_balance()
    return df.select(
        TRANSACTION_ID,
        expected_orig.alias("expected_orig"),
        expected_dest.alias("expected_dest"),
        (F.abs(col("newbalanceorig") - expected_orig) > tolerance).alias(
            "orig_mismatch"
        ),
        (F.abs(col("newbalancedest") - expected_dest) > tolerance).alias(
            "dest_mismatch"
        ),
    )


def flag_large_transfers(
    df: DataFrame, threshold: float = LARGE_TRANSFER_AMOUNT
) -> DataFrame:
    """Flag transfers above ``threshold`` and report mismatches with ``isflaggedfraud``."""
    flag = when(is_transfer() & (col("amount") > threshold), 1).otherwise(0)
    return df.select(
        TRANSACTION_ID,
        flag.alias("rule_flag"),
        "isflaggedfraud",
        (~flag.eqNullSafe(col("isflaggedfraud"))).alias("flag_differs"),
    )
