"""Helpers to strip derivable transaction IDs before a shuffle and recompute them afterwards.

IDs do not compress, so they account for about half of a transaction's shuffle size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from txnlake.functions.keys import KEY_FIELDS, transaction_id
from txnlake.schema import TRANSACTION_ID, SILVER_SCHEMA

_ID_STRIPPED = "_id_is_shed"
_KEY_TYPES = {
    (name, SILVER_SCHEMA[name].dataType.simpleString())
    for name in (TRANSACTION_ID, *KEY_FIELDS)
}


def strip_derivable_ids(df: DataFrame) -> DataFrame:
    """Null out IDs that can be derived from the key columns. Other IDs, even nulls, are preserved.

    The key columns must not change before :func:`restore_ids`. If they are missing or their types
    differ from the Silver schema, ``df`` is returned unchanged.
    """
    if not _KEY_TYPES <= set(df.dtypes):
        return df
    flagged = df.withColumn(
        _ID_STRIPPED, col(TRANSACTION_ID).eqNullSafe(transaction_id())
    )
    return flagged.withColumn(
        TRANSACTION_ID, when(~col(_ID_STRIPPED), col(TRANSACTION_ID))
    )


def restore_ids(df: DataFrame) -> DataFrame:
    """Recompute the IDs removed by :func:`strip_derivable_ids`."""
    if _ID_STRIPPED not in df.columns:
        return df
    restored_id = when(col(_ID_STRIPPED), transaction_id()).otherwise(
        col(TRANSACTION_ID)
    )
    return df.withColumn(TRANSACTION_ID, restored_id).drop(_ID_STRIPPED)


def identifying_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify a transaction, whether or not IDs have been stripped."""
    return (
        (TRANSACTION_ID, *KEY_FIELDS)
        if _ID_STRIPPED in df.columns
        else (TRANSACTION_ID,)
    )
