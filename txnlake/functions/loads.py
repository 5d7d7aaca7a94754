"""Load ID helpers. Rows in a load share an ``ingest_timestamp``; its epoch microseconds are the ID."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, unix_micros

from txnlake.schema import INGEST_TIMESTAMP

_EPOCH = datetime.fromtimestamp(0, UTC)
_MICROSECOND = timedelta(microseconds=1)


def load_of(time: datetime) -> int:
    return (time.astimezone(UTC) - _EPOCH) // _MICROSECOND


def load_id_to_timestamp(load_id: int) -> datetime:
    return _EPOCH + load_id * _MICROSECOND


def get_distinct_load_ids(df: DataFrame) -> set[int]:
    """Collect the distinct load IDs, one per ingestion run. Only the timestamp column is read."""
    return {
        load_id
        for [load_id] in df.select(unix_micros(INGEST_TIMESTAMP)).distinct().collect()
    } - {None}


def in_loads(
    load_ids: Collection[int], timestamp_col: str = INGEST_TIMESTAMP
) -> Column:
    """Build a predicate for the given loads. The range filter enables min/max file skipping."""
    if not load_ids:
        return lit(False)
    timestamps = [f"timestamp_micros({load_id:d})" for load_id in sorted(load_ids)]
    in_range = f"{timestamp_col} BETWEEN {timestamps[0]} AND {timestamps[-1]}"
    return expr(f"{in_range} AND {timestamp_col} IN ({', '.join(timestamps)})")
