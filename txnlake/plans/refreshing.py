"""Incremental refresh of tables derived from Silver, rewriting only the affected day partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnlake.functions.clock import expand_days
from txnlake.operators.layout import cluster_by_day, filter_by_days
from txnlake.schema import Day
from txnlake.sources.tables import Table

_SILVER_DAYS = "silver_days"


@dataclass(frozen=True)
class RefreshReport:
    """``days`` lists the rewritten day partitions, or is None after a full refresh."""

    days: list[Day] | None


def source_metadata(silver: Table) -> dict:
    """Return metadata for a derived table: the file fingerprint of each Silver day partition."""
    return {_SILVER_DAYS: list(silver.day_fingerprints().items())}


def refresh_days(
    target: Table,
    silver: Table,
    transform: Callable[[DataFrame], DataFrame],
    looks_back: int = 0,
    arrange: Callable[[DataFrame], DataFrame] = cluster_by_day,
) -> RefreshReport:
    """Incrementally refresh ``target`` to equal ``transform(silver)``, partitioned by day.

    Each output day may depend on the same day in Silver and the preceding ``looks_back`` days.
    Changes are detected from each partition's files, regardless of the writer, so the refresh is
    idempotent and covers any number of merges. If Silver has no day partitions, or had none at the
    last refresh, the whole table is rebuilt. ``arrange`` adds the day column to the transformed
    rows and lays them out for writing.
    """
    metadata = source_metadata(silver)
    previous = dict(target.notes.get(_SILVER_DAYS, ()))
    current = dict(metadata[_SILVER_DAYS])
    if not previous or not current:
        target.replace(arrange(transform(silver.read())), by_day=True, notes=metadata)
        return RefreshReport(None)
    changed_days = {day for day, _ in previous.items() ^ current.items()}
    if affected_days := expand_days(changed_days, after=looks_back):
        source_df = filter_by_days(
            silver.read(), expand_days(affected_days, before=looks_back)
        )
        rebuilt_df = arrange(filter_by_days(transform(source_df), affected_days))
        if set(rebuilt_df.columns) != set(target.read().columns):
            raise ValueError(
                f"{target.path} is not a table of {', '.join(rebuilt_df.columns)}"
            )
        target.amend(
            target.stage(rebuilt_df, by_day=True),
            dropping_days=affected_days,
            notes=metadata,
        )
    return RefreshReport(sorted(affected_days, key=lambda day: (day is not None, day)))
