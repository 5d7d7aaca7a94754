"""Migrate the Bronze, Silver and Gold layers to another storage format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlake.parallel import parallel_map
from txnlake.plans.checks import CheckFailed
from txnlake.plans.gold import GoldPaths, PublishReport, publish_gold
from txnlake.plans.silver import LoadState
from txnlake.sources.tables import Table, require_writable_format


@dataclass(frozen=True)
class MigrationReport:
    bronze_rows: int
    silver_rows: int
    gold: PublishReport


def migrate_layers(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    new_bronze_path: str,
    new_silver_path: str,
    new_gold_path: str,
    table_format: str,
) -> MigrationReport:
    """Copy Bronze and Silver to new paths in another format, and publish Gold from the copy.

    The sources are not modified. Each copy is validated against its source, so a format that loses
    columns or types fails the job. Ingestion and merges can then resume on the new paths.
    """
    require_writable_format(spark, table_format)
    bronze = Table(spark, bronze_path, "Bronze")
    silver = Table(spark, silver_path, "Silver")
    new_bronze, new_silver = (
        Table(spark, path, table_format=table_format)
        for path in (new_bronze_path, new_silver_path)
    )
    if len({table.path for table in (bronze, silver, new_bronze, new_silver)}) < 4:
        raise ValueError("Each table and each copy needs a path of its own")
    load_state = LoadState(bronze, silver)
    new_load_state = LoadState(new_bronze, silver)
    new_load_state.merged, new_load_state.withdrawn = (
        load_state.merged,
        load_state.withdrawn,
    )
    notes = (bronze.notes, silver.notes | new_load_state.notes())
    row_counts = parallel_map(
        spark, _copy_table, (bronze, silver), (new_bronze, new_silver), notes
    )
    gold_paths = GoldPaths.under(new_gold_path)
    gold_report = publish_gold(
        spark, new_silver_path, *gold_paths, table_format=table_format
    )
    return MigrationReport(*row_counts, gold_report)


def _copy_table(source: Table, target: Table, notes: dict) -> int:
    def get_count_and_dtypes(df: DataFrame) -> tuple[int, list]:
        return df.count(), df.dtypes

    target.replace(source.read(), by_day=source.by_day, notes=notes)
    expected = get_count_and_dtypes(source.read())
    actual = get_count_and_dtypes(target.read())
    if actual != expected:
        raise CheckFailed(
            f"{source.what} has (rows, columns) {expected} but its copy has {actual}"
        )
    return actual[0]
