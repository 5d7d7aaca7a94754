from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from tests.support import (
    to_multiset,
    make_df_from_columns,
    read_input_records,
    records,
    silver_rows,
    values,
)
from txnlake.operators.layout import cluster_by_day, z_order
from txnlake.plans import layout
from txnlake.queries.layers import compact_and_zorder
from txnlake.queries.workspace import SILVER
from txnlake.schema import DAY_BUCKET, SILVER_SCHEMA
from txnlake.sources.tables import Table


def mean_group_scan_fraction(groups, column):
    """Return the mean fraction of groups whose min/max range covers each non-null column value."""
    values_by_group = [
        [row[column] for row in rows if row[column] is not None] for rows in groups
    ]
    ranges = [
        (min(group_values), max(group_values))
        for group_values in values_by_group
        if group_values
    ]
    lookup_values = [
        value for group_values in values_by_group for value in group_values
    ]
    scan_count = sum(
        low <= value <= high for value in lookup_values for low, high in ranges
    )
    return scan_count / len(lookup_values) / len(groups)


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return list(groups.values())


def test_compaction_preserves_rows_and_enables_data_skipping_on_both_columns(
    spark, small_dir
):
    rows = records(compact_and_zorder(spark, small_dir))
    rows_by_file = group_rows_by(rows, "data_file")
    columns = SILVER_SCHEMA.names
    assert to_multiset(rows, columns) == to_multiset(
        read_input_records(small_dir, SILVER), columns
    )
    assert len(rows_by_file) >= 16 and max(map(len, rows_by_file)) <= 3 * len(
        rows
    ) / len(rows_by_file)
    assert mean_group_scan_fraction(rows_by_file, "step") <= 0.6
    assert mean_group_scan_fraction(rows_by_file, "amount") <= 0.6


def test_z_order_clusters_strings_and_splits_hot_keys(spark):
    row_ids = range(3000)
    df = make_df_from_columns(
        spark,
        n=list(row_ids),
        name=["hot" if n % 3 == 0 else f"C{n * 7919 % 1000:03d}" for n in row_ids],
        step=[0 if n % 3 == 0 else n % 701 for n in row_ids],
    )
    clustered_df = z_order(df, ["name", "step"], 16).withColumn(
        "part", spark_partition_id()
    )
    partitions = group_rows_by(records(clustered_df), "part")
    assert max(map(len, partitions)) <= 2 * len(row_ids) / 16
    assert mean_group_scan_fraction(partitions, "name") <= 0.6
    assert mean_group_scan_fraction(partitions, "step") <= 0.6


def test_compaction_preserves_day_partitions_and_metadata(spark, at):
    table = Table(spark, at("table"))
    for step in (1, 2, 30):
        df = cluster_by_day(silver_rows(spark, {"step": step}))
        table.append(df, by_day=True, notes={"last": step})
    rows_before = values(table.read(), DAY_BUCKET, "step")

    assert layout.compact(spark, at("table")) == layout.LayoutReport(
        3, 3, files_after=2
    )
    compacted_table = Table(spark, at("table"))
    assert compacted_table.by_day and compacted_table.notes == {"last": 30}
    assert values(spark.read.parquet(at("table")), DAY_BUCKET, "step") == rows_before
