"""Tests for the Bronze ingestion, Silver merge and Gold publish jobs on persisted tables."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    april_timestamp,
    bronze_rows,
    make_df_from_columns,
    list_data_files,
    list_partition_files,
    get_partition_days,
    raw_rows,
    silver_rows,
    stored,
    unreadable_day,
    values,
)
from txnlake.operators.cleaning import clean, latest_versions, with_transaction_id
from txnlake.operators.upsert import BY_CONTENT, BY_ID, DuplicateKeyError
from txnlake.plans import (
    bronze,
    change_feed,
    checks,
    features,
    gold,
    layout,
    migration,
    silver,
)
from txnlake.schema import DAY_BUCKET, SchemaConflictError
from txnlake.sources import staging
from txnlake.sources.tables import Table, read_table


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


@pytest.fixture
def merge(spark, at):
    """Return a function that writes rows to a new Bronze table and merges it into ``silver``."""
    batch_ids = iter(range(100))

    def merge_rows(*rows):
        path = stored(bronze_rows(spark, *rows), at(f"bronze-{next(batch_ids)}"))
        return silver.merge_bronze(spark, path, at("silver"))

    return merge_rows


@pytest.mark.parametrize(
    ("job", "paths", "missing"),
    [
        (bronze.ingest, 2, "Raw delivery"),
        (silver.merge_bronze, 2, "Bronze"),
        (gold.publish_gold, 4, "Silver"),
        (gold.join_top_accounts, 3, "Silver"),
    ],
)
def test_job_error_identifies_missing_input(spark, at, job, paths, missing):
    with pytest.raises(FileNotFoundError, match=f"{missing} not found"):
        job(spark, *(at(f"table-{index}") for index in range(paths)))


def test_reingestion_appends_duplicates_unless_idempotent(spark, at):
    raw_path = stored(raw_rows(spark, {}, {}, {"nameorig": None}), at("raw"))
    assert bronze.ingest(
        spark, raw_path, at("bronze"), april_timestamp(1)
    ) == bronze.IngestReport(3, 3)
    assert (
        bronze.ingest_idempotent(
            spark, raw_path, at("bronze"), april_timestamp(1)
        ).bronze_rows
        == 3
    )
    assert bronze.ingest(spark, raw_path, at("bronze")).bronze_rows == 6
    assert set(values(read_table(spark, at("bronze")), "source_file")) == {raw_path}


def test_retry_completes_partially_appended_load(spark, at):
    raw_path = stored(raw_rows(spark, {}, {}, {"step": 2}), at("raw"))
    stored(bronze_rows(spark, {"source_file": "daily"}), at("bronze"))
    bronze.ingest_idempotent(spark, raw_path, at("bronze"), april_timestamp(1), "daily")
    assert values(read_table(spark, at("bronze")), "step") == [1, 1, 2]


def test_raw_column_names_are_case_insensitive(spark, at):
    mixed_case_df = raw_rows(spark, {}, {"step": 2}).withColumnRenamed(
        "nameorig", "nameOrig"
    )
    for name, df in (("mixed", mixed_case_df), ("lower", raw_rows(spark, {}))):
        bronze.ingest(spark, stored(df, at(name)), at("bronze"))
    silver.merge_bronze(spark, at("bronze"), at("silver"))
    assert values(read_table(spark, at("silver")), "nameorig", "step") == [
        ("C1", 1),
        ("C1", 2),
    ]


def test_loads_without_lineage_are_not_appended(spark, at):
    with pytest.raises(ValueError, match="ingest them as a raw delivery"):
        bronze.append_loads(spark, stored(raw_rows(spark, {}), at("raw")), at("bronze"))


def test_one_invalid_row_quarantines_entire_load(spark, at):
    later_row = {"ingest_timestamp": april_timestamp(2)}
    path = stored(
        bronze_rows(spark, {}, later_row, {**later_row, "amount": -1.0}), at("bronze")
    )
    report = bronze.gate_loads(spark, path, at("accepted"), at("held"), at("verdicts"))
    assert report == bronze.QualityGateReport(loads=2, accepted_rows=1, held_rows=2)
    assert (
        values(read_table(spark, at("held")), "ingest_timestamp")
        == [april_timestamp(2)] * 2
    )


def test_merge_upserts_rows_and_reports_counts(spark, at, merge):
    first_report = merge({}, {}, {"nameorig": "C2"}, {"amount": None})
    assert first_report == silver.MergeReport(4, 1, 1, rows_merged=2, silver_rows=2)
    second_report = merge(
        {"isfraud": 1, "oldbalanceorg": None}, {"nameorig": "C2", "amount": 999.0}
    )
    assert second_report == silver.MergeReport(2, 0, 0, rows_merged=2, silver_rows=3)
    assert values(
        read_table(spark, at("silver")), "amount", "oldbalanceorg", "isfraud"
    ) == [
        (100.0, None, 1),
        (100.0, 500.0, 0),
        (999.0, 500.0, 0),
    ]


def test_merge_rewrites_only_partitions_with_updated_rows(
    spark, at, merge, at_any_size
):
    merge({"step": 1}, {"step": 25}, {"step": 49}, {"step": 50})
    files_before = list_partition_files(at("silver"))
    merge({"step": 26}, {"step": 49, "isfraud": 1})
    assert get_partition_days(files_before - list_partition_files(at("silver"))) == [
        "2"
    ]
    silver_df = spark.read.parquet(at("silver"))
    assert values(silver_df, "step", "isfraud") == [
        (1, 0),
        (25, 0),
        (26, 0),
        (49, 1),
        (50, 0),
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({"step": None, "namedest": "48"}, {"step": 48, "namedest": None}),
        ({"step": -48, "namedest": "M|"}, {"step": None, "namedest": "M|||-48"}),
    ],
)
def test_rows_with_same_concatenated_key_match_across_partitions(
    spark, at, merge, first, second
):
    merge(first)
    merge(second)
    assert values(read_table(spark, at("silver")), "step") == [second["step"]]


def test_merge_prunes_partitions_that_cannot_match(spark, at, merge):
    merge({"step": 1}, {"step": 25})
    relabelled_df = latest_versions(bronze_rows(spark, {"step": 25, "isfraud": 1}))
    with unreadable_day(at("silver"), 0):
        silver.merge_transactions(Table(spark, at("silver")), relabelled_df)
        silver.upsert_rows(
            Table(spark, at("silver")), relabelled_df.drop("oldbalanceorg")
        )
    silver_df = read_table(spark, at("silver"))
    assert values(silver_df, "step", "isfraud", "oldbalanceorg") == [
        (1, 0, 500.0),
        (25, 1, 500.0),
    ]


def test_merge_matches_row_whose_id_belongs_to_another_partition(spark, at, merge):
    merge({"step": 1})
    moved_df = read_table(spark, at("silver")).selectExpr(
        "transaction_id", "99 AS step"
    )
    silver.upsert_rows(Table(spark, at("silver")), moved_df)
    assert silver.merge_key(Table(spark, at("silver"))) is BY_ID
    assert silver.verify_ids(spark, at("silver")).foreign_ids == 1

    merge({"step": 1, "isfraud": 1})
    assert values(read_table(spark, at("silver")), "step", "isfraud") == [(1, 1)]
    assert silver.verify_ids(spark, at("silver")).foreign_ids == 0
    assert silver.merge_key(Table(spark, at("silver"))) is BY_CONTENT


def test_merge_replaces_row_when_its_partition_changes(spark, at, merge):
    # Both rows have the concatenated key C1||48||100.0.
    merge({"step": 48, "namedest": None})
    merge({"step": None, "namedest": "48"})
    assert values(read_table(spark, at("silver")), DAY_BUCKET, "namedest") == [
        (None, "48")
    ]


def test_failed_merge_leaves_silver_unchanged(spark, at, merge, monkeypatch):
    merge({})
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(staging, "switch", stop)
        merge({"isfraud": 1}, {"step": 2})
    assert values(spark.read.parquet(at("silver")), "step", "isfraud") == [(1, 0)]
    merge({"isfraud": 1}, {"step": 2})
    assert values(read_table(spark, at("silver")), "step", "isfraud") == [
        (1, 1),
        (2, 0),
    ]


def test_added_column_is_preserved_when_later_merges_omit_it(spark, at, merge):
    merge({"step": 1})
    with_channel_df = bronze_rows(spark, {"step": 30}).selectExpr(
        "*", "'web' AS channel"
    )
    silver.merge_bronze(spark, stored(with_channel_df, at("channel")), at("silver"))
    merge({"step": 30, "isfraud": 1})
    silver_df = read_table(spark, at("silver"))
    assert values(silver_df, "step", "isfraud", "channel") == [
        (1, 0, None),
        (30, 1, "web"),
    ]

    retyped_path = stored(
        bronze_rows(spark, {}).selectExpr("*", "7 AS channel"), at("retyped")
    )
    with pytest.raises(SchemaConflictError):
        silver.merge_bronze(spark, retyped_path, at("silver"))


def test_upsert_supports_partial_rows_and_schema_evolution(spark, at):
    def upsert(amount, **extra_columns):
        key_columns = {
            "nameOrig": ["A"],
            "nameDest": ["B"],
            "step": [7],
            "amount": [amount],
        }
        updates_df = with_transaction_id(
            make_df_from_columns(spark, **key_columns, **extra_columns)
        )
        silver.upsert_rows(Table(spark, at("silver")), updates_df)

    upsert(10.0, isFraud=[0])
    upsert(10.0, isFraud=[1])
    upsert(12.0, isFraud=[0], channel=["ussd"])
    silver_df = read_table(spark, at("silver"))
    assert values(silver_df, "amount", "isFraud", "channel") == [
        (10.0, 1, None),
        (12.0, 0, "ussd"),
    ]


def test_merge_rejects_input_without_ingest_timestamp(spark, at):
    with pytest.raises(ValueError, match="ingest_timestamp"):
        silver.merge_bronze(spark, stored(raw_rows(spark, {}), at("raw")), at("silver"))


def test_upsert_rejects_duplicate_ids(spark, at):
    duplicates_df = silver_rows(spark, {"transaction_id": "x"}, {"transaction_id": "x"})
    with pytest.raises(DuplicateKeyError):
        silver.upsert_rows(Table(spark, at("silver")), duplicates_df)
    assert not Table(spark, at("silver")).exists()


def test_incremental_merge_resumes_after_failure_and_is_idempotent(
    spark, at, monkeypatch
):
    loads = (
        {"step": step, "ingest_timestamp": april_timestamp(day)}
        for day, step in enumerate((1, 1, 2), 1)
    )
    paths = (stored(bronze_rows(spark, *loads), at("bronze")), at("silver"), at("log"))
    assert (
        silver.merge_new_loads(spark, *paths, before=april_timestamp(2)).loads_merged
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(silver, "merge_into", stop)
        silver.merge_new_loads(spark, *paths)
    assert silver.merge_new_loads(spark, *paths).loads_merged == 2

    files_before = list_data_files(at(""))
    assert silver.merge_new_loads(spark, *paths).loads_merged == 0
    assert list_data_files(at("")) == files_before
    log_df = read_table(spark, at("log"))
    assert values(
        log_df, "ingest_timestamp", "rows_inserted", "rows_updated", "silver_rows"
    ) == [
        (april_timestamp(1), 1, 0, 1),
        (april_timestamp(2), 0, 1, 1),
        (april_timestamp(3), 1, 0, 2),
    ]


def test_gold_is_fully_overwritten_with_one_sorted_file_per_partition(spark, at):
    paths = gold.GoldPaths.under(at("gold"))
    gold.publish_gold(
        spark, stored(silver_rows(spark, {"step": 99}), at("old")), *paths
    )
    rows = (
        {"type": txn_type, "nameorig": txn_type}
        for txn_type in ("TRANSFER", "DEBIT", "PAYMENT")
    )
    new_silver_path = stored(silver_rows(spark, *rows).repartition(3), at("new"))

    assert gold.publish_gold(
        spark, new_silver_path, *paths, top_n=2
    ) == gold.PublishReport(3, 3, 2)
    [file] = list_partition_files(paths.daily_metrics)
    assert get_partition_days([file]) == ["0"]
    assert pq.ParquetFile(file).read()["type"].to_pylist() == [
        "DEBIT",
        "PAYMENT",
        "TRANSFER",
    ]
    assert values(spark.read.parquet(paths.top_accounts), "nameorig") == [
        "DEBIT",
        "PAYMENT",
    ]


def test_refresh_recomputes_only_partitions_changed_since_last_refresh(
    spark, at, merge
):
    def refresh():
        return gold.refresh_daily_table(
            spark, at("silver"), at("daily"), "fraud_summary"
        ).days

    merge({"step": 1}, {"step": 25}, {"step": None})
    assert refresh() is None
    files_before = list_partition_files(at("daily"))
    merge({"step": None, "type": "DEBIT"})
    merge({"step": 26, "isfraud": 1})
    assert refresh() == [None, 1]
    assert refresh() == []

    assert get_partition_days(files_before & list_partition_files(at("daily"))) == ["0"]
    assert values(
        spark.read.parquet(at("daily")), DAY_BUCKET, "type", "fraud_rate"
    ) == [
        (None, "DEBIT", 0.0),
        (0, "PAYMENT", 0.0),
        (1, "PAYMENT", 0.5),
    ]


def test_refresh_rejects_mismatched_table_kind(spark, at, merge):
    merge({})
    gold.refresh_daily_table(spark, at("silver"), at("daily"), "fraud_summary")
    merge({"step": 30})
    with pytest.raises(ValueError, match="not a table of"):
        gold.refresh_daily_table(spark, at("silver"), at("daily"), "daily_metrics")


def test_late_arriving_row_refreshes_features_for_same_and_next_day_only(
    spark, at, merge
):
    inputs = (spark, at("silver"), at("daily_metrics"), at("fraud_summary"))
    merge(*({"step": step} for step in (None, 20, 30, 50, 73)))
    assert features.refresh_features(*inputs, at("refreshed")).days is None
    merge({"step": 40, "isfraud": 1})
    assert features.refresh_features(*inputs, at("refreshed")).days == [1, 2]

    features.build_features(*inputs, at("rebuilt"))
    refreshed_df, rebuilt_df = (
        read_table(spark, at(name)) for name in ("refreshed", "rebuilt")
    )
    assert values(refreshed_df, *rebuilt_df.columns) == values(
        rebuilt_df, *rebuilt_df.columns
    )
    next_day_df = refreshed_df.where("step = 50")
    assert values(next_day_df, "rolling_count", "prev_day_fraud_rate") == [(2, 0.5)]


def test_partition_by_day_removes_stale_partitions(spark, at):
    for name, steps in (("first", (1, 99)), ("second", (None, -30, 1))):
        source_path = stored(
            silver_rows(spark, *({"step": step} for step in steps)), at(name)
        )
        layout.partition_by_day(spark, source_path, at("by_day"))
    assert values(spark.read.parquet(at("by_day")), DAY_BUCKET) == [None, -1, 0]


def test_only_first_merge_fully_rewrites_unpartitioned_silver(spark, at, merge):
    stored(
        clean(bronze_rows(spark, {"step": 1}, {"step": 25}, {"step": 49})), at("silver")
    )
    merge({"step": 2})
    files_before = list_partition_files(at("silver"))
    merge({"step": 25, "isfraud": 1})
    assert get_partition_days(files_before) == ["0", "1", "2"] and get_partition_days(
        files_before ^ list_partition_files(at("silver"))
    ) == ["1"]
    assert silver.merge_key(Table(spark, at("silver"))) is BY_CONTENT


def test_first_merge_detects_ids_not_derived_from_row_content(spark, at, merge):
    stored(silver_rows(spark, {"step": 30}), at("silver"))
    merge({})
    assert silver.merge_key(Table(spark, at("silver"))) is BY_ID


def test_refresh_detects_silver_rebuilt_at_same_path(spark, at):
    for amount in (1.0, 2.0):
        silver_df = silver_rows(spark, {"amount": amount}).selectExpr(
            "*", f"0 AS {DAY_BUCKET}"
        )
        silver_df.write.parquet(at("silver"), "overwrite", DAY_BUCKET)
        gold.refresh_daily_table(spark, at("silver"), at("daily"))
    assert values(spark.read.parquet(at("daily")), "total_amount") == [2.0]


def test_backdated_load_is_merged_and_logged_without_overwriting_newer_rows(spark, at):
    paths = (at("bronze"), at("silver"), at("log"))
    for day, rows in ((5, [{"isfraud": 1}]), (3, [{}, {"step": 2}])):
        load = ({**row, "ingest_timestamp": april_timestamp(day)} for row in rows)
        Table(spark, at("bronze")).append(bronze_rows(spark, *load))
        assert silver.merge_new_loads(spark, *paths).loads_merged == 1
    log_df = spark.read.parquet(at("log"))
    assert values(log_df, "ingest_timestamp", "rows_inserted") == [
        (april_timestamp(3), 1),
        (april_timestamp(5), 1),
    ]
    assert values(read_table(spark, at("silver")), "step", "isfraud") == [
        (1, 1),
        (2, 0),
    ]


def test_change_feed_records_changes_exactly_once_after_failure(spark, at, monkeypatch):
    paths = (at("bronze"), at("silver"), at("feed"))
    bronze_table = Table(spark, at("bronze"))
    bronze_table.append(
        bronze_rows(
            spark, {}, {}, {"isfraud": 1, "ingest_timestamp": april_timestamp(2)}
        )
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(staging, "switch", stop)
        change_feed.merge_with_feed(spark, *paths)
    bronze_table.append(
        bronze_rows(spark, {"isfraud": None, "ingest_timestamp": april_timestamp(3)})
    )

    assert change_feed.merge_with_feed(spark, *paths) == change_feed.FeedReport(
        3, changes=5
    )
    assert change_feed.merge_with_feed(spark, *paths) == change_feed.FeedReport(
        0, changes=0
    )
    assert values(
        spark.read.parquet(at("feed")), "load_timestamp", "change_type", "isfraud"
    ) == [
        (april_timestamp(1), "insert", 0),
        (april_timestamp(2), "update_after", 1),
        (april_timestamp(2), "update_before", 0),
        (april_timestamp(3), "update_after", None),
        (april_timestamp(3), "update_before", 1),
    ]
    assert values(spark.read.parquet(at("silver")), "isfraud") == [None]


def test_rollback_restores_previous_versions_and_excludes_load_from_later_merges(
    spark, at
):
    bad_row = {"ingest_timestamp": april_timestamp(2), "isfraud": 1}
    bronze_df = bronze_rows(spark, {}, {"step": 60}, bad_row, {**bad_row, "step": 30})
    paths = (stored(bronze_df, at("bronze")), at("silver"))
    silver.merge_bronze(spark, *paths)
    files_before = list_partition_files(at("silver"))
    assert silver.withdraw_loads(
        spark, *paths, [april_timestamp(2)]
    ) == silver.RollbackReport(1, 1)
    files_after = list_partition_files(at("silver"))
    assert silver.withdraw_loads(
        spark, *paths, [april_timestamp(2), april_timestamp(9)]
    ) == silver.RollbackReport(0, 0)
    assert (
        get_partition_days(files_before & files_after) == ["2"]
        and list_partition_files(at("silver")) == files_after
    )

    silver.merge_bronze(spark, *paths)
    assert values(spark.read.parquet(at("silver")), "step", "isfraud") == [
        (1, 0),
        (60, 0),
    ]


def test_layers_keep_target_format_after_migration(spark, at, merge):
    merge({"step": 1}, {"step": None})
    source_paths = (at("bronze-0"), at("silver"))
    target_paths = (at("b"), at("s"), at("g"))
    for _ in range(2):
        report = migration.migrate_layers(spark, *source_paths, *target_paths, "orc")
    assert report == migration.MigrationReport(2, 2, gold.PublishReport(2, 2, 1))

    raw_path = stored(raw_rows(spark, {"isfraud": 1}), at("raw"))
    bronze.ingest(spark, raw_path, at("b"), april_timestamp(2), table_format="orc")
    assert (
        silver.merge_bronze(
            spark, at("b"), at("s"), april_timestamp(2), "orc"
        ).rows_read
        == 1
    )
    assert values(spark.read.orc(at("s")), "step", "isfraud") == [(None, 0), (1, 1)]
    assert [spark.read.orc(path).count() for path in gold.GoldPaths.under(at("g"))] == [
        2,
        2,
        1,
    ]
    with pytest.raises(ValueError, match="stored as orc"):
        silver.merge_bronze(spark, at("b"), at("s"), table_format="parquet")


@pytest.mark.parametrize(
    ("name", "error"), [("papyrus", ValueError), ("json", checks.CheckFailed)]
)
def test_migration_rejects_unknown_or_lossy_format(spark, at, merge, name, error):
    merge({})
    with pytest.raises(error):
        migration.migrate_layers(
            spark, at("bronze-0"), at("silver"), *map(at, "bsg"), name
        )
