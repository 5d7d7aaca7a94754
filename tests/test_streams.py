"""Tests for streams with no reference SQL, and for micro-batch replay across all streams."""

import os
from pathlib import Path

import pytest

from tests.support import (
    april_timestamp,
    to_multiset,
    bronze_rows,
    read_complete_records,
    read_input_records,
    pairwise_auc,
    raw_rows,
    records,
    run_queries,
    silver_rows,
    stored,
    unreadable_day,
    values,
)
from tests.test_raw import HEADER, LINES, write_csv_dir
from txnlake.ml import models
from txnlake.operators.accounts import top_accounts
from txnlake.operators.cleaning import clean
from txnlake.plans import layout, training
from txnlake.plans.change_feed import merge_with_feed
from txnlake.plans.raw import expand_sample
from txnlake.queries import streams
from txnlake.queries.workspace import (
    BRONZE,
    RAW_TRANSACTIONS_PATH,
    RAW,
    SILVER,
    input_path,
    read_input,
)
from txnlake.schema import (
    TRANSACTION_ID,
    RAW_COLUMNS,
    SILVER_SCHEMA,
    FRAUD_LABEL_SCHEMA,
)
from txnlake.sources.tables import read_table, write_table
from txnlake.streaming import layers, monitors, reviews, velocity
from txnlake.streaming.feeds import Feed, StreamRun


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    queries = [
        streams.stream_fraud_scoring,
        streams.stream_new_transactions,
        streams.stream_bronze_ingest,
    ]
    futures = run_queries(spark, odd_dir, queries)
    return lambda query: futures[query].result().to_pylist()


@pytest.fixture
def run(at):
    return StreamRun(at("checkpoint"))


def land(df, source):
    df.coalesce(1).write.mode("append").parquet(source.path)


def await_stream(query):
    query.awaitTermination()


def delete_checkpoint_commit(config, number):
    """Delete a batch's commit files to simulate a crash just before it was committed."""
    for name in (f"{number}", f".{number}.crc"):
        Path(config.checkpoint_path, "commits", name).unlink(missing_ok=True)


def test_bronze_stream_ingests_each_row_once_with_one_timestamp_per_batch(
    results, odd_dir
):
    rows = results(streams.stream_bronze_ingest)
    assert to_multiset(rows, RAW_COLUMNS) == to_multiset(
        read_input_records(odd_dir, RAW), RAW_COLUMNS
    )
    assert {row["source_file"] for row in rows} == {RAW_TRANSACTIONS_PATH}
    ingest_timestamps = {row["ingest_timestamp"] for row in rows}
    assert None not in ingest_timestamps and len(ingest_timestamps) == 3


def test_each_new_transaction_is_emitted_once_and_matches_a_source_row(
    results, spark, odd_dir
):
    rows = results(streams.stream_new_transactions)
    source_rows = records(clean(read_input(spark, odd_dir, BRONZE)))
    existing_ids = {row[TRANSACTION_ID] for row in read_input_records(odd_dir, SILVER)}
    assert sorted(row[TRANSACTION_ID] for row in rows) == sorted(
        {row[TRANSACTION_ID] for row in source_rows} - existing_ids
    )
    assert set(to_multiset(rows, SILVER_SCHEMA.names)) <= set(
        to_multiset(source_rows, SILVER_SCHEMA.names)
    )


def test_every_complete_row_is_scored(results, odd_dir):
    rows = results(streams.stream_fraud_scoring)
    assert to_multiset(rows, RAW_COLUMNS) == to_multiset(
        read_complete_records(odd_dir, RAW), RAW_COLUMNS
    )
    assert all(0 <= row["fraud_probability"] <= 1 for row in rows)


def test_stream_scores_match_batch_scores_and_detect_fraud(
    spark, small_dir, medium_dir, at, run
):
    training.train_on_all(
        spark, input_path(small_dir, SILVER), at("model"), use_history=False
    )
    raw_df = read_input(spark, medium_dir, RAW)
    source = Feed(at("landing"))
    land(raw_df, source)
    await_stream(
        monitors.score_transactions(spark, source, at("model"), at("scores"), run)
    )

    stream_scores = records(read_table(spark, at("scores")))
    batch_scores = records(models.score(models.load(spark, at("model")), raw_df))
    columns = [*RAW_COLUMNS, "fraud_probability"]
    assert set(to_multiset(stream_scores, columns)) <= set(
        to_multiset(batch_scores, columns)
    )
    assert pairwise_auc(stream_scores) >= 0.8


def test_stream_scoring_rejects_model_with_history_features(spark, at, run):
    silver_path = stored(silver_rows(spark, {}, {"isfraud": 1}), at("silver"))
    training.train_on_all(spark, silver_path, at("model"))
    with pytest.raises(ValueError, match="history"):
        monitors.score_transactions(
            spark, Feed(at("landing")), at("model"), at("scores"), run
        )


def test_bronze_stream_raises_on_missing_landing_folder(spark, at, run):
    with pytest.raises(FileNotFoundError, match="Landing folder"):
        layers.ingest_bronze(spark, Feed(at("nowhere")), at("bronze"), run)


def test_table_with_mutable_day_partitions_is_rejected_as_stream_source(spark, at, run):
    layout.partition_by_day(
        spark, stored(silver_rows(spark, {}), at("given")), at("silver")
    )
    with pytest.raises(ValueError, match="not a landing folder"):
        layers.maintain_daily_gold(spark, Feed(at("silver")), at("gold"), run)


def test_bronze_stream_ingests_expanded_sample(spark, at, run):
    expand_sample(spark, write_csv_dir(at("csv"), HEADER, *LINES), at("raw"), 25, 10)
    await_stream(layers.ingest_bronze(spark, Feed(at("raw")), at("bronze"), run))
    assert read_table(spark, at("bronze")).count() == 25


def test_daily_metrics_are_updated_from_silver_change_feed(spark, at, run):
    correction = {"type": "DEBIT", "isfraud": 1, "ingest_timestamp": april_timestamp(2)}
    for batch in (
        [{}, {"step": 30}],
        [correction, {**correction, "step": 30, "isfraud": None}],
    ):
        land(bronze_rows(spark, *batch), Feed(at("bronze")))
        merge_with_feed(spark, at("bronze"), at("silver"), at("feed"))
        await_stream(
            layers.maintain_daily_gold(spark, Feed(at("feed")), at("daily"), run)
        )
    daily_df = spark.read.parquet(at("daily"))
    assert values(daily_df, *daily_df.columns) == [
        (0, "DEBIT", 1, 100.0, 100.0, 1, 1.0),
        (1, "DEBIT", 1, 100.0, 100.0, None, None),
    ]


def test_second_micro_batch_prunes_partitions_of_initially_unpartitioned_silver(
    spark, at, run
):
    source = Feed(at("landing"))
    silver_path = stored(clean(bronze_rows(spark, {}, {"step": 30})), at("silver"))
    land(bronze_rows(spark, {"step": 31}), source)
    await_stream(layers.upsert_silver(spark, source, silver_path, run))
    land(bronze_rows(spark, {"step": 30, "isfraud": 1}, {"step": 32}), source)
    with unreadable_day(silver_path, 0):
        await_stream(
            layers.emit_new_transactions(
                spark, source, silver_path, at("new"), StreamRun(at("other"))
            )
        )
        await_stream(layers.upsert_silver(spark, source, silver_path, run))
    merged_df = spark.read.parquet(silver_path)
    assert values(merged_df, "step", "isfraud") == [(1, 0), (30, 1), (31, 0), (32, 0)]
    assert values(spark.read.parquet(at("new")), "step") == [32]


def test_watchlist_persists_across_restart_after_gold_changes(spark, at, run):
    source = Feed(at("landing"))
    for top_account in "AB":
        write_table(
            top_accounts(silver_rows(spark, {"nameorig": top_account})), at("top")
        )
        land(raw_rows(spark, {"nameorig": "A"}, {"nameorig": "B"}), source)
        await_stream(
            monitors.watch_top_accounts(spark, source, at("top"), at("matches"), run)
        )
    assert values(read_table(spark, at("matches")), "nameorig") == ["A", "A"]


def test_silver_stream_supports_schema_evolution_on_restart(spark, at, run):
    source = Feed(at("landing"))
    land(bronze_rows(spark, {"step": 1}), source)
    await_stream(layers.upsert_silver(spark, source, at("silver"), run))

    evolved_source = Feed(source.path, extra_columns="channel STRING")
    land(
        bronze_rows(spark, {"step": 2}).selectExpr("*", "'web' AS channel"),
        evolved_source,
    )
    await_stream(layers.upsert_silver(spark, evolved_source, at("silver"), run))
    assert values(read_table(spark, at("silver")), "step", "channel") == [
        (1, None),
        (2, "web"),
    ]


def test_silver_stream_consumes_bronze_stream_output(spark, at):
    source = Feed(at("landing"))
    for label in (0, 1):
        land(raw_rows(spark, {"isfraud": label}, {"step": 30 + label}), source)
        await_stream(
            layers.ingest_bronze(spark, source, at("bronze"), StreamRun(at("first")))
        )
        await_stream(
            layers.upsert_silver(
                spark, Feed(at("bronze")), at("silver"), StreamRun(at("next"))
            )
        )
    assert values(read_table(spark, at("silver")), "step", "isfraud") == [
        (1, 1),
        (30, 0),
        (31, 0),
    ]


def test_daily_metrics_do_not_double_count_replayed_batch(spark, at, run):
    source = Feed(at("landing"))
    for steps in ([1, None], [30, 2]):
        land(silver_rows(spark, *({"step": step} for step in steps)), source)
        await_stream(layers.maintain_daily_gold(spark, source, at("daily"), run))
    delete_checkpoint_commit(run, 1)
    await_stream(layers.maintain_daily_gold(spark, source, at("daily"), run))
    daily_df = read_table(spark, at("daily"))
    assert values(daily_df, "day_bucket", "transaction_count") == [
        (None, 1),
        (0, 2),
        (1, 1),
    ]


def test_bronze_stream_ingests_old_files_without_duplicates_on_replay(spark, at, run):
    source = Feed(at("landing"))
    land(raw_rows(spark, {"step": 1}), source)
    await_stream(layers.ingest_bronze(spark, source, at("bronze"), run))
    delete_checkpoint_commit(run, 0)

    stored(raw_rows(spark, {"step": 2}).coalesce(1), at("landing/archive"))
    for file in Path(at("landing/archive")).iterdir():
        os.utime(file, (april_timestamp(1).timestamp(),) * 2)
    for _ in range(2):
        await_stream(layers.ingest_bronze(spark, source, at("bronze"), run))
    assert values(read_table(spark, at("bronze")), "step") == [1, 2]


def test_silver_upsert_ignores_stale_versions_and_is_idempotent_on_replay(
    spark, at, run
):
    source = Feed(at("landing"))
    newer_row = {"ingest_timestamp": april_timestamp(2), "isfraud": 1}
    for batch in ([newer_row], [{}, {"step": 2}]):
        land(bronze_rows(spark, *batch), source)
        await_stream(layers.upsert_silver(spark, source, at("silver"), run))
    delete_checkpoint_commit(run, 1)
    await_stream(layers.upsert_silver(spark, source, at("silver"), run))
    assert values(read_table(spark, at("silver")), "step", "isfraud") == [
        (1, 1),
        (2, 0),
    ]


def test_late_row_triggers_alerts_across_day_boundary_and_replay_is_idempotent(
    spark, at, run
):
    source = Feed(at("landing"))
    for steps in ([24, 24, 25, 25, 26], [23]):
        land(silver_rows(spark, *({"step": step} for step in steps)), source)
        await_stream(velocity.raise_velocity_alerts(spark, source, at("alerts"), run))
    delete_checkpoint_commit(run, 1)
    await_stream(velocity.raise_velocity_alerts(spark, source, at("alerts"), run))
    assert values(read_table(spark, at("alerts")), "step", "window_count") == [
        (25, 5),
        (26, 5),
    ]


def test_velocity_counts_span_batches_without_reading_unaffected_alert_partitions(
    spark, at, run
):
    def process_batch(*steps):
        land(
            silver_rows(spark, *({"step": step} for step in steps)), Feed(at("landing"))
        )
        await_stream(
            velocity.raise_velocity_alerts(
                spark, Feed(at("landing")), at("alerts"), run
            )
        )

    process_batch(*[100] * 5, 1, 2)
    with unreadable_day(at("alerts"), 4):
        process_batch(2, 3)
        process_batch(3)
    assert values(read_table(spark, at("alerts")), "step", "window_count") == [
        (3, 5),
        (100, 5),
    ]


def test_verdict_arriving_before_transaction_is_matched_and_replay_is_idempotent(
    spark, at, run
):
    silver_source = Feed(at("silver"))
    verdict_source = Feed(at("verdicts"))
    stream_args = (spark, silver_source, verdict_source, at("matches"), run)
    review = {"isfraud": 1, "ingest_timestamp": april_timestamp(3)}
    land(
        bronze_rows(spark, review, review).select(FRAUD_LABEL_SCHEMA.names),
        verdict_source,
    )
    for step in (99, 1):
        land(clean(bronze_rows(spark, {"step": step})), silver_source)
        await_stream(reviews.match_verdicts(*stream_args))
    delete_checkpoint_commit(run, 1)
    await_stream(reviews.match_verdicts(*stream_args))
    matches_df = read_table(spark, at("matches"))
    assert values(matches_df, "stored_label", "reviewed_label") == [(0, 1)] * 2
