"""Tests for job orchestration through the Python API and the CLI."""

import json

import pytest

from tests.support import (
    april_timestamp,
    bronze_rows,
    list_data_files,
    raw_rows,
    stored,
    values,
)
from txnlake import cli
from txnlake.plans import silver, workflow
from txnlake.queries import layers, reports, streams
from txnlake.schema import SILVER_SCHEMA, FRAUD_LABEL_SCHEMA
from txnlake.sources.tables import read_table


@pytest.fixture
def delivery(spark, at):
    return stored(
        raw_rows(spark, {}, {}, {"step": 30, "isfraud": 1}, {"type": None}), at("raw")
    )


def test_rerun_resumes_from_failed_stage_without_reingesting(spark, at, delivery):
    run_args = (spark, delivery, at("lake"), april_timestamp(1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver, "merge_bronze", lambda *_: 1 / 0)
        workflow.raw_to_gold(*run_args)

    report = workflow.raw_to_gold(*run_args)
    assert report.skipped == ["bronze"]
    assert report.stages["bronze"]["bronze_rows"] == 4
    assert report.stages["silver"]["silver_rows"] == 2
    assert workflow.raw_to_gold(*run_args).skipped == ["bronze", "silver", "gold"]

    redelivery_report = workflow.raw_to_gold(
        spark, delivery, at("lake"), april_timestamp(2)
    )
    assert redelivery_report.stages["bronze"]["bronze_rows"] == 8
    fraud_df = read_table(spark, workflow.LakePaths(at("lake")).gold.fraud_summary)
    assert values(fraud_df, "day_bucket", "transaction_count", "fraud_count") == [
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_run_merges_only_current_load_and_preserves_label_updates(spark, at):
    lake = workflow.LakePaths(at("lake"))
    workflow.raw_to_gold(
        spark, stored(raw_rows(spark, {}), at("first")), at("lake"), april_timestamp(1)
    )
    labels_df = bronze_rows(spark, {"isfraud": 1}).select(FRAUD_LABEL_SCHEMA.names)
    silver.apply_verdicts(spark, stored(labels_df, at("verdicts")), lake.silver)

    second_path = stored(raw_rows(spark, {"step": 2}), at("second"))
    report = workflow.raw_to_gold(spark, second_path, at("lake"), april_timestamp(2))
    assert report.stages["silver"]["rows_read"] == 1
    assert values(read_table(spark, lake.silver), "step", "isfraud") == [(1, 1), (2, 0)]


def test_backdated_load_is_merged_without_overwriting_newer_records(spark, at):
    for day, rows in ((5, [{"isfraud": 1}]), (3, [{}, {"step": 2}])):
        path = stored(raw_rows(spark, *rows), at(f"raw-{day}"))
        workflow.raw_to_gold(
            spark, path, at("lake"), april_timestamp(day), stop_after="silver"
        )
    merged_df = read_table(spark, workflow.LakePaths(at("lake")).silver)
    assert values(merged_df, "step", "isfraud") == [(1, 1), (2, 0)]


def test_queries_read_workflow_output_without_modifying_it(spark, at, delivery):
    workflow.raw_to_gold(
        spark, delivery, at("lake"), april_timestamp(1), stop_after="silver"
    )
    files = list_data_files(at("lake"))
    merged_df = layers.silver_merge_job(spark, at("lake"))
    assert merged_df.columns == SILVER_SCHEMA.names and values(merged_df, "step") == [
        1,
        30,
    ]
    for query in (reports.fraud_summary, streams.stream_daily_gold):
        assert values(query(spark, at("lake")), "day_bucket", "fraud_count") == [
            (0, 0),
            (1, 1),
        ]
    assert list_data_files(at("lake")) == files


def test_rejects_unknown_stage(spark, at, delivery):
    with pytest.raises(ValueError, match="the stages are"):
        workflow.raw_to_gold(
            spark, delivery, at("lake"), april_timestamp(1), stop_after="platinum"
        )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "-path" in capsys.readouterr().out


def test_command_prints_json_report(spark, at, delivery, capsys):
    path_args = ["--raw-path", delivery, "--bronze-path", at("bronze")]
    assert cli.main(["ingest", *path_args, "--load-time", "2024-04-03T00:00"]) == 0
    assert json.loads(capsys.readouterr().out) == {"rows_read": 4, "bronze_rows": 4}
    assert set(values(read_table(spark, at("bronze")), "ingest_timestamp")) == {
        april_timestamp(3)
    }


def test_stream_command_processes_all_available_input(spark, at, delivery):
    path_args = [
        "--raw",
        delivery,
        "--bronze-path",
        at("bronze"),
        "--checkpoint-path",
        at("progress"),
    ]
    assert cli.main(["stream-bronze", *path_args, "--files-per-batch", "2"]) == 0
    assert read_table(spark, at("bronze")).count() == 4


def test_failed_check_or_missing_input_returns_exit_code_1(spark, at, delivery, capsys):
    assert cli.main(["check-raw", "--raw-path", delivery]) == 1
    assert "null_type" in json.loads(capsys.readouterr().out)["failed"]
    assert cli.main(["check-raw", "--raw-path", at("nowhere")]) == 1
    assert "Raw delivery not found" in capsys.readouterr().err


def test_optional_argument_accepts_none():
    path_args = ["--sample-path", "in", "--output-path", "out"]
    options = cli.build_parser().parse_args(
        ["expand", *path_args, "--fraud-ratio", "none"]
    )
    assert options.fraud_ratio is None
    assert (options.row_count, options.batch_size) == (5_000_000, 500_000)


def test_runs_query_by_name(spark, tiny_dir, at):
    arguments = [
        "--name",
        "label_distribution",
        "--data-dir",
        tiny_dir,
        "--output-path",
        at("out"),
    ]
    assert cli.main(["query", *arguments]) == 0
    assert sum(values(read_table(spark, at("out")), "row_share")) == pytest.approx(1)
