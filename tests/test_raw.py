"""Tests for loading, expanding, copying and sampling raw tables. The CSV lines are synthetic."""

import math
import re
import statistics
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    to_multiset,
    make_df_from_columns,
    list_data_files,
    read_input_records,
    raw_rows,
    records,
    run_queries,
    silver_rows,
    stored,
    values,
)
from txnlake.operators import expansion
from txnlake.operators.numbering import index_by_key
from txnlake.plans import raw, silver
from txnlake.queries import raw as queries
from txnlake.queries.workspace import RAW, SILVER
from txnlake.schema import TRANSACTION_ID, RAW_COLUMNS, SILVER_SCHEMA
from txnlake.sources.batches import plan_batches, read_raw_table
from txnlake.sources.tables import read_table

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,a,b,isFraud,isFlagged"
LINES = [f"{n},PAYMENT,{n}.5,C{n},100,0,M{n},0,0,{n % 2},0" for n in range(6)]


def write_csv_dir(path, *lines):
    Path(path).mkdir()
    Path(path, "sample.csv").write_text("\n".join(lines) + "\n")
    return path


def fail_on_batch(number):
    def inject_failure(batch):
        if batch.number == number:
            raise queries.SimulatedFailure

    return inject_failure


def within_binomial_tolerance(count, trials, probability):
    return abs(count - trials * probability) <= 5 * math.sqrt(trials * probability) + 1


@pytest.fixture(scope="module")
def results(spark, small_dir):
    futures = run_queries(
        spark,
        small_dir,
        [
            queries.sample_expand_job,
            queries.resumable_batch_write,
            queries.sample_csv_load,
            queries.resample_exact_size,
            queries.inject_account_skew,
            queries.account_dev_sample,
        ],
    )
    return lambda query: futures[query].result().to_pylist()


def test_load_csv_skips_parses_or_quarantines_every_line(spark, at):
    malformed = [
        "junk",
        LINES[0] + ",",
        LINES[0].replace("0.5", "1d"),
        "7.5" + LINES[0][1:],
    ]
    quoted = '"7","A, ""B""",1e3," C ",,"",M,0,0,0,0'
    path = write_csv_dir(at("csv"), HEADER, "", *LINES, *malformed, quoted)
    assert raw.load_csv(spark, path, at("typed"), at("bad")) == raw.CsvReport(7, 4)
    assert values(read_table(spark, at("bad")), "line_text") == sorted(malformed)
    typed_df = read_table(spark, at("typed")).where("step = 7")
    assert values(typed_df, *RAW_COLUMNS[1:6]) == [
        ('A, "B"', 1000.0, " C ", None, None)
    ]


def test_convert_csv_infers_schema_for_nonstandard_columns(spark, at):
    path = write_csv_dir(at("csv"), "step,amount,channel", "1,2.5,web", "2,3,")
    expected_types = {"step": "int", "amount": "double", "channel": "string"}
    assert raw.convert_csv(spark, path, at("raw")) == raw.ConversionReport(
        2, expected_types
    )


def test_cast_delivery_writes_typed_rows_and_counts_cast_failures(spark, at):
    # Synthetic data with deliberately malformed numbers.
    string_df = make_df_from_columns(
        spark, step=["1", "1e3", None], amount=["2.5", "n/a", "3"]
    )
    report = raw.cast_delivery(spark, stored(string_df, at("text")), at("raw"))
    assert report == raw.CastReport(rows=3, damaged_rows=1, unreadable_fields=2)
    typed_df = read_table(spark, at("raw"))
    assert values(typed_df, *typed_df.columns) == [(None, None), (None, 3.0), (1, 2.5)]


def test_expand_sample_raises_on_missing_or_empty_sample(spark, at):
    with pytest.raises(FileNotFoundError, match="CSV sample not found"):
        raw.expand_sample(spark, at("nowhere"), at("raw"))
    with pytest.raises(ValueError, match="empty table"):
        raw.expand_sample(spark, write_csv_dir(at("csv"), HEADER), at("raw"), 10)


def test_expanded_rows_are_perturbed_copies_of_sample(results):
    sample = results(queries.sample_csv_load)
    rows = results(queries.sample_expand_job)
    batch_size = math.ceil(len(rows) / 10)
    assert len(rows) == 5 * len(sample)
    assert Counter(row["batch_id"] for row in rows) == Counter(
        n // batch_size for n in range(len(rows))
    )
    unchanged_cols = ["type", "oldbalanceorg", "oldbalancedest", "isflaggedfraud"]
    originals = to_multiset(sample, ["step", "amount", *unchanged_cols])
    assert set(
        to_multiset(rows, ["sample_step", "sample_amount", *unchanged_cols])
    ) <= set(originals)

    factors = [
        row["amount"] / row["sample_amount"] for row in rows if row["sample_amount"]
    ]
    shifts = [
        row["step"] - row["sample_step"]
        for row in rows
        if row["sample_step"] is not None
    ]
    assert 0.85 <= min(factors) < 0.86 and 1.14 < max(factors) <= 1.15
    assert abs(statistics.mean(factors) - 1) <= 5 * 0.3 / math.sqrt(12 * len(factors))
    assert (min(shifts), max(shifts)) == (0, 499)
    assert abs(statistics.mean(shifts) - 249.5) <= 5 * 500 / math.sqrt(12 * len(shifts))
    assert abs(statistics.correlation(factors[:1000], shifts[:1000])) < 0.2
    assert within_binomial_tolerance(
        sum(row["isfraud"] for row in rows), len(rows), 0.005
    )

    for row in rows:
        assert all(
            re.fullmatch(r"C[0-9]{1,9}", row[column])
            for column in ("nameorig", "namedest")
        )
        amount = row["amount"]
        origin = row["oldbalanceorg"]
        dest = row["oldbalancedest"]
        assert row["newbalanceorig"] == (
            0 if None in (amount, origin) else max(origin - amount, 0)
        )
        assert row["newbalancedest"] == (
            None if None in (amount, dest) else dest + amount
        )


def test_resumed_expansion_matches_uninterrupted_run_at_any_table_size(
    spark, at, request
):
    def expand(name, **options):
        return raw.expand_sample(
            spark, at("csv"), at(name), 25, 10, provenance=True, **options
        )

    write_csv_dir(at("csv"), HEADER, *LINES, *LINES[:1] * 12)
    expand("unbroken")
    with pytest.raises(queries.SimulatedFailure):
        expand("resumed", after_write=fail_on_batch(1))
    assert read_table(spark, at("resumed")).count() == 10

    request.getfixturevalue("as_if_large")
    report = expand("resumed")
    assert (report.rows, report.batches_written, report.batches_skipped) == (25, 2, 1)
    expected_df, resumed_df = (
        read_table(spark, at(name)) for name in ("unbroken", "resumed")
    )
    assert values(resumed_df, *resumed_df.columns) == values(
        expected_df, *resumed_df.columns
    )


def test_expansion_restarts_when_parameters_change(spark, at):
    path = write_csv_dir(at("csv"), HEADER, *LINES[1::2])
    assert raw.expand_sample(
        spark, path, at("raw"), 20, fraud_ratio=0
    ).rows_per_label == {"0": 20}
    report = raw.expand_sample(
        spark, path, at("raw"), 900, fraud_ratio=None, hot_share=1 / 3
    )
    assert report.rows_per_label == {"1": 900}
    df = read_raw_table(spark, at("raw"))
    assert (
        df.columns == list(RAW_COLUMNS) and spark.read.parquet(at("raw")).count() == 900
    )
    assert within_binomial_tolerance(df.where("nameorig = 'HOT0'").count(), 900, 1 / 3)


def test_expansion_does_not_shift_rows_across_cutoff_step(spark, at):
    path = write_csv_dir(at("csv"), HEADER, *LINES)
    raw.expand_sample(spark, path, at("raw"), 400, 10, cutoff_step=3, provenance=True)
    steps = values(read_table(spark, at("raw")), "sample_step", "step")
    assert len(steps) == 400 and all(
        (before <= 3) == (after <= 3) for before, after in steps
    )
    assert {after for before, after in steps if before == 1} == {1, 2, 3}


def test_batches_cover_all_rows_and_only_last_is_partial():
    assert [(batch.start, batch.stop) for batch in plan_batches(7, 3)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]
    assert plan_batches(0, 3) == []
    with pytest.raises(ValueError):
        plan_batches(7, 0)


def test_resumed_copy_contains_each_row_exactly_once(results, small_dir):
    rows = results(queries.resumable_batch_write)
    input_rows = read_input_records(small_dir, RAW)
    batch_size = math.ceil(len(input_rows) / 10)
    assert to_multiset(rows, RAW_COLUMNS) == to_multiset(input_rows, RAW_COLUMNS)
    assert Counter(row["batch_id"] for row in rows) == Counter(
        n // batch_size for n in range(len(rows))
    )


def test_completed_batches_are_skipped_unless_batch_size_changes(spark, at):
    source_df = raw_rows(spark, *({"step": n // 2} for n in range(11))).repartition(4)
    copy_args = (spark, stored(source_df, at("input")), at("copy"))
    with pytest.raises(queries.SimulatedFailure):
        raw.copy_in_batches(*copy_args, 4, fail_on_batch(1))
    first_batch_files = list_data_files(at("copy/batch_id=0"))
    assert raw.copy_in_batches(*copy_args, 4) == raw.BatchReport(
        11, 2, batches_skipped=1
    )
    assert (
        first_batch_files
        and list_data_files(at("copy/batch_id=0")) == first_batch_files
    )

    files = list_data_files(at("copy"))
    assert (
        raw.copy_in_batches(*copy_args, 4).batches_written == 0
        and list_data_files(at("copy")) == files
    )
    assert raw.copy_in_batches(*copy_args, 6).batches_skipped == 0
    copied_df = read_table(spark, at("copy"))
    assert values(copied_df, "batch_id") == [0] * 6 + [1] * 5
    assert values(copied_df, "step") == values(source_df, "step")


def test_resample_has_exact_size_and_uniform_distribution(results, small_dir):
    draws = results(queries.resample_exact_size)
    population = read_input_records(small_dir, SILVER)
    n = len(population)
    sample_size = math.ceil(len(population) / 2)
    columns = [TRANSACTION_ID, "step", "type", "amount"]
    assert sorted(row["draw_id"] for row in draws) == list(range(sample_size))
    assert set(to_multiset(draws, columns)) <= set(to_multiset(population, columns))
    assert (
        abs(
            len(to_multiset(draws, [TRANSACTION_ID]))
            - n * (1 - math.exp(-sample_size / n))
        )
        <= 2 * math.sqrt(n) + 1
    )
    for group_key in (lambda row: row["type"], lambda row: (row["step"] or 0) // 24):
        draw_counts = Counter(map(group_key, draws))
        for value, count in Counter(map(group_key, population)).items():
            assert count < n / 100 or within_binomial_tolerance(
                draw_counts[value], sample_size, count / n
            )


def test_resample_is_independent_of_partitioning_and_row_order(spark):
    df = silver_rows(spark, *[{}] * 40)
    first, second = (
        values(
            expansion.resample(index_by_key(input_df, TRANSACTION_ID), range(100)),
            "draw_id",
            TRANSACTION_ID,
        )
        for input_df in (
            df,
            df.repartition(5).sortWithinPartitions(df[TRANSACTION_ID].desc()),
        )
    )
    assert first == second


def test_skew_injection_reassigns_requested_fraction_evenly_to_hot_accounts(
    results, small_dir
):
    rows = results(queries.inject_account_skew)
    senders = {
        row[TRANSACTION_ID]: row["nameorig"]
        for row in read_input_records(small_dir, SILVER)
    }
    assert {row[TRANSACTION_ID]: row["original_nameorig"] for row in rows} == senders
    assert all(
        row["moved"] or row["nameorig"] == row["original_nameorig"] for row in rows
    )
    hot_counts = Counter(row["nameorig"] for row in rows if row["moved"])
    assert sorted(hot_counts) == [f"HOT{n}" for n in range(5)]
    assert all(
        within_binomial_tolerance(count, len(rows), 0.06)
        for count in hot_counts.values()
    )


def test_dev_sample_keeps_full_history_for_ten_percent_of_senders(results, small_dir):
    rows = results(queries.account_dev_sample)
    all_rows = read_input_records(small_dir, SILVER)
    sampled_senders, all_senders = (
        {row["nameorig"] for row in table} for table in (rows, all_rows)
    )
    expected = [row for row in all_rows if row["nameorig"] in sampled_senders]
    assert to_multiset(rows, SILVER_SCHEMA.names) == to_multiset(
        expected, SILVER_SCHEMA.names
    )
    assert (
        abs(len(sampled_senders) - len(all_senders) / 10)
        <= 1.5 * math.sqrt(len(all_senders)) + 1
    )


def test_sampled_senders_are_stable_when_rows_are_added(spark, at):
    def sample_senders(count):
        df = silver_rows(spark, *({"nameorig": f"C{n}"} for n in range(count)))
        silver.cut_dev_sample(
            spark, stored(df, at(f"silver-{count}")), at("sample"), 0.5
        )
        return {row["nameorig"] for row in records(read_table(spark, at("sample")))}

    assert sample_senders(30) == {
        name for name in sample_senders(60) if int(name[1:]) < 30
    }
