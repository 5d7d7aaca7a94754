from pathlib import Path

import pytest

from tests.support import make_df_from_columns, list_data_files, stored, values
from txnlake.parallel import parallel_map
from txnlake.plans.layout import list_leftovers
from txnlake.schema import DAY_BUCKET, SchemaConflictError
from txnlake.sources import scratch, tables
from txnlake.sources.files import Folder
from txnlake.sources.scratch import write_if_absent
from txnlake.sources.tables import Table, read_table, write_table


def days(spark, *day_numbers, value="old"):
    df = make_df_from_columns(
        spark, value=[value] * len(day_numbers), day=list(day_numbers)
    )
    return df.selectExpr("value", f"CAST(day AS INT) AS {DAY_BUCKET}")


def test_missing_table_error_includes_name_and_path(spark, at):
    with pytest.raises(FileNotFoundError, match="Silver not found at .*nowhere"):
        read_table(spark, at("nowhere"), "Silver")


def test_table_can_be_overwritten_with_df_read_from_it(spark, at):
    before_df = write_table(make_df_from_columns(spark, n=[1, 2]), at("table"))
    write_table(before_df.selectExpr("n + 10 AS m"), at("table"))
    after_df = spark.read.parquet(at("table"))
    assert after_df.columns == ["m"] and values(after_df, "m") == [11, 12]


def test_staged_files_are_not_visible_until_published(spark, at):
    write_table(make_df_from_columns(spark, n=[1]), at("table"))
    table = Table(spark, at("table"))
    staged = table.stage(make_df_from_columns(spark, n=[2]))
    assert values(spark.read.parquet(at("table")), "n") == [1]
    table.publish(staged, notes={"seen": 2})
    assert values(spark.read.parquet(at("table")), "n") == [2]
    assert Table(spark, at("table")).notes == {"seen": 2}


@pytest.mark.parametrize("renames", [1, 2, 6, 9])
def test_interrupted_commit_is_completed_by_next_job(spark, at, renames):
    table = Table(spark, at("table"))
    table.replace(days(spark, 0, 1, 2).coalesce(1), by_day=True)
    staged = table.stage(days(spark, 0, 1, 2, value="new").coalesce(1), by_day=True)
    allowed_moves = iter([Folder.move] * renames)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves)(*args))
        table.amend(staged, dropping_days={0, 1}, notes={"run": 2})
    with pytest.raises(FileExistsError, match="another job"):
        table.annotate({"run": 3})

    assert Table(spark, at("table")).notes == {"run": 2}
    df = spark.read.parquet(at("table"))
    assert values(df, DAY_BUCKET, "value") == [
        (0, "new"),
        (1, "new"),
        (2, "new"),
        (2, "old"),
    ]


def test_amend_overwrites_selected_partitions_including_null_partition(spark, at):
    table = Table(spark, at("table"))
    table.replace(days(spark, None, -1, 0, 1), by_day=True)
    before = table.day_fingerprints()
    staged = table.stage(days(spark, None, 2, value="new"), by_day=True)
    table.amend(staged, dropping_days={None, 1})

    df = spark.read.parquet(at("table"))
    assert values(df, DAY_BUCKET, "value") == [
        (None, "new"),
        (-1, "old"),
        (0, "old"),
        (2, "new"),
    ]
    assert {day for day, _ in before.items() ^ table.day_fingerprints().items()} == {
        None,
        1,
        2,
    }


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_empty_table_preserves_schema(spark, at, table_format):
    table = Table(spark, at("table"), table_format=table_format)
    table.replace(days(spark, 1).limit(0), by_day=True)
    for df in (table.read(), spark.read.load(at("table"), table_format)):
        assert (
            df.dtypes == [("value", "string"), (DAY_BUCKET, "int")] and df.count() == 0
        )
    table.append(days(spark, None), by_day=True)
    assert table.read().dtypes[-1] == (DAY_BUCKET, "int") and values(
        table.read(), DAY_BUCKET
    ) == [None]


def test_separate_reads_support_self_join(spark, at):
    write_table(make_df_from_columns(spark, a=[1, 2], b=[2, 3]), at("table"))
    left_df, right_df = (read_table(spark, at("table")) for _ in range(2))
    assert left_df.join(right_df, left_df.b == right_df.a).count() == 1


@pytest.mark.parametrize("create", [stored, write_table], ids=["foreign", "own"])
def test_append_allows_new_columns_but_rejects_type_changes(spark, at, create):
    create(make_df_from_columns(spark, n=[1]), at("table"))
    files = list_data_files(at("table"))
    table = Table(spark, at("table"))
    table.append(make_df_from_columns(spark, n=[2], channel=["web"]))
    table.append(make_df_from_columns(spark, n=[3], device=["phone"]))
    with pytest.raises(
        SchemaConflictError, match="n is stored as bigint but arrived as string"
    ):
        table.append(make_df_from_columns(spark, n=["3"]))
    df = spark.read.parquet(at("table"))
    assert values(df, *df.columns) == [
        (1, None, None),
        (2, "web", None),
        (3, None, "phone"),
    ]
    assert files.items() <= list_data_files(at("table")).items()


def test_concurrent_read_during_commit_does_not_fail_writer(spark, at, monkeypatch):
    table = Table(spark, at("table"))
    original_move = Folder.move
    rows_read = []
    table.replace(days(spark, 0, 1), by_day=True)

    def move_and_read(folder, name, new_name):
        original_move(folder, name, new_name)
        if name.startswith(f"{DAY_BUCKET}="):
            monkeypatch.undo()
            rows_read.extend(
                values(read_table(spark, at("table")), DAY_BUCKET, "value")
            )

    monkeypatch.setattr(Folder, "move", move_and_read)
    table.replace(days(spark, 1, 2, value="new"), by_day=True)
    assert (
        rows_read
        == values(table.read(), DAY_BUCKET, "value")
        == [(1, "new"), (2, "new")]
    )


def test_write_if_absent_keeps_first_commit_when_writers_race(spark, at, monkeypatch):
    folder = Folder(spark, at("batches"))

    def move_after_concurrent_write(folder, name, new_name):
        monkeypatch.undo()
        assert write_if_absent(days(spark, 0, value="faster"), folder, new_name)
        folder.move(name, new_name)

    monkeypatch.setattr(Folder, "move", move_after_concurrent_write)
    assert not write_if_absent(days(spark, 0, value="slower"), folder, "first")
    assert values(spark.read.parquet(at("batches/first")), "value") == ["faster"]


def test_non_file_format_delegates_to_native_writer(spark, at, monkeypatch):
    monkeypatch.setattr(tables, "_FILE_FORMATS", ("parquet",))
    table = Table(spark, at("table"), table_format="orc")
    table.replace(days(spark, None, 0), by_day=True)
    table.amend(
        table.stage(days(spark, 0, value="new"), by_day=True), dropping_days={0}
    )
    table.append(days(spark, 1, value="more"), by_day=True)
    df = read_table(spark, at("table"))
    assert values(df, DAY_BUCKET, "value") == [(None, "old"), (0, "new"), (1, "more")]
    assert all(file.endswith(".orc") for file in df.inputFiles())


def test_directory_with_delta_log_is_not_read_as_parquet(spark, at):
    Path(stored(make_df_from_columns(spark, n=[1]), at("table")), "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, at("table"))


@pytest.mark.parametrize(
    ("other_log", "complaint"),
    [("_delta_log", "(?i)delta"), ("_spark_metadata", "of a stream")],
)
def test_rejects_plain_file_writes_to_directory_with_external_log(
    spark, at, other_log, complaint
):
    df = make_df_from_columns(spark, n=[1])
    Path(stored(df, at("table")), other_log).mkdir()
    table = Table(spark, at("table"))
    files = table.folder.names()
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match=complaint):
            write(df)
    assert table.folder.names() == files


def test_overwritten_files_are_retained_and_listed(spark, at):
    files = list_data_files(stored(make_df_from_columns(spark, n=[1]), at("table")))
    assert list_leftovers(spark, at("table")).folders == []
    write_table(make_df_from_columns(spark, n=[2]), at("table"))
    folders = list_leftovers(spark, at("table")).folders
    assert {file.name for folder in folders for file in list_data_files(folder)} == {
        f.name for f in files
    }


def test_create_json_does_not_overwrite_existing_file(spark, at):
    folder = Folder(spark, at("records"))
    folder.create_json("a.json", {"n": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("a.json", {"n": 2})
    assert folder.names() == ["a.json"] and folder.read_json("a.json") == {"n": 1}


def test_scratch_uses_shared_directory_and_cleans_up_only_its_own_files(
    spark, at, monkeypatch
):
    sibling_path = stored(make_df_from_columns(spark, n=[1]), at("shared/neighbour"))
    monkeypatch.setattr(scratch, "shared_folder", lambda _: at("shared"))
    with scratch.Scratch(spark) as scratch_space:
        df, count = scratch_space.store_counted(make_df_from_columns(spark, n=[1, 2]))
        assert count == 2 and all(at("shared") in file for file in df.inputFiles())
    assert list(Path(at("shared")).iterdir()) == [Path(sibling_path)]


def test_shared_directory_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.txnlake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(
        spark, lambda n, m: spark.range(n * m).count(), (1, 2), (3, 4)
    ) == [3, 8]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, (1, 0))
