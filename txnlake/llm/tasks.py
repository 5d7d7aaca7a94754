"""Run NumPy and Arrow functions in Spark tasks on batches of bounded size."""

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import txnlake
from txnlake.functions.names import find_missing_names
from txnlake.sources.files import Folder
from txnlake.sources.scratch import generate_scratch_path

# Processing a slice allocates tens of bytes of arrays per input byte. At this size the arrays fit
# in the CPU cache, and worker memory usage does not depend on the session's Arrow batch size.
SLICE_BYTES = 1 << 19

_BYTES_PER_VALUE = 8

type Columns = Mapping[str, np.ndarray | pa.Array | list]
type Compute = Callable[[pa.RecordBatch], Columns]

_contexts_with_package = weakref.WeakSet()


def map_slices(
    df: DataFrame,
    func: Compute,
    schema: str,
    keep: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes``. A row is never split.

    ``func`` returns the columns of ``schema``, keyed by name. If it returns one row per input row,
    ``keep`` can list input columns to pass through ahead of them. A computed column replaces a
    passthrough column of the same name.
    """
    _distribute_package(df.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = find_missing_names(dict.fromkeys(keep), computed_schema.names)
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *computed_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(computed_schema)

    def process_batches(batches):
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_bytes):
                computed_columns = _cast_columns(func(batch_slice), arrow_schema)
                yield pa.record_batch(
                    [*batch_slice.select(passthrough_cols).columns, *computed_columns],
                    output_schema.names,
                )

    return df.mapInArrow(process_batches, output_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Compute, schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        return pa.table(
            _cast_columns(func(_to_record_batch(group)), arrow_schema),
            arrow_schema.names,
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    _distribute_package(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_group, right_group):
        computed_columns = func(
            _to_record_batch(left_group), _to_record_batch(right_group)
        )
        return pa.table(
            _cast_columns(computed_columns, arrow_schema), arrow_schema.names
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def _iter_slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, _BYTES_PER_VALUE * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += (
                column.value_lengths().fill_null(0).to_numpy() * _BYTES_PER_VALUE
            )
    slice_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // slice_bytes, prepend=-1)
    )
    for start, stop in itertools.pairwise([*slice_starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def _to_record_batch(group: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in group.columns], group.column_names
    )


def _cast_columns(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return [to_arrow_array(columns[field.name], field.type) for field in schema]


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to current and future executors so it need not be installed on them.

    Skipped if the package was loaded from an archive, since ``spark-submit`` already shipped it.
    """
    package_dir = Path(txnlake.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, generate_scratch_path(spark, "code"))
    archive_name = f"txnlake-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _contexts_with_package.add(spark.sparkContext)
