"""Path-based tables, stored as plain directories of files that any standard reader can open.

Writes are committed through :mod:`txnlake.sources.staging`, so an interrupted job leaves the
existing data intact. A table may have two hidden sidecar files: Parquet's ``_common_metadata``,
which exposes columns present only in newer files, and a properties file (``notes``) in which jobs
record their progress.
"""

import functools
import hashlib
import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from txnlake.functions.predicates import is_one_of
from txnlake.schema import DAY_BUCKET, Day, widen
from txnlake.sources import staging
from txnlake.sources.files import Folder
from txnlake.sources.scratch import Scratch

PARQUET = "parquet"

# Formats whose tables consist only of data files. Other formats use their native Spark writer.
_FILE_FORMATS = (PARQUET, "orc", "avro", "json", "csv")

# Snappy, Spark's default codec, cannot compress the hex IDs that dominate a transaction table.
_PARQUET_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"

_PROPERTIES_FILE = "_notes.json"
_COMMON_METADATA_FILE = "_common_metadata"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DELTA_LOG = "_delta_log"
_STREAM_SINK_LOG = "_spark_metadata"


@dataclass(frozen=True)
class StagedWrite:
    """Fully written files that are invisible to the table's readers until committed."""

    table: "Table"
    name: str
    schema: StructType
    by_day: bool
    row_count: int

    def read(self) -> DataFrame:
        reader = self.table.spark.read.format(self.table.file_format).schema(
            self.schema
        )
        return reader.load(f"{self.table.path}/{self.name}")


class Table:
    """A single-writer table that supports full overwrites, day partition overwrites and appends.

    ``what`` is the name used in the error raised when the table is missing. ``table_format`` is
    only needed to create a non-Parquet table or to open one that was created externally.
    As with Spark's overwrite mode, a DataFrame must be reloaded after its files are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        what: str = "Table",
        table_format: str | None = None,
    ):
        self.spark = spark
        self.what = what
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        staging.complete_pending_commit(self.folder)
        self.notes = (
            self.folder.read_json(_PROPERTIES_FILE)
            if self.folder.exists(_PROPERTIES_FILE)
            else {}
        )
        # Reading a Delta table as Parquet would silently return rows from all of its versions.
        detected_format = "delta" if self.folder.exists(_DELTA_LOG) else None
        stored_format = self.notes.pop("format", detected_format)
        self.format = (table_format or stored_format or PARQUET).lower()
        if stored_format not in (None, self.format):
            raise ValueError(
                f"{self.path} is stored as {stored_format}; migrate it to a new path"
            )

    @property
    def file_format(self) -> str:
        return self.format if self.format in _FILE_FORMATS else PARQUET

    @property
    def by_day(self) -> bool:
        """Whether the table is partitioned by ``day_bucket``."""
        return any(name.startswith(f"{DAY_BUCKET}=") for name in self.folder.names())

    def exists(self) -> bool:
        return self.folder.exists(_COMMON_METADATA_FILE) or bool(self.folder.names())

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"{self.what} not found at {self.path}")
        reader = self.spark.read.format(self.format)
        if self.folder.exists(_PROPERTIES_FILE) and self.folder.exists(
            _COMMON_METADATA_FILE
        ):
            return reader.schema(self._summarised_schema()).load(self.path)
        df = reader.option("mergeSchema", True).load(self.path)
        # The type of a partition column cannot be inferred if all its values are null.
        if (DAY_BUCKET, "void") in df.dtypes:
            return reader.schema(_with_day_column_last(df.schema)).load(self.path)
        return df

    def day_fingerprints(self) -> dict[Day, str]:
        """Return a hash of the file names in each day partition.

        Spark never reuses a file name, so any change to a partition changes its hash.
        """
        digests = defaultdict(hashlib.sha256)
        for file in list_data_files(self.read()) if self.by_day else ():
            *_, partition_dir, file_name = file.split("/")
            digests[_parse_day_partition(partition_dir)].update(file_name.encode())
        return {day: digest.hexdigest()[:16] for day, digest in digests.items()}

    def stage(self, rows: DataFrame, by_day: bool = False) -> StagedWrite:
        """Write ``rows`` to the table's staging directory without committing them."""
        self._require_no_stream_log()
        staging_name = staging.generate_staging_name()
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write
        if self.file_format == PARQUET:
            writer.option(
                "compression", self.spark.conf.get(_CODEC_SETTING, _PARQUET_CODEC)
            )
        writer.save(
            f"{self.path}/{staging_name}",
            self.file_format,
            partitionBy=DAY_BUCKET if by_day else None,
        )
        schema = _with_day_column_last(rows.schema) if by_day else rows.schema
        return StagedWrite(self, staging_name, schema, by_day, observation.get["rows"])

    def publish(self, *staged_writes: StagedWrite, notes: dict | None = None) -> None:
        """Commit the staged writes as a full overwrite of the table's data and schema."""
        self._take_in(staged_writes, None, notes)

    def amend(
        self,
        *staged_writes: StagedWrite,
        dropping_days: Collection[Day] = (),
        notes: dict | None = None,
    ) -> None:
        """Drop the given day partitions and commit the staged writes, leaving other files as is."""
        if self.exists() and self.by_day == staged_writes[0].by_day:
            self._take_in(staged_writes, dropping_days, notes)
        elif not self.exists() or self.read().isEmpty():
            self.publish(*staged_writes, notes=notes)
        else:
            raise ValueError(
                f"{self.path} has another layout; it can only be replaced whole"
            )

    def replace(
        self, rows: DataFrame, *, by_day: bool = False, notes: dict | None = None
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(self.stage(rows, by_day), notes=notes)

    def append(
        self, rows: DataFrame, *, by_day: bool = False, notes: dict | None = None
    ) -> None:
        """Append ``rows``. New columns are allowed and read as null for existing rows.

        Column type changes are rejected here because a plain directory does not enforce a schema,
        so the mismatch would otherwise only surface on the next read.
        """
        self._require_no_stream_log()
        if self.exists():
            widen(self.read().schema, rows.schema)
        self.amend(self.stage(rows, by_day), notes=notes)

    def clear(self, schema: StructType, notes: dict) -> None:
        """Truncate a Parquet table and reset its schema to ``schema``."""
        self._switch(self.folder.names(), [], schema, notes)

    def annotate(self, notes: dict) -> None:
        """Merge ``notes`` into the table properties without changing the data."""
        self._switch([], [], None, self.notes | notes)

    def _require_no_stream_log(self) -> None:
        """Reject streaming sink directories, whose readers only see files in the sink log."""
        if self.folder.exists(_STREAM_SINK_LOG):
            raise ValueError(
                f"{self.path} has the {_STREAM_SINK_LOG} of a stream; use a new path"
            )

    def _take_in(
        self,
        staged_writes: Collection[StagedWrite],
        dropped_days: Collection[Day] | None,
        notes: dict | None,
    ) -> None:
        """Commit ``staged_writes``, replacing ``dropped_days``, or the whole table if it is None."""
        if self.format not in _FILE_FORMATS:
            self._hand_to_own_writer(staged_writes, dropped_days)
            self._switch([], [], None, notes)
            return
        existing_names = self.folder.names()
        schemas = [staged.schema for staged in staged_writes]
        if dropped_days is None:
            replaced_names = existing_names
        else:
            replaced_names = [
                name
                for name in existing_names
                if dropped_days and _parse_day_partition(name) in dropped_days
            ]
            schemas.insert(0, self.read().schema)
        schema = functools.reduce(widen, schemas)
        staged_moves = list(
            self._arrivals(staged_writes, set(existing_names) - set(replaced_names))
        )
        if not staged_moves and replaced_names == existing_names:
            # Write an empty file so that standard readers can still infer the schema.
            empty_df = self.spark.read.schema(schema).parquet()
            staged_moves = list(self._arrivals([self.stage(empty_df)], set()))
        self._switch(replaced_names, staged_moves, schema, notes)

    def _arrivals(
        self, staged_writes: Collection[StagedWrite], existing_names: set[str]
    ) -> Iterator[tuple[str, str]]:
        """Yield a (source, destination) pair for each staged entry.

        If the destination partition already exists, the staged files are moved individually.
        """
        for staged in staged_writes:
            for name in self.folder.names(staged.name):
                source = f"{staged.name}/{name}"
                if name in existing_names:
                    files = self.folder.names(source)
                    yield from (
                        (f"{source}/{file}", f"{name}/{file}") for file in files
                    )
                else:
                    existing_names.add(name)
                    yield source, name

    def _hand_to_own_writer(
        self,
        staged_writes: Collection[StagedWrite],
        dropped_days: Collection[Day] | None,
    ) -> None:
        dfs = [staged.read() for staged in staged_writes]
        if dropped_days:
            dfs.append(
                self.read().where(~is_one_of(DAY_BUCKET, dropped_days).eqNullSafe(True))
            )
        combined_df = functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
        )
        mode = "overwrite" if dropped_days is None or dropped_days else "append"
        partition_column = (
            DAY_BUCKET if all(staged.by_day for staged in staged_writes) else None
        )
        with Scratch(self.spark) as scratch:
            writer = scratch.store(combined_df).write
            writer.save(
                self.path, self.format, mode, partition_column, mergeSchema=True
            )

    def _switch(
        self,
        replaced_names: list[str],
        staged_moves: list[tuple[str, str]],
        schema: StructType | None,
        notes: dict | None,
    ) -> None:
        notes = self.notes if notes is None else notes
        sidecar_files = {
            _PROPERTIES_FILE: json.dumps({"format": self.format, **notes}).encode()
        }
        if schema is not None and self.format == PARQUET:
            sidecar_files[_COMMON_METADATA_FILE] = _build_common_metadata(schema)
        staging_name = staging.generate_staging_name()
        for name, content in sidecar_files.items():
            self.folder.write_bytes(f"{staging_name}/{name}", content)
        staged_moves = [
            *staged_moves,
            *((f"{staging_name}/{name}", name) for name in sidecar_files),
        ]
        staging.switch(self.folder, [*replaced_names, *sidecar_files], staged_moves)
        self.notes = notes

    def _summarised_schema(self) -> StructType:
        arrow_schema = pq.read_schema(
            pa.BufferReader(self.folder.read_bytes(_COMMON_METADATA_FILE))
        )
        return StructType.fromJson(json.loads(arrow_schema.metadata[_SPARK_SCHEMA_KEY]))


def read_table(spark: SparkSession, path: str, what: str = "Table") -> DataFrame:
    """Read the table at ``path``. If it is missing, raise ``FileNotFoundError`` naming ``what``."""
    return Table(spark, path, what).read()


def write_table(
    rows: DataFrame, path: str, table_format: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it."""
    table = Table(rows.sparkSession, path, table_format=table_format)
    table.replace(rows, notes={})
    return table.read()


def list_data_files(rows: DataFrame) -> list[str]:
    """Return the sorted input files of ``rows``, excluding Parquet's ``_common_metadata``."""
    return sorted(
        file for file in rows.inputFiles() if not file.endswith(_COMMON_METADATA_FILE)
    )


def require_writable_format(spark: SparkSession, table_format: str) -> None:
    """Raise ``ValueError`` if the session cannot write ``table_format``."""
    try:
        with Scratch(spark) as scratch:
            spark.range(0).write.save(scratch.new_path(), table_format)
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"This Spark session cannot write the format {table_format!r}"
        ) from error


def _build_common_metadata(schema: StructType) -> bytes:
    nullable_schema = schema.toNullable()
    sink = pa.BufferOutputStream()
    arrow_schema = to_arrow_schema(nullable_schema).with_metadata(
        {_SPARK_SCHEMA_KEY: nullable_schema.json()}
    )
    pq.ParquetWriter(sink, arrow_schema).close()
    return sink.getvalue().to_pybytes()


def _with_day_column_last(schema: StructType) -> StructType:
    data_fields = (field for field in schema if field.name != DAY_BUCKET)
    return StructType([*data_fields, StructField(DAY_BUCKET, IntegerType())])


def _parse_day_partition(partition_dir: str) -> Day:
    value = partition_dir.removeprefix(f"{DAY_BUCKET}=")
    return None if value == _NULL_PARTITION else int(value)
