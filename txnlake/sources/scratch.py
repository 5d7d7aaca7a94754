"""Intermediate results stored in the cluster's shared directory, ``spark.checkpoint.dir``.

Writing a result there and reading it back truncates its lineage, makes it resilient to executor
loss and gives the optimizer accurate size statistics.
"""

import functools
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlake.session import temporary_settings
from txnlake.sources.files import Folder, generate_temp_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files of a materialized result are never reused, so clean them up without waiting for GC.
_RELEASE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CountedDataFrame(NamedTuple):
    """A DataFrame with its row count, or a bound on it, for choosing an execution strategy."""

    rows: DataFrame
    count: int


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="txnlake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/txnlake-{label}-{uuid.uuid4().hex}"


class Scratch:
    """A private scratch directory for intermediate tables.

    As a context manager, it deletes its directory on exit. Otherwise the tables are retained, so
    DataFrames returned to the caller remain readable.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = generate_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        path = self.new_path()
        _write_parquet(rows, path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_measured(
        self, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return the named metrics observed during the write."""
        observation = Observation()
        return self.store(rows.observe(observation, *metrics)), observation.get

    def store_counted(self, rows: DataFrame) -> CountedDataFrame:
        """Like :meth:`store`, but also return the row count."""
        materialized_df, metrics = self.store_measured(rows, F.count("*").alias("rows"))
        return CountedDataFrame(materialized_df, metrics["rows"])

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        scratch_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        scratch_path.getFileSystem(hadoop_conf).delete(scratch_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back. The files are not cleaned up."""
    return Scratch(rows.sparkSession).store(rows)


def write_if_absent(rows: DataFrame, folder: Folder, name: str) -> bool:
    """Atomically create the Parquet table ``name``. Return False if it already exists."""
    if folder.exists(name):
        return False
    temp_name = generate_temp_name()
    _write_parquet(rows, f"{folder.path}/{temp_name}")
    return folder.move_once(temp_name, name)


def _write_parquet(rows: DataFrame, path: str) -> None:
    with temporary_settings(rows.sparkSession, _RELEASE_SHUFFLE_FILES):
        rows.write.parquet(path)
