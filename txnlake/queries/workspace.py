"""Access to a data directory's input tables, and scratch workspaces for running jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans.gold import GoldPaths
from txnlake.plans.layout import partition_by_day
from txnlake.plans.silver import verify_ids
from txnlake.schema import DAY_BUCKET
from txnlake.sources.files import Folder
from txnlake.sources.scratch import generate_scratch_path
from txnlake.sources.tables import read_table

# Input tables. Each is a file or directory named ``<name>.parquet`` in the data directory.
SILVER = "silver_transactions"
BRONZE = "bronze_transactions"
RAW = "raw_transactions"
CHANNEL_LOADS = "channel_transactions"
VERDICTS = "label_corrections"
TEXT_DELIVERY = "text_transactions"
SAMPLE_LINES = "sample_csv_lines"
DIRECTORY = "account_places"
PLACES = "places"

_LAKE_LAYERS = {RAW: "raw", BRONZE: "bronze", SILVER: "silver"}

# Lineage metadata added to raw rows during Bronze ingestion.
DELIVERY_TIME = datetime(2024, 5, 1, tzinfo=UTC)
RAW_TRANSACTIONS_PATH = "data/raw/transactions"


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, falling back to its layer directory in a workflow's lake."""
    folder = Folder(spark, data_dir)
    layer = _LAKE_LAYERS.get(name)
    if layer and not folder.exists(f"{name}.parquet") and folder.exists(layer):
        return f"{folder.path}/{layer}"
    return input_path(data_dir, name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, dropping the ``day_bucket`` partition column if present."""
    return read_table(spark, resolve_input_path(spark, data_dir, name), name).drop(
        DAY_BUCKET
    )


class Workspace:
    """A scratch directory for one job's tables, with helpers to stage the job's inputs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = generate_scratch_path(spark, "workspace")
        self.gold_paths = GoldPaths.under(self.path("gold"))
        self._data_dir = data_dir

    def input_path(self, name: str) -> str:
        return resolve_input_path(self.spark, self._data_dir, name)

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self._data_dir, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def stored_silver(self) -> str:
        """Stage a writable, unpartitioned copy of the Silver input and return its path."""
        self.input(SILVER).write.parquet(self.path("silver"))
        return self.path("silver")

    def silver_by_day(self) -> str:
        """Stage Silver partitioned by day with verified IDs, as after a merge. Return its path."""
        partition_by_day(self.spark, self.input_path(SILVER), self.path("silver"))
        verify_ids(self.spark, self.path("silver"))
        return self.path("silver")

    def stored_bronze(self) -> str:
        """Stage an appendable copy of the Bronze input and return its path."""
        self.input(BRONZE).write.parquet(self.path("bronze"))
        return self.path("bronze")

    def csv_sample(self) -> str:
        """Write the sample lines as CSV, partitioned by ``file_name``, and return the path.

        Each partition may contain multiple part files.
        """
        lines_df = self.input(SAMPLE_LINES).sortWithinPartitions("file_name", "line_id")
        writer = lines_df.select("file_name", "line_text").write.partitionBy(
            "file_name"
        )
        writer.text(self.path("sample"))
        return self.path("sample")
