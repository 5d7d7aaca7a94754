"""File sources, trigger configuration and sinks shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from txnlake.schema import CHANGE_TYPE, widen
from txnlake.sources.files import Folder, require_path
from txnlake.sources.scratch import Scratch, write_if_absent
from txnlake.sources.tables import Table

MICRO_BATCH_ID = "micro_batch"


@dataclass(frozen=True)
class Feed:
    """A Parquet landing directory with an optional limit on files per micro-batch.

    A stream reads only the columns in its schema. ``extra_columns`` extends that schema with a DDL
    string such as ``"channel STRING"``; these columns are null for files that lack them.
    """

    path: str
    files_per_batch: int | None = None
    extra_columns: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        require_path(spark, self.path, "Landing folder")
        if Table(spark, self.path).by_day:
            raise ValueError(
                f"{self.path} is not a landing folder: its days get rewritten. Follow a change feed"
            )
        if self.extra_columns:
            schema = widen(schema, StructType.fromDDL(self.extra_columns))
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def read_changes(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read Silver's change feed, or a directory of new transactions (null ``change_type``)."""
        return self.read(
            spark, StructType([*schema, StructField(CHANGE_TYPE, StringType())])
        )


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch, which may be reprocessed after a restart."""

    spark: SparkSession
    rows: DataFrame
    number: int
    scratch: Scratch

    def table(self, path: str) -> Table:
        return Table(self.spark, path)

    def append_once(self, df: DataFrame, path: str) -> None:
        """Idempotently write ``df`` to this micro-batch's partition of the table at ``path``."""
        write_if_absent(df, Folder(self.spark, path), f"{MICRO_BATCH_ID}={self.number}")


@dataclass(frozen=True)
class StreamRun:
    """A stream's checkpoint location and trigger interval (for example, ``"1 minute"``).

    Without an ``interval``, the stream processes all available data and then stops.
    """

    checkpoint_path: str
    interval: str | None = None

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet directory. Spark's sink log provides exactly-once semantics."""
        return self._start(df.writeStream.format("parquet").option("path", path))

    def keep_current(self, aggregated_df: DataFrame, path: str) -> StreamingQuery:
        """Idempotently overwrite a table with the complete aggregate after each micro-batch.

        Intended for daily or windowed aggregates, whose size does not grow with input row count.
        """

        def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
            Table(batch_df.sparkSession, path).replace(batch_df)

        return self._start(
            aggregated_df.writeStream.outputMode("complete").foreachBatch(
                overwrite_table
            )
        )

    def for_each_batch(
        self,
        df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Process each micro-batch with ``batch_handler``, which must be idempotent."""
        # Read tables with the caller's session, since the stream's session may have AQE disabled.
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(spark) as scratch:
                batch_handler(MicroBatch(spark, batch_df, batch_id, scratch))

        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .start()
        )
