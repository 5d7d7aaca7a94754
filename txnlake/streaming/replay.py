"""Replay stored tables into a stream in batches, for backfills or restart testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.draws import uniform_int
from txnlake.sources.files import Folder
from txnlake.streaming.feeds import Feed

NUM_REPLAY_BATCHES = 3


class TableReplay:
    """A Parquet table split randomly into batches that are delivered to a stream on demand.

    Rows are assigned by file name and row index, so duplicates can fall into different batches and
    every batch contains a mix of early and late rows.
    """

    def __init__(
        self, rows: DataFrame, replay_dir: str, num_batches: int = NUM_REPLAY_BATCHES
    ):
        self.deliveries = num_batches
        self._folder = Folder(rows.sparkSession, replay_dir)
        row_position = struct("_metadata.file_name", "_metadata.row_index")
        batched_df = rows.withColumn(
            "delivery", uniform_int(num_batches, row_position, 0, "delivery")
        )
        batched_df.write.partitionBy("delivery").parquet(f"{replay_dir}/waiting")
        max_files_per_batch = max(
            len(self._folder.names(self._waiting(n))) for n in range(num_batches)
        )
        self._folder.make("landing")
        self._no_rows = rows.limit(0)
        self.feed = Feed(
            f"{replay_dir}/landing", files_per_batch=max(max_files_per_batch, 1)
        )

    def land(self, number: int) -> None:
        """Move a batch into the landing directory, or write an empty file if it has no rows."""
        if self._folder.exists(self._waiting(number)):
            self._folder.move(self._waiting(number), f"landing/delivery-{number}")
        else:
            self._no_rows.write.parquet(f"{self.feed.path}/delivery-{number}")

    @staticmethod
    def _waiting(number: int) -> str:
        return f"waiting/delivery={number}"


def drain_with_restart(
    start_query: Callable[[], StreamingQuery], replays: Sequence[TableReplay]
) -> None:
    """Run a stream on all but the last batch, then deliver that batch and restart the stream."""
    for batch_slice in (slice(None, -1), slice(-1, None)):
        for replay in replays:
            for batch_number in range(replay.deliveries)[batch_slice]:
                replay.land(batch_number)
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
