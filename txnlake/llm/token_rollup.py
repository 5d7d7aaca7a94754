"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Each corpus change becomes signed counts: positive for an insert, negative for a delete, and both
for an update. Totals are additive, so the cost of a batch is proportional to its size and the
corpus never needs a full recount.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from txnlake.llm.tasks import Columns, map_slices
from txnlake.llm.tokenizing import TOKENIZER_SLICE_BYTES, Vocabulary
from txnlake.sources.files import Folder
from txnlake.sources.scratch import write_if_absent
from txnlake.sources.tables import Table

GROUP_KEYS = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"
_BATCH_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def count_tokens(documents: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Return ``doc_id``, ``GROUP_KEYS`` and ``n_tokens`` (0 for null or empty text) per row."""
    vocabulary = Vocabulary.load(documents.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return {"n_tokens": np.diff(vocabulary.encode(batch["text"])[1])}

    id_cols = ["doc_id", "source", "lang"]
    counts_df = map_slices(
        documents.select(*id_cols, "text"),
        count_batch_tokens,
        "n_tokens long",
        id_cols,
        TOKENIZER_SLICE_BYTES,
    )
    return counts_df.select(
        *id_cols, lit(version).alias("tokenizer_version"), "n_tokens"
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for inserted documents, given as rows of ``GROUP_KEYS`` and ``n_tokens``."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for deleted documents, given their last recorded counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose count, source, language or tokenizer version changed."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


class TokenRollup:
    """Corpus totals, stored under ``path`` as one small Parquet folder of summed deltas per batch.

    Commits are atomic and idempotent by batch id, so a stream can commit directly from
    ``foreachBatch``. Batches may arrive in any order. Null is a valid grouping key, a null count
    is treated as 0, and rows are not deduplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply ``deltas``. Return False without reading them if the batch is already committed."""
        if not _BATCH_ID_PATTERN.fullmatch(str(batch_id)):
            raise ValueError(
                f"A batch id has only letters, digits, '.', '_' and '-': {batch_id!r}"
            )
        return write_if_absent(
            _sum_deltas(deltas), self._folder, f"batch_id={batch_id}"
        )

    def batch_ids(self) -> list[str]:
        return [name.removeprefix("batch_id=") for name in self._folder.names()]

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per key, omitting keys where both net to 0.

        A negative total means more was deleted than inserted, which indicates a missing batch.
        """
        return self._brought_up_to(self._balance(), self.batch_ids())

    def consolidate(self) -> None:
        """Compact new batches into a snapshot, so :meth:`totals` reads only it and later batches.

        Totals are unchanged, and concurrent commits are safe. Only one job may consolidate at a
        time, and any totals DataFrame created beforehand must be reloaded.
        """
        snapshot = self._balance()
        batch_ids = self.batch_ids()
        snapshot.replace(
            self._brought_up_to(snapshot, batch_ids), notes={"batch_ids": batch_ids}
        )

    def _balance(self) -> Table:
        return Table(self._spark, f"{self._folder.path}/_consolidated/balance")

    def _brought_up_to(self, snapshot: Table, batch_ids: list[str]) -> DataFrame:
        """Sum ``snapshot`` and any of the given batches that it does not yet include."""
        compacted_ids = set(snapshot.notes.get("batch_ids", ()))
        paths = [
            f"{self._folder.path}/batch_id={batch_id}"
            for batch_id in batch_ids
            if batch_id not in compacted_ids
        ]
        if compacted_ids:
            paths.append(snapshot.path)
        return _sum_deltas(self._spark.read.schema(_TOTALS_SCHEMA).parquet(*paths))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(key).cast("string") for key in GROUP_KEYS),
        lit(sign).cast("long").alias("n_documents"),
        (sign * zeroifnull(col("n_tokens").cast("long"))).alias("n_tokens"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas per key. With partial aggregation, a hot key shuffles only one row per task."""
    totals = deltas.groupBy(*GROUP_KEYS).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return totals.where("n_documents != 0 OR n_tokens != 0")
