"""Pack tokenized documents into training sequences with minimal padding.

The planner (:mod:`txnlake.llm.packing_plan`) only receives a histogram of segment lengths. Its plan
becomes a slot table, and the n-th segment of each length is assigned the n-th slot of that length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from txnlake.functions.names import find_missing_names, column, columns
from txnlake.llm import arrays
from txnlake.llm.identity import deduplicate_by_id
from txnlake.llm.packing_plan import PackingPattern, plan_packing
from txnlake.llm.ranking import rank_within_group
from txnlake.llm.tasks import Columns, map_slices
from txnlake.llm.tokenizing import TOKENIZER_SLICE_BYTES, Vocabulary
from txnlake.sources.scratch import Scratch, materialize

MAX_SEQUENCE_LENGTH = 4096


def tokenize_into_segments(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append an EOS token and split into segments.

    Returns ``doc_id``, ``piece`` (zero-based segment index), ``start`` (token offset in the
    document), ``length`` and the binary-encoded ``token_ids``. Only a document's last segment can
    be shorter than ``capacity``. Null or empty text yields one segment with just ``eos_token_id``.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    """
    vocabulary = Vocabulary.load(documents.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = vocabulary.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        segment_counts = -(-doc_lengths // capacity)
        doc_indices = arrays.parent_indices(arrays.lengths_to_offsets(segment_counts))
        segment_indices = arrays.concat_ranges(0, segment_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - segment_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": segment_indices,
            "start": segment_indices * capacity,
            "length": lengths,
            "token_ids": arrays.to_binary_column(
                np.insert(token_ids, offsets[1:], eos_token_id),
                arrays.lengths_to_offsets(lengths),
            ),
        }

    return map_slices(
        deduplicate_by_id(documents, "doc_id", ["text"]),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
        slice_bytes=TOKENIZER_SLICE_BYTES,
    )


def pack(segments: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each segment a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    ``segments`` must be unique on (``doc_id``, ``piece``) and have a ``length`` from 1 to
    ``capacity``; any other length raises ``ValueError``. Other columns pass through, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Segments of equal length are
    assigned in key order.
    """
    passthrough_cols = find_missing_names(segments.columns, ["sequence_id", "offset"])
    with Scratch(segments.sparkSession) as scratch:
        stored = scratch.store(
            segments.select(
                "doc_id",
                "piece",
                "length",
                struct(*columns(passthrough_cols)).alias("row"),
            )
        )
        slots = _build_slot_table(
            plan_packing(_compute_length_histogram(stored, capacity)), capacity
        )
        ranked = rank_within_group(
            stored, col("length"), ["doc_id", "piece"], "rank", scratch
        )
        # Safe to broadcast: at most a few dozen slots per length, regardless of corpus size.
        slots_df = broadcast(segments.sparkSession.createDataFrame(slots))
        joined = ranked.join(slots_df, "length").withColumn(
            "nth", expr("rank - first_rank")
        )
        return materialize(
            joined.where("nth >= 0 AND nth < sequences * per_sequence").select(
                *(column("row")[name].alias(name) for name in passthrough_cols),
                expr("first_sequence + nth DIV per_sequence").alias("sequence_id"),
                expr("first_offset + nth % per_sequence * length").alias("offset"),
            )
        )


def assemble_sequences(packed_segments: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids`` with the ``doc_ids`` and ``offsets`` of its segments."""
    segments = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return packed_segments.groupBy("sequence_id").agg(
        aggregate(
            segments["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        segments["doc_id"].alias("doc_ids"),
        segments["offset"].alias("offsets"),
    )


def _compute_length_histogram(segments: DataFrame, capacity: int) -> np.ndarray:
    """Count segments by length. Invalid lengths share bin 0, to bound the result, and raise."""
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    length_counts = segments.groupBy(length_bin.alias("length")).count().toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[length_counts["length"].to_numpy()] = length_counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_table(patterns: list[PackingPattern], capacity: int) -> pa.Table:
    """Build one row per pattern run, mapping a range of segment ranks to sequences and offsets."""
    names = [
        "length",
        "first_rank",
        "sequences",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    slots = []
    next_rank = [0] * (capacity + 1)
    first_sequence = 0
    for runs, sequence_count in patterns:
        offset = 0
        for length, per_sequence in runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    sequence_count,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += sequence_count * per_sequence
            offset += length * per_sequence
        first_sequence += sequence_count
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)
