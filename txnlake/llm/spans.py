"""Remove word or byte spans from documents."""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, struct

from txnlake.functions.names import find_missing_names, columns
from txnlake.llm import arrays
from txnlake.llm.tasks import Columns, map_slices
from txnlake.llm.texts import ByteSequences, Unit, WordSequences

_REMOVAL_SCHEMA = "n_units long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"
_SEPARATE_REMOVAL_SCHEMA = (
    f"{_REMOVAL_SCHEMA}, n_removed_with_passages long,"
    " spans_with_passages array<struct<start: long, stop: long>>, kept_with_passages binary"
)


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    unit: Unit,
    keep: Sequence[str] = (),
    whole_characters: bool = False,
    word_spans: DataFrame | None = None,
    separate_passages: bool = False,
) -> DataFrame:
    """Remove ``spans`` (``doc_id``, ``start``, ``stop``), which may overlap, from ``documents``.

    Returns ``doc_id``, the ``keep`` columns, the text length ``n_units``, ``n_removed``, the merged
    ``spans`` that were removed and the remaining UTF-8 bytes as ``kept``. When the unit is words,
    the remaining words are joined by a single space.

    ``whole_characters`` expands byte spans to character boundaries. ``word_spans`` can be passed
    alongside byte spans to also remove runs of words, including the whitespace between them. With
    ``separate_passages``, word spans apply only to a second set of output columns, suffixed
    ``_with_passages``.
    """
    keep = find_missing_names(dict.fromkeys(["doc_id", *keep]), ["spans"])
    tagged_spans = spans.select("doc_id", "start", "stop", lit(False).alias("in_words"))
    if word_spans is not None:
        tagged_spans = tagged_spans.union(
            word_spans.select("doc_id", "start", "stop", lit(True))
        )
    span = struct("start", "stop", "in_words")
    spans_by_doc = tagged_spans.groupBy("doc_id").agg(collect_list(span).alias("spans"))
    texts = documents.select(columns(dict.fromkeys([*keep, "text"])))
    batch_func, schema = (
        (_remove_batch_spans_separately, _SEPARATE_REMOVAL_SCHEMA)
        if separate_passages
        else (_remove_batch_spans, _REMOVAL_SCHEMA)
    )
    remove_func = functools.partial(
        batch_func, unit=unit, whole_characters=whole_characters
    )
    return map_slices(
        texts.join(spans_by_doc, "doc_id", "left"), remove_func, schema, keep
    )


def _remove_batch_spans_separately(
    batch: pa.RecordBatch, unit: Unit, whole_characters: bool
) -> Columns:
    base_result = _remove_batch_spans(
        batch, unit, whole_characters, with_passages=False
    )
    combined_result = _remove_batch_spans(batch, unit, whole_characters)
    return base_result | {
        f"{name}_with_passages": values for name, values in combined_result.items()
    }


def _remove_batch_spans(
    batch: pa.RecordBatch,
    unit: Unit,
    whole_characters: bool,
    with_passages: bool = True,
) -> Columns:
    units = unit(batch["text"])
    spans, span_offsets = arrays.flatten_list(batch["spans"])
    rows = arrays.parent_indices(span_offsets)
    starts, stops, is_word_span = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    span_matrix = np.stack([rows, starts, stops])
    span_matrix, word_spans = (
        span_matrix[:, ~is_word_span],
        span_matrix[:, is_word_span],
    )
    if with_passages and is_word_span.any():
        span_matrix = np.hstack(
            [
                span_matrix,
                _word_spans_to_byte_spans(WordSequences(batch["text"]), *word_spans),
            ]
        )
    rows = span_matrix[0]
    starts, stops = span_matrix[1:] + units.offsets[rows]
    if whole_characters:
        starts, stops = _expand_to_char_boundaries(units, starts, stops)
    rows, starts, stops = _merge_spans(rows, starts, stops, units.offsets)
    span_offsets = np.searchsorted(rows, np.arange(len(units.offsets)))

    lengths = np.diff(units.offsets)
    removed_counts = arrays.totals(stops - starts, span_offsets)
    retained_starts = np.r_[0, stops]
    retained_positions = arrays.concat_ranges(
        retained_starts, np.r_[starts, units.offsets[-1]] - retained_starts
    )
    bounds = [starts - units.offsets[rows], stops - units.offsets[rows]]
    return {
        "n_units": lengths,
        "n_removed": removed_counts,
        "spans": arrays.to_list_column(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), span_offsets
        ),
        "kept": units.join(
            retained_positions, arrays.lengths_to_offsets(lengths - removed_counts)
        ),
    }


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans in the concatenated texts and return their rows, starts and stops in order."""
    # Insert a one-unit gap between texts so that spans from adjacent texts are not merged.
    starts, stops = arrays.merge_intervals(starts + rows, stops + rows)
    rows = arrays.parent_indices_at(offsets + np.arange(len(offsets)), starts)
    return rows, starts - rows, stops - rows


def _word_spans_to_byte_spans(
    words: WordSequences, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Convert per-text word spans to byte spans, returned as stacked rows, starts and stops."""
    text_starts = words.offsets[rows]
    rows, starts, stops = _merge_spans(
        rows, starts + text_starts, stops + text_starts, words.offsets
    )
    text_starts = words.bytes.offsets[rows]
    return np.stack(
        [rows, words.starts[starts] - text_starts, words.stops[stops - 1] - text_starts]
    )


def _expand_to_char_boundaries(
    text: ByteSequences, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, crossing at most three continuation bytes."""
    is_continuation = np.append(text.is_continuation(), False)
    is_continuation[text.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        stops = stops + is_continuation[stops]
    return starts, stops
