"""Remove repeated passages with relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference and is split into blocks, each with an index of its windows.
Each text is parsed greedily into factors: the longest runs of words that also occur earlier in the
reference. Factors at least one window long are duplicates. A standard parse would miss repeats that
cross a factor boundary, so parsing resumes ``window - 1`` words before the end of each factor.

Parsing every text against every block would be quadratic. Blocks are therefore partitioned by
anchor (see :mod:`txnlake.llm.stretches`), which guarantees that only one block can contain long
factors for a given text segment.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnlake.llm import arrays, stretches
from txnlake.llm.identity import deduplicate_by_id
from txnlake.llm.spans import remove_spans
from txnlake.llm.stretches import AnchoredWindowSpec
from txnlake.llm.tasks import Columns, map_groups
from txnlake.llm.texts import WordSequences
from txnlake.sources.scratch import Scratch, materialize

PASSAGE_WINDOW_SPEC = AnchoredWindowSpec(WordSequences, length=20, anchor_length=6)
WINDOWS_PER_BLOCK = 8192


def remove_repeated_passages(
    documents: DataFrame,
    windows: AnchoredWindowSpec = PASSAGE_WINDOW_SPEC,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Remove every word covered by a word window that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document, so the first
    occurrence of each passage is kept. Windows are matched on the input, before any removal.

    Expects ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed
    word ``spans`` and the remaining ``text``, joined with single spaces. Null text has no words.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    """
    documents = deduplicate_by_id(documents, "doc_id", ["text"])
    spans = _find_duplicate_spans(documents, windows, windows_per_block)
    return remove_spans(documents, spans, WordSequences).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


def _find_duplicate_spans(
    documents: DataFrame, windows: AnchoredWindowSpec, windows_per_block: int
) -> DataFrame:
    with Scratch(documents.sparkSession) as scratch:
        candidates = stretches.find_candidate_segments(documents, windows, scratch)
        block_id = stretches.anchor_shard_id(candidates.shard_count(windows_per_block))
        factors = map_groups(
            candidates.variants.select(
                block_id.alias("block"), "doc_id", "start", "text"
            ),
            ["block"],
            functools.partial(_parse_block, window=windows.length),
            "doc_id long, start long, stop long",
        )
        # An exact duplicate of an earlier segment parses into a single factor.
        exact_duplicates = candidates.copies.where("NOT is_first").drop("is_first")
        return materialize(factors.unionByName(exact_duplicates))


def _parse_block(block: pa.RecordBatch, window: int) -> Columns:
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = WordSequences(block["text"])
    starts, lengths = find_long_factors(words.ids, words.offsets, window)
    return stretches.matches_to_spans(starts, lengths, block, words.offsets)


def find_long_factors(
    word_ids: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of factors of at least ``window`` words.

    A factor can reference any match that starts before it. Parsing is vectorised across texts,
    advancing each by one factor per iteration.
    """
    first_occurrences = _find_first_occurrences(word_ids, offsets, window)
    repeat_starts = np.r_[
        np.flatnonzero(first_occurrences < np.arange(len(word_ids))), len(word_ids)
    ]
    cursors, ends = offsets[:-1], offsets[1:]
    factor_starts = [cursors[:0]]
    factor_lengths = [cursors[:0]]
    while len(cursors):
        # Skip literals, i.e. words at which no long factor starts.
        starts = repeat_starts[np.searchsorted(repeat_starts, cursors)]
        starts, ends = starts[starts < ends], ends[starts < ends]
        source_starts = first_occurrences[starts]
        max_lengths = np.minimum(
            ends - starts,
            offsets[arrays.parent_indices_at(offsets, source_starts) + 1]
            - source_starts,
        )
        lengths = _extend_matches(word_ids, starts, source_starts, max_lengths, window)
        factor_starts.append(starts)
        factor_lengths.append(lengths)
        cursors = starts + lengths - window + 1
    return np.concatenate(factor_starts), np.concatenate(factor_lengths)


def _find_first_occurrences(
    word_ids: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Map each position in a block to the first occurrence of its window, by exact comparison."""
    first_occurrences = np.arange(len(word_ids))
    positions = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    flat_windows = word_ids[positions[:, None] + np.arange(window)].ravel()
    window_ids, distinct_windows = arrays.dictionary_encode(
        arrays.to_binary_column(flat_windows, np.arange(len(positions) + 1) * window)
    )
    min_positions = np.full(len(distinct_windows), len(word_ids))
    np.minimum.at(min_positions, window_ids, positions)
    first_occurrences[positions] = min_positions[window_ids]
    return first_occurrences


def _extend_matches(
    word_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    max_lengths: np.ndarray,
    initial_length: int,
) -> np.ndarray:
    """Extend each match from ``initial_length`` to its first mismatch, up to ``max_lengths``."""
    lengths = np.full(len(starts), initial_length)
    active = np.arange(len(starts))
    while len(active := active[lengths[active] < max_lengths[active]]):
        active_lengths = lengths[active]
        active = active[
            word_ids[starts[active] + active_lengths]
            == word_ids[source_starts[active] + active_lengths]
        ]
        lengths[active] += 1
    return lengths
