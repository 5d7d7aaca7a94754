"""Partition text so that equal windows are co-located and small indexes can find every repeat.

A window's *anchor* is the minimum hash of the shorter n-grams it contains (a minimizer; Roberts et
al., 2004). Adjacent windows usually share an anchor, and the text covered by such a run of windows
is a *segment*. Equal windows have equal anchors, so an index over the segments for a subset of
anchors contains every occurrence of its windows in the corpus.

Three steps keep these indexes small. Text whose anchor occurs only once cannot repeat and is never
extracted. Identical segments are deduplicated before indexing. Finally, a *hot* anchor, one shared
by many distinct segments (from a footer line, for example), has its segments re-split using longer
anchors, up to the full window length. This bounds the text that any anchor sends to a single task.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from txnlake.llm import arrays
from txnlake.llm.tasks import Columns, map_slices
from txnlake.llm.texts import Unit
from txnlake.operators.skew import HotKeys, lookup
from txnlake.operators.unions import union_by_name
from txnlake.sources.scratch import Scratch

HOT_ANCHOR_SCHEMA = "anchor long, cut boolean"
_SEGMENT_SCHEMA = (
    "anchor long, periodic boolean, doc_id long, start long, stop long, text binary"
)
_LOCATION_SCHEMA = (
    "doc_id long, start long, first int, windows int, anchor long, periodic boolean"
)

# Each re-split of hot segments reduces the possible anchor positions per window by this factor.
_ANCHOR_REFINEMENT = 20


@dataclass(frozen=True)
class AnchoredWindowSpec:
    """Settings for windows of ``length`` units with initial anchors of ``anchor_length`` units.

    An anchor is hot if it occurs in more than ``max_variants`` distinct segments. ``anchor_length``
    and ``max_variants`` only affect how the work is partitioned, not which repeats are found.
    """

    unit: Unit
    length: int
    anchor_length: int
    max_variants: int = 256

    def __post_init__(self):
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                f"No anchor of {self.anchor_length} fits a window of {self.length}"
            )

    def anchor_lengths(self) -> Iterator[int]:
        yield self.anchor_length
        slack = self.length - self.anchor_length
        while slack:
            slack //= _ANCHOR_REFINEMENT
            yield self.length - slack

    def variant_limit(self, anchor_length: int) -> float:
        """Return the number of distinct segments above which an anchor is hot.

        Full-window anchors need no limit: a segment longer than one window can only repeat a
        single unit, so there are few variants.
        """
        return self.max_variants if anchor_length < self.length else math.inf

    def counts(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of windows in each text."""
        return np.maximum(np.diff(offsets) - self.length + 1, 0)


class CandidateSegments(NamedTuple):
    """Segments that may contain repeats. Both DataFrames have ``doc_id``, ``start`` and ``stop``.

    ``variants`` holds the segments to index: the first occurrence of each distinct segment whose
    ``anchor`` also appears in a different ``text`` or repeats within its own. ``window_count`` is
    their total number of windows. ``copies`` holds every segment that has an exact duplicate, with
    ``is_first`` marking the first occurrence.
    """

    variants: DataFrame
    window_count: int
    copies: DataFrame

    def shard_count(self, windows_per_shard: int) -> int:
        return max(1, math.ceil(self.window_count / windows_per_shard))


class IndexIncrement(NamedTuple):
    """One batch's additions to an incremental index, with its newly hot anchors in ``crowded``.

    The ``tier`` column of ``variants`` is the number of times the segment's text was re-split.
    """

    variants: DataFrame
    copies: DataFrame
    crowded: DataFrame


def anchor_shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("anchor"), lit(shard_count))


def find_candidate_segments(
    documents: DataFrame, windows: AnchoredWindowSpec, scratch: Scratch
) -> CandidateSegments:
    """Find the segments of ``documents`` (``doc_id``, ``text``; unique ids) that may repeat."""
    texts = _documents_to_segments(documents)
    variants = []
    window_count = 0
    duplicates = []
    windows_to_index = when(
        ~col("crowded"), col("stop") - col("start") - windows.length + 1
    )
    for anchor_length in windows.anchor_lengths():
        with Scratch(documents.sparkSession) as local_scratch:
            segments = local_scratch.store(
                _extract_shared_anchor_segments(
                    texts, windows, anchor_length, local_scratch
                )
            )
            distinct_segments = local_scratch.store(_deduplicate_segments(segments))
            duplicates.append(scratch.store(_copies(segments, distinct_segments)))
            candidates, metrics = scratch.store_measured(
                _filter_repeated_anchors(
                    distinct_segments,
                    windows.variant_limit(anchor_length),
                    local_scratch,
                ),
                count_if("crowded").alias("crowded"),
                zeroifnull(F.sum(windows_to_index)).alias("windows"),
            )
        variants.append(candidates.where("NOT crowded").drop("crowded"))
        window_count += metrics["windows"]
        if not metrics["crowded"]:
            break
        texts = candidates.where("crowded").select("doc_id", "start", "text")
    return CandidateSegments(
        union_by_name(variants), window_count, union_by_name(duplicates)
    )


def build_index_increment(
    documents: DataFrame,
    windows: AnchoredWindowSpec,
    indexed_segments: DataFrame,
    hot_anchors: DataFrame,
    scratch: Scratch,
) -> IndexIncrement:
    """Find the segments that a batch adds to an incremental index.

    Unlike :func:`find_candidate_segments`, this skips no text, because later documents may repeat
    any of it. ``hot_anchors`` from earlier batches stay hot. When an anchor becomes hot in this
    batch, its ``indexed_segments`` are re-split.
    """
    texts = _documents_to_segments(documents)
    variants = []
    duplicates = []
    hot_anchor_updates = []
    join_on_anchor = functools.partial(
        lookup, on=["anchor"], spread_by=["doc_id", "start"]
    )
    for tier, anchor_length in enumerate(windows.anchor_lengths()):
        segments = scratch.store(_extract_all_segments(texts, windows, anchor_length))
        distinct_segments = scratch.store(_deduplicate_segments(segments))
        duplicates.append(_copies(segments, distinct_segments))
        new_hot_anchors = scratch.store(
            union_by_name(
                [
                    distinct_segments.select("anchor", "n"),
                    indexed_segments.select("anchor"),
                    hot_anchors,
                ]
            )
            .groupBy("anchor")
            .agg(
                count("*").alias("variants"),
                F.max("n").alias("n"),
                F.max("cut").alias("cut"),
            )
            .where(col("variants") > windows.variant_limit(anchor_length))
            .where("n IS NOT NULL AND cut IS NULL")
            .select("anchor", lit(True).alias("cut"))
        )
        hot_anchor_updates.append(new_hot_anchors)
        flagged_segments = join_on_anchor(
            distinct_segments, union_by_name([hot_anchors, *hot_anchor_updates])
        )
        variants.append(
            flagged_segments.where("cut IS NULL").withColumn("tier", lit(tier))
        )
        to_split = union_by_name(
            [
                flagged_segments.where("cut"),
                join_on_anchor(indexed_segments, new_hot_anchors, how="inner"),
            ]
        )
        texts, text_count = scratch.store_counted(
            to_split.select("doc_id", "start", "text")
        )
        if not text_count:
            break
    return IndexIncrement(
        union_by_name(variants),
        union_by_name(duplicates),
        union_by_name(hot_anchor_updates),
    )


def matches_to_spans(
    positions: np.ndarray,
    lengths: np.ndarray | int,
    segments: pa.RecordBatch,
    offsets: np.ndarray,
) -> Columns:
    """Convert matches in the concatenated ``segments`` to spans in their source documents."""
    # Insert a one-unit gap between segments so that matches from adjacent segments are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = positions + arrays.parent_indices_at(offsets, positions)
    starts, stops = arrays.merge_intervals(starts, starts + lengths)
    rows = arrays.parent_indices_at(padded_offsets, starts)
    shift = segments["start"].to_numpy()[rows] - padded_offsets[rows]
    doc_ids = segments["doc_id"].take(rows)
    return {"doc_id": doc_ids, "start": starts + shift, "stop": stops + shift}


class _SegmentLocations(NamedTuple):
    """Segment locations: source row, offset of the first unit in that text, and window count.

    A segment is ``periodic`` if its anchor repeats within it. Only periodic segments can contain
    the same window twice.
    """

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _is_repeated_anchor() -> Column:
    """Return an aggregate over an anchor's segments that is true if the anchor repeats."""
    return ((count("*") > 1) | bool_or("periodic")).alias("recurs")


def _documents_to_segments(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("bigint(doc_id) AS doc_id", "0L AS start", "text")


def _extract_all_segments(
    texts: DataFrame, windows: AnchoredWindowSpec, anchor_length: int
) -> DataFrame:
    def extract_segments(batch: pa.RecordBatch) -> Columns:
        return _slice_segments(
            batch, _locate_segments(batch["text"], windows, anchor_length), windows
        )

    return map_slices(texts, extract_segments, _SEGMENT_SCHEMA)


def _extract_shared_anchor_segments(
    texts: DataFrame, windows: AnchoredWindowSpec, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Extract segments whose anchor occurs more than once. Only anchors are shuffled to find them."""

    def compute_locations(batch: pa.RecordBatch) -> Columns:
        locations = _locate_segments(batch["text"], windows, anchor_length)
        source_keys = {
            name: batch[name].take(locations.row) for name in ("doc_id", "start")
        }
        return source_keys | locations._asdict()

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        locations, offsets = arrays.flatten_list(batch["wanted"])
        fields = (field.to_numpy(zero_copy_only=False) for field in locations.flatten())
        return _slice_segments(
            batch, _SegmentLocations(arrays.parent_indices(offsets), *fields), windows
        )

    with Scratch(texts.sparkSession) as local_scratch:
        all_locations, location_count = local_scratch.store_counted(
            map_slices(texts, compute_locations, _LOCATION_SCHEMA)
        )
        shared_anchors = local_scratch.store(
            all_locations.groupBy("anchor")
            .agg(_is_repeated_anchor())
            .where("recurs")
            .drop("recurs")
        )
        hot_keys = HotKeys.find(all_locations, ["anchor"], location_count)
        locations_by_text = scratch.store(
            lookup(
                all_locations,
                shared_anchors,
                ["anchor"],
                "inner",
                hot=hot_keys,
                spread_by=["doc_id", "first"],
            )
            .groupBy("doc_id", "start")
            .agg(
                collect_list(struct("first", "windows", "anchor", "periodic")).alias(
                    "wanted"
                )
            )
        )
    return map_slices(
        texts.join(locations_by_text, ["doc_id", "start"]),
        extract_segments,
        _SEGMENT_SCHEMA,
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct segment, with its occurrence count ``n``."""
    return (
        segments.groupBy("anchor", "periodic", "text")
        .agg(
            F.min(struct("doc_id", "start", "stop")).alias("first"),
            count("*").alias("n"),
        )
        .select("anchor", "periodic", "first.*", "text", "n")
    )


def _copies(segments: DataFrame, distinct_segments: DataFrame) -> DataFrame:
    """Return all segments that have a duplicate. Joins on position, not text, to avoid skew."""
    return (
        segments.select("doc_id", "start", "stop")
        .join(
            distinct_segments.select("doc_id", "start", "n"),
            ["doc_id", "start"],
            "left",
        )
        .where("n IS NULL OR n > 1")
        .select("doc_id", "start", "stop", col("n").isNotNull().alias("is_first"))
    )


def _filter_repeated_anchors(
    distinct_segments: DataFrame, max_variants: float, scratch: Scratch
) -> DataFrame:
    """Keep segments whose anchor repeats after deduplication; ``crowded`` flags hot anchors."""
    repeated_anchors = scratch.store(
        distinct_segments.groupBy("anchor")
        .agg(_is_repeated_anchor(), (count("*") > max_variants).alias("crowded"))
        .where("recurs")
    )
    candidates = lookup(
        distinct_segments,
        repeated_anchors,
        ["anchor"],
        "inner",
        spread_by=["doc_id", "start"],
    )
    return candidates.select("anchor", "doc_id", "start", "stop", "text", "crowded")


def _locate_segments(
    texts: pa.Array, windows: AnchoredWindowSpec, anchor_length: int
) -> _SegmentLocations:
    units = windows.unit(texts)
    hashes = arrays.rolling_hashes(units.values, anchor_length).view(np.int64)
    anchors = arrays.rolling_min(hashes, windows.length - anchor_length + 1)

    text_starts = units.offsets[:-1]
    window_stops = text_starts + windows.counts(units.offsets)
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.sort(np.concatenate([anchor_changes, text_starts, window_stops]))
    starts = boundaries[:-1][np.diff(boundaries) > 0]
    stops = boundaries[1:][np.diff(boundaries) > 0]
    rows = arrays.parent_indices_at(units.offsets, starts)

    # Periodic text can keep the same anchor indefinitely, so split long runs. Runs that extend
    # past the end of a text produce no segments.
    segments_per_run = -((starts - stops) // windows.length) * (
        starts < window_stops[rows]
    )
    rows = np.repeat(rows, segments_per_run)
    starts = (
        np.repeat(starts, segments_per_run)
        + arrays.concat_ranges(0, segments_per_run) * windows.length
    )
    window_counts = np.minimum(
        np.repeat(stops, segments_per_run) - starts, windows.length
    )

    # If a window starts with its anchor and the next window has the same one, the anchor repeats.
    anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
    is_periodic = np.searchsorted(anchor_starts, starts) < np.searchsorted(
        anchor_starts, starts + window_counts - 1
    )
    return _SegmentLocations(
        rows, starts - text_starts[rows], window_counts, anchors[starts], is_periodic
    )


def _slice_segments(
    batch: pa.RecordBatch, locations: _SegmentLocations, windows: AnchoredWindowSpec
) -> Columns:
    units = windows.unit(batch["text"])
    lengths = locations.windows + windows.length - 1
    positions = arrays.concat_ranges(
        units.offsets[locations.row] + locations.first, lengths
    )
    starts = batch["start"].to_numpy()[locations.row] + locations.first
    return {
        "anchor": locations.anchor,
        "periodic": locations.periodic,
        "doc_id": batch["doc_id"].take(locations.row),
        "start": starts,
        "stop": starts + lengths,
        "text": units.join(positions, arrays.lengths_to_offsets(lengths)),
    }
