"""Remove long repeated byte strings and passages using a log-structured suffix array index.

Text is indexed in batches. Each batch gets a suffix array, which is merge-scanned against the
existing levels to find suffixes that match over a full window. Levels with the same number of
batches are then merged, as in a binary counter (Bentley and Saxe, 1980), so ``n`` batches produce
at most ``log2(n) + 1`` levels and each byte is rewritten at most that many times.

Every level is sharded by anchor (see :mod:`txnlake.llm.stretches`). Equal windows always hash to
the same shard, so each task processes a few small suffix arrays without missing any matches.
"""

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from txnlake.llm import arrays, stretches
from txnlake.llm.identity import (
    nest_other_columns,
    deduplicate_by_id,
    unnest_other_columns,
)
from txnlake.llm.spans import remove_spans
from txnlake.llm.stretches import AnchoredWindowSpec
from txnlake.llm.tasks import Columns, map_cogroups
from txnlake.llm.texts import ByteSequences, WordSequences
from txnlake.operators.unions import union_by_name
from txnlake.sources.files import Folder
from txnlake.sources.scratch import Scratch, materialize, write_if_absent

BYTE_WINDOW_SPEC = AnchoredWindowSpec(
    ByteSequences, length=400, anchor_length=64, max_variants=128
)
WORD_WINDOW_SPEC = AnchoredWindowSpec(
    WordSequences, length=50, anchor_length=10, max_variants=128
)
SUFFIXES_PER_SHARD = 32_768

_SEGMENT_FIELDS = ["anchor", "doc_id", "start", "text"]
_LEVEL_SCHEMA = (
    "shard long, batch long, suffixes binary,"
    " stretches array<struct<anchor: long, doc_id: long, start: long, text: binary>>,"
    " matches array<struct<doc_id: long, start: long, stop: long>>"
)


def remove_repeated_bytes(
    documents: DataFrame,
    windows: AnchoredWindowSpec = BYTE_WINDOW_SPEC,
    *,
    batches: int = 4,
    suffixes_per_shard: int = SUFFIXES_PER_SHARD,
    whole_characters: bool = False,
    keep: Sequence[str] = (),
    passages: AnchoredWindowSpec | None = None,
    apart: bool = False,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Windows are matched on the original input and never cross document boundaries. The corpus is
    indexed in ``batches``. Because it is fully known up front, text that cannot repeat is skipped
    and identical segments are indexed once. With ``passages``, repeated word windows are also
    removed, regardless of the whitespace between the words.

    Expects ``doc_id`` and ``text``. Returns ``doc_id``, the ``keep`` columns, ``n_bytes``,
    ``n_removed``, the removed ``spans`` and the remaining bytes as ``kept``, which may contain
    partial characters unless ``whole_characters`` is set. Null text is treated as empty. Rows with
    a null id are dropped, and ids are deduplicated by keeping the text that sorts last.

    With ``apart``, those columns reflect ``windows`` only. The result of also removing ``passages``
    is returned in ``n_removed_with_passages``, ``spans_with_passages`` and ``kept_with_passages``.
    """
    documents = deduplicate_by_id(documents, "doc_id", ["text", *keep])
    spans = _find_repeated_spans(documents, windows, batches, suffixes_per_shard)
    word_spans = passages and _find_repeated_spans(
        documents, passages, batches, suffixes_per_shard
    )
    cleaned = remove_spans(
        documents, spans, ByteSequences, keep, whole_characters, word_spans, apart
    )
    return cleaned.withColumnRenamed("n_units", "n_bytes")


def strip_repeated_text(
    documents: DataFrame,
    windows: AnchoredWindowSpec = BYTE_WINDOW_SPEC,
    passages: AnchoredWindowSpec | None = None,
) -> DataFrame:
    """Apply :func:`remove_repeated_bytes` to ``text``, preserving all other columns.

    Only whole characters are removed, so the text stays valid UTF-8. Null text becomes empty.
    """
    nested = nest_other_columns(documents)
    cleaned = remove_repeated_bytes(
        nested, windows, whole_characters=True, keep=["others"], passages=passages
    )
    stripped = cleaned.withColumn("text", col("kept").cast("string"))
    return unnest_other_columns(stripped, documents.columns)


def _find_repeated_spans(
    documents: DataFrame,
    windows: AnchoredWindowSpec,
    batches: int,
    suffixes_per_shard: int,
) -> DataFrame:
    """Return the spans covered by repeated windows, measured in ``windows.unit``."""
    with Scratch(documents.sparkSession) as scratch:
        candidates = stretches.find_candidate_segments(documents, windows, scratch)
        shards = candidates.shard_count(suffixes_per_shard)
        index = SuffixIndex(documents.sparkSession, scratch.new_path(), shards, windows)
        variants = candidates.variants.withColumn("tier", lit(0))
        batch_number = pmod(xxhash64("doc_id"), lit(batches)) + 1
        matches = [
            index.add_stretches(number, variants.where(batch_number == number))
            for number in range(1, batches + 1)
        ]
        return materialize(
            union_by_name([candidates.copies.drop("is_first"), *matches])
        )


class SuffixIndex:
    """An incremental index, stored as Parquet tables under ``path``, that later runs can extend.

    The level written by batch ``n`` covers as many batches as the value of the lowest set bit of
    ``n``, so the batch count alone determines the active levels. Merged levels are not deleted.
    ``shards`` cannot change after the first batch: allow one per ``SUFFIXES_PER_SHARD`` expected
    bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int,
        windows: AnchoredWindowSpec = BYTE_WINDOW_SPEC,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shards = shards
        self._windows = windows
        layout = {
            "shards": shards,
            "window": windows.length,
            "anchor": windows.anchor_length,
        }
        if windows.unit is WordSequences:
            layout["unit"] = "words"
        if not self._folder.exists("_layout.json"):
            self._folder.create_json("_layout.json", layout)
        elif (stored := self._folder.read_json("_layout.json")) != layout:
            raise ValueError(
                f"The index at {path} was built with {stored}, not {layout}"
            )

    def add_documents(self, number: int, documents: DataFrame) -> DataFrame:
        """Index ``documents`` as batch ``number`` (1, 2, ...). Their ids must be new to the index.

        Returns the repeated spans (``doc_id``, ``start``, ``stop``) detected by this batch,
        including spans in earlier batches. Idempotent: adding a batch again leaves the index
        unchanged and returns the same spans.
        """
        self._require_next(number)
        documents = deduplicate_by_id(documents, "doc_id", ["text"])
        indexed_segments = self._read_levels(get_active_levels(number - 1)).select(
            inline("stretches")
        )
        hot_anchors = self._read(
            map(_hot_anchor_table_name, range(1, number)), stretches.HOT_ANCHOR_SCHEMA
        )
        with Scratch(self._spark) as scratch:
            increment = stretches.build_index_increment(
                documents, self._windows, indexed_segments, hot_anchors, scratch
            )
            write_if_absent(
                increment.crowded, self._folder, _hot_anchor_table_name(number)
            )
            matches = self.add_stretches(number, increment.variants)
            return materialize(matches.unionByName(increment.copies.drop("is_first")))

    def add_stretches(self, number: int, new: DataFrame) -> DataFrame:
        """Like :meth:`add_documents`, but for segments that have already been extracted.

        Each ``tier`` has its own shards, so re-indexed text never matches itself.
        """
        self._require_next(number)
        shard_id = col("tier").cast("long") * self._shards + stretches.anchor_shard_id(
            self._shards
        )
        sharded_segments = new.select(shard_id.alias("shard"), *_SEGMENT_FIELDS)
        existing_levels = self._read_levels(get_active_levels(number - 1)).drop(
            "matches"
        )
        extend_shard = functools.partial(
            _extend_shard, number=number, windows=self._windows
        )
        level = map_cogroups(
            sharded_segments, existing_levels, "shard", extend_shard, _LEVEL_SCHEMA
        )
        write_if_absent(level, self._folder, _level_table_name(number))
        return self._read_levels([number]).select(inline("matches"))

    def _require_next(self, number: int) -> None:
        if number < 1 or (
            number > 1 and not self._folder.exists(_level_table_name(number - 1))
        ):
            raise ValueError(
                f"Batch {number} does not follow the last one in {self._folder.path}"
            )

    def _read_levels(self, batch_numbers: Iterable[int]) -> DataFrame:
        return self._read(map(_level_table_name, batch_numbers), _LEVEL_SCHEMA)

    def _read(self, table_names: Iterable[str], schema: str) -> DataFrame:
        paths = (f"{self._folder.path}/{name}" for name in table_names)
        return self._spark.read.schema(schema).parquet(*paths)


def get_active_levels(batch_count: int) -> list[int]:
    """Return the batch numbers whose tables make up the index, from smallest level to largest."""
    levels = []
    while batch_count:
        levels.append(batch_count)
        batch_count &= batch_count - 1
    return levels


def _level_table_name(number: int) -> str:
    return f"through_batch_{number}"


def _hot_anchor_table_name(number: int) -> str:
    return f"crowded_by_batch_{number}"


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over concatenated segments, sorted by the first window of each suffix.

    Only suffixes that contain a full window are included. Words are compared by 64-bit hash.
    """

    stretches: pa.RecordBatch
    units: np.ndarray
    offsets: np.ndarray
    suffixes: np.ndarray
    windows: AnchoredWindowSpec

    @classmethod
    def build(
        cls, segments: pa.RecordBatch, windows: AnchoredWindowSpec
    ) -> "SuffixArray":
        units = windows.unit(segments["text"])
        unsorted = cls(
            segments,
            units.values,
            units.offsets,
            _starts(units.offsets, windows),
            windows,
        )
        order = np.argsort(unsorted.heads, kind="stable")
        return replace(unsorted, suffixes=unsorted.suffixes[order])

    @classmethod
    def unpack(
        cls, segments: pa.RecordBatch, packed: bytes, windows: AnchoredWindowSpec
    ) -> "SuffixArray":
        units = windows.unit(segments["text"])
        starts = _starts(units.offsets, windows)
        suffixes = starts[np.frombuffer(packed, _min_uint_dtype(len(starts)))]
        return cls(segments, units.values, units.offsets, suffixes, windows)

    def pack(self) -> bytes:
        """Serialize the suffixes as ordinals in text order, typically two bytes each."""
        segment_indices = arrays.parent_indices(self.offsets)[self.suffixes]
        ordinals = self.suffixes - (self.windows.length - 1) * segment_indices
        return ordinals.astype(_min_uint_dtype(len(ordinals))).tobytes()

    @functools.cached_property
    def heads(self) -> np.ndarray:
        """The first window of each suffix, in suffix array order."""
        length = self.windows.length
        itemsize = self.units.itemsize
        window_count = max(len(self.units) - length + 1, 0)
        return np.ndarray(
            window_count, f"S{length * itemsize}", self.units, strides=itemsize
        )[self.suffixes]

    def inner_matches(self) -> np.ndarray:
        """Return the ranks of suffixes whose window equals that of an adjacent suffix."""
        match_ranks = np.flatnonzero(self.heads[1:] == self.heads[:-1])
        return np.r_[match_ranks, match_ranks + 1]

    def scan(self, other: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan both arrays and return the ranks of equal windows in ``self`` and ``other``.

        If ``other`` has several equal windows, only the first is returned. The rest were already
        reported when they were added.
        """
        insertion_points = np.searchsorted(other.heads, self.heads)
        ranks = np.flatnonzero(insertion_points < len(other.suffixes))
        ranks = ranks[other.heads[insertion_points[ranks]] == self.heads[ranks]]
        return ranks, insertion_points[ranks]

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two suffix arrays and their segments without re-sorting."""
        insertion_points = np.searchsorted(other.heads, self.heads)
        suffixes = np.insert(
            other.suffixes, insertion_points, self.suffixes + len(other.units)
        )
        segments = pa.concat_batches([other.stretches, self.stretches])
        units = np.concatenate([other.units, self.units])
        offsets = np.r_[other.offsets[:-1], self.offsets + len(other.units)]
        return SuffixArray(segments, units, offsets, suffixes, self.windows)

    def spans(self, ranks: np.ndarray) -> pa.RecordBatch:
        """Return the document spans covered by the windows at ``ranks``."""
        span_columns = stretches.matches_to_spans(
            self.suffixes[ranks], self.windows.length, self.stretches, self.offsets
        )
        return pa.record_batch(span_columns)


def _starts(offsets: np.ndarray, windows: AnchoredWindowSpec) -> np.ndarray:
    return arrays.concat_ranges(offsets[:-1], windows.counts(offsets))


def _min_uint_dtype(count: int) -> np.dtype:
    return np.min_scalar_type(count).newbyteorder("<")


def _extend_shard(
    new: pa.RecordBatch,
    levels: pa.RecordBatch,
    number: int,
    windows: AnchoredWindowSpec,
) -> Columns:
    """Index one shard of batch ``number`` and return its new level with the matches found."""
    new_segments = pa.record_batch(new.select(_SEGMENT_FIELDS).columns, _SEGMENT_FIELDS)
    merged = new_array = SuffixArray.build(new_segments, windows)
    matched_ranks = [new_array.inner_matches()]
    matches = []
    active_levels = get_active_levels(number)
    for row in np.argsort(-levels["batch"].to_numpy()):
        indexed_segments = pa.record_batch(
            levels["stretches"][row].values.flatten(), _SEGMENT_FIELDS
        )
        level = SuffixArray.unpack(
            indexed_segments, levels["suffixes"][row].as_py(), windows
        )
        new_ranks, level_ranks = new_array.scan(level)
        matched_ranks.append(new_ranks)
        matches.append(level.spans(level_ranks))
        if levels["batch"][row].as_py() not in active_levels:
            merged = merged.merge(level)
    matches.append(new_array.spans(np.concatenate(matched_ranks)))

    def to_single_row_list(rows: pa.RecordBatch) -> pa.Array:
        return arrays.to_list_column(rows.to_struct_array(), np.array([0, len(rows)]))

    return {
        "shard": (new if len(new) else levels)["shard"][:1],
        "batch": [number],
        "stretches": to_single_row_list(merged.stretches),
        "suffixes": [merged.pack()],
        "matches": to_single_row_list(pa.concat_batches(matches)),
    }
