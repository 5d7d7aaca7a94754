"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010).

Each document is reduced to LSH band keys and a signature made of the low bits of its MinHash
values. Documents that share a band are candidates. Their Jaccard similarity is estimated from their
signatures, and only pairs that may reach the threshold have their texts fetched and their full
shingle sets compared.

Large groups are processed in linear time:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket's members are compared with its first member only, which connects clusters of near
   duplicates.
3. Buckets that are still oversized, for example because of a shared passage, are pruned of members
   that provably have too much unique text to match. The rest are compared with the member that has
   the fewest unique shingles.
4. Members outside their bucket's largest component are compared with the whole bucket, so that
   every candidate pair that could merge two components is checked.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    struct,
)

from txnlake.llm import arrays
from txnlake.llm.identity import (
    nest_other_columns,
    deduplicate_by_id,
    unnest_other_columns,
)
from txnlake.llm.tasks import Columns, map_groups, map_slices
from txnlake.llm.texts import WordSequences
from txnlake.llm.tiles import TILE_KEYS, Pairs, deal_into_tiles, mark_active_members
from txnlake.operators.network.components import connected_components
from txnlake.operators.skew import broadcast_if_small, lookup
from txnlake.sources.scratch import CountedDataFrame, Scratch, materialize

# Approximate maximum number of shingles per tile block, regardless of document length.
_SHINGLES_PER_BLOCK = 1 << 20

# Pairs estimated up to this many standard errors below the threshold are still verified exactly.
_ESTIMATE_TOLERANCE = 5

_SKETCH_COLUMNS = ("n_shingles", "buckets", "signature")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_rows) ** bands``,
    which is 3 in a million at 0.8 with the defaults. ``bits`` is the number of bits kept from each
    MinHash value: 1, 2, 4 or 8.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    bits: int = 4
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError(
                f"Cannot pack minima of {self.bits} bits; use 1, 2, 4 or 8"
            )

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        """The similarity estimate below which a pair almost certainly misses the threshold."""
        threshold = self.threshold_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return threshold - _ESTIMATE_TOLERANCE * std_error - 1 / self.permutations

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as flat values and offsets."""
        words = WordSequences(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        # Zero-pad non-empty texts shorter than a shingle so that they produce exactly one.
        padded_offsets = arrays.lengths_to_offsets(
            np.where(counts > 0, np.maximum(counts, self.shingle_words), 0)
        )
        values = np.zeros(padded_offsets[-1], np.uint64)
        values[arrays.concat_ranges(padded_offsets[:-1], counts)] = words.values
        n_windows = np.maximum(np.diff(padded_offsets) - self.shingle_words + 1, 0)
        hashes = arrays.rolling_hashes(values, self.shingle_words)
        hashes = hashes[arrays.concat_ranges(padded_offsets[:-1], n_windows)]
        offsets = arrays.lengths_to_offsets(n_windows)
        for start, stop in itertools.pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets[:-1][n_windows > 0]] = True
        return hashes[is_first_occurrence], arrays.lengths_to_offsets(
            arrays.totals(is_first_occurrence, offsets)
        )

    def minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values. Each permutation multiplies by an odd number."""
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 31, size=self.permutations
        )
        values = (hashes >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(values)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for index, multiplier in enumerate((2 * multipliers + 1).astype(np.uint32)):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, index] = np.minimum.reduceat(permuted, starts)
        # Bit mixing makes the low bits uniform and keeps values distinct across permutations.
        return arrays.mix64(
            min_hashes + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        return (
            min_hashes.reshape(len(min_hashes), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words."""
        values_per_word = 64 // self.bits
        low_bits = np.pad(
            min_hashes & (2**self.bits - 1),
            [(0, 0), (0, -self.permutations % values_per_word)],
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            (low_bits.reshape(len(low_bits), -1, values_per_word) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the similarity of all left/right signature pairs, correcting for collisions."""
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        diff_bits = left.view(np.uint64)[:, None] ^ right.view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=2)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )


def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Cluster ``documents`` (``doc_id``, ``text``) whose shingle sets meet the similarity threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that id equals ``doc_id``). ASCII letters are lowercased. A
    text with fewer words than a shingle counts as one shingle; a null, empty or blank text has none
    and matches nothing. Rows with a null id are dropped, and duplicate ids keep their greatest text.
    """
    documents = deduplicate_by_id(documents, "doc_id", ["text"])
    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.store(sketch(documents, method))
        distinct_sketches, distinct_count = scratch.store_counted(
            sketches.where("n_shingles > 0")
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(first(name).alias(name) for name in _SKETCH_COLUMNS),
            )
        )
        members = _get_candidate_members(distinct_sketches, scratch)
        candidates = scratch.store(
            members.groupBy("doc_id")
            .agg(collect_list("bucket").alias("groups"))
            .join(distinct_sketches.select("doc_id", "signature"), "doc_id")
        )
        merge_fn = functools.partial(
            _merge_components, documents=documents, method=method, scratch=scratch
        )
        ungrouped_df = candidates.withColumn("groups", F.slice("groups", 1, 0))
        merges = [merge_fn(_group_by_first_member(members), ungrouped_df)]
        unresolved_df = _get_unresolved_members(
            members.withColumnRenamed("bucket", "group"), merges[-1], scratch
        )
        if split := _split_oversized_buckets(unresolved_df, method, scratch):
            oversized_df, remaining_df = split
            viable_df = _prune_candidates(oversized_df, documents, method, scratch)
            merges.append(merge_fn(_group_by_first_member(viable_df), ungrouped_df))
            unresolved_df = _get_unresolved_members(
                remaining_df.unionByName(viable_df.drop("first")), merges[-1], scratch
            )
        merges.append(merge_fn(unresolved_df, candidates))

        set_keys = sketches.select("doc_id", "n_shingles", "set_key")
        representatives = distinct_sketches.select(
            "set_key", col("doc_id").alias("first")
        )
        labelled_df = lookup(
            set_keys,
            representatives,
            ["set_key"],
            table_rows=distinct_count,
            spread_by=["doc_id"],
        ).withColumn("component", coalesce("first", "doc_id"))
        return materialize(
            functools.reduce(_relabel_components, merges, labelled_df).select(
                "doc_id",
                "n_shingles",
                col("component").alias("component_id"),
                (col("component") == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with the smallest id and all columns, per :func:`find_near_duplicates` cluster."""
    nested_df = deduplicate_by_id(
        nest_other_columns(documents), "doc_id", ["text", "others"]
    )
    duplicate_ids = (
        find_near_duplicates(nested_df, method).where(~col("kept")).select("doc_id")
    )
    deduplicated_df = nested_df.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )
    return unnest_other_columns(deduplicated_df, documents.columns)


def sketch(documents: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set hash, band keys and packed signature."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = method.shingle_sets(batch["text"])
        min_hashes = method.minima(hashes, offsets)
        return {
            "n_shingles": np.diff(offsets),
            "set_key": [
                xxhash.xxh3_128_digest(row_hashes)
                for row_hashes in np.split(hashes, offsets[1:-1])
            ],
            "buckets": arrays.matrix_to_list_column(method.band_keys(min_hashes)),
            "signature": arrays.matrix_to_list_column(method.pack(min_hashes)),
        }

    schema = (
        "n_shingles long, set_key binary, buckets array<long>, signature array<long>"
    )
    return map_slices(
        documents.select("doc_id", "text"), sketch_batch, schema, keep=["doc_id"]
    )


def _get_candidate_members(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets with multiple documents, each initially its own component."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets, bucket_count = scratch.store_counted(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    members = lookup(
        members,
        shared_buckets,
        ["bucket"],
        "inner",
        table_rows=bucket_count,
        spread_by=["doc_id"],
    )
    return scratch.store(members).withColumn("component", col("doc_id"))


def _group_by_first_member(members: DataFrame) -> DataFrame:
    """Combine buckets with the same first member into one group, marking only that member active."""
    return members.select(
        col("first").alias("group"),
        "doc_id",
        "n_shingles",
        "component",
        (col("doc_id") == col("first")).alias("active"),
    ).distinct()


def _relabel_components(rows: DataFrame, components: CountedDataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    mapping_df = components.rows.selectExpr("component AS merged", "node AS component")
    joined_df = lookup(
        rows,
        mapping_df,
        ["component"],
        table_rows=components.count,
        spread_by=["doc_id"],
    )
    return joined_df.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _get_unresolved_members(
    members: DataFrame, components: CountedDataFrame, scratch: Scratch
) -> DataFrame:
    """Return the members of buckets that still span multiple components after relabelling."""
    relabelled_df = _relabel_components(
        members.select("group", "doc_id", "n_shingles", "component"), components
    )
    return scratch.store(mark_active_members(relabelled_df, "doc_id", scratch))


def _split_oversized_buckets(
    members: DataFrame, method: MinHash, scratch: Scratch
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``members`` into those in oversized buckets and the rest.

    A bucket is oversized if it has more than ``method.block_documents`` active members. Returns
    None if no bucket is oversized.
    """
    oversized_buckets, bucket_count = scratch.store_counted(
        members.where("active")
        .groupBy("group")
        .agg(count("*").alias("crowd"))
        .where(col("crowd") > method.block_documents)
    )
    if not bucket_count:
        return None
    joined_df = lookup(
        members,
        oversized_buckets,
        ["group"],
        table_rows=bucket_count,
        spread_by=["doc_id"],
    )
    is_oversized = col("crowd").isNotNull()
    return joined_df.where(is_oversized).drop("crowd"), joined_df.where(
        ~is_oversized
    ).drop("crowd")


def _prune_candidates(
    members: DataFrame, documents: DataFrame, method: MinHash, scratch: Scratch
) -> DataFrame:
    """Drop members that cannot match another component in their bucket. No true match is lost.

    A shingle unique to one component adds to the union of a cross-component pair but never to its
    intersection. A document's similarity is therefore at most ``n_common`` divided by the sum of
    ``n_shingles`` and the smallest unique shingle count in its bucket. The member with that
    smallest count becomes ``first``.
    """
    common_counts = _count_common_shingles(members, documents, method, scratch)
    members_with_counts = scratch.store(members.join(common_counts, "doc_id"))
    unique_count = (col("n_shingles") - col("n_common")).alias("private")
    representatives, bucket_count = scratch.store_counted(
        members_with_counts.groupBy("group").agg(
            F.min(struct(unique_count, "doc_id")).alias("typical")
        )
    )
    min_union_size = col("n_shingles") + col("typical.private")
    return scratch.store(
        lookup(
            members_with_counts,
            representatives,
            ["group"],
            table_rows=bucket_count,
            spread_by=["doc_id"],
        )
        .where(100 * col("n_common") >= method.threshold_percent * min_union_size)
        .select(*members.columns, col("typical.doc_id").alias("first"))
    )


def _count_common_shingles(
    members: DataFrame, documents: DataFrame, method: MinHash, scratch: Scratch
) -> DataFrame:
    """Count each member's shingles that also occur in another component, as ``n_common``.

    Members with no such shingles are omitted.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = method.shingle_sets(batch["text"])
        return {"shingles": arrays.to_list_column(hashes.view(np.int64), offsets)}

    key_columns = ["doc_id", "component"]
    distinct_members = scratch.store_counted(members.select(key_columns).distinct())
    texts = scratch.store(
        documents.join(broadcast_if_small(*distinct_members), "doc_id")
    )
    shingles = map_slices(
        texts, shingle_batch, "shingles array<long>", key_columns
    ).select(*key_columns, explode("shingles").alias("shingle"))
    common_shingles, common_count = scratch.store_counted(
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("is_common"))
        .where("is_common")
    )
    return (
        lookup(
            shingles,
            common_shingles,
            ["shingle"],
            "inner",
            table_rows=common_count,
            spread_by=key_columns,
        )
        .groupBy("doc_id")
        .agg(count("*").alias("n_common"))
    )


def _merge_components(
    members: DataFrame,
    sketches: DataFrame,
    documents: DataFrame,
    method: MinHash,
    scratch: Scratch,
) -> CountedDataFrame:
    """Merge components connected by verified near-duplicate pairs within each group of ``members``."""
    weight = greatest("n_shingles", lit(_SHINGLES_PER_BLOCK // method.block_documents))
    weighted_df = scratch.store(members.withColumn("weight", weight))
    tiles = deal_into_tiles(weighted_df, "doc_id", _SHINGLES_PER_BLOCK, scratch)
    candidates, candidate_count = scratch.store_counted(
        map_groups(
            tiles.join(sketches, "doc_id"),
            TILE_KEYS,
            functools.partial(_find_tile_candidates, method=method),
            "group long, left_block int, right_block int, doc_id long, component long,"
            " partners array<long>",
        )
    )
    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidate_count)
    edges = map_groups(
        candidates.join(documents.join(candidate_ids, "doc_id", "left_semi"), "doc_id"),
        TILE_KEYS,
        functools.partial(_verify_tile_candidates, method=method),
        "a long, b long",
    )
    return connected_components(scratch.store_counted(edges), scratch)


def _find_tile_candidates(tile: pa.RecordBatch, method: MinHash) -> Columns:
    """Return the documents in candidate pairs. One side of each lists the other in ``partners``."""
    pairs = Pairs.of(tile)
    signatures = arrays.to_matrix(tile["signature"])
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    estimates = method.estimate(signatures[pairs.left], signatures[pairs.right])
    min_sizes = np.minimum(sizes[pairs.left, None], sizes[pairs.right])
    max_sizes = np.maximum(sizes[pairs.left, None], sizes[pairs.right])
    passes_size_filter = 100 * min_sizes >= method.threshold_percent * max_sizes
    is_candidate = (
        pairs.wanted & passes_size_filter & (estimates >= method.least_estimate)
    )
    if is_candidate.any():
        is_candidate &= pairs.first_met_here(tile)
    left, right = pairs.where(is_candidate)

    candidate_rows = np.union1d(left, right)
    partners = arrays.to_list_column(
        ids[right], np.r_[np.searchsorted(left, candidate_rows), len(left)]
    )
    passthrough_columns = {
        name: tile[name].take(candidate_rows)
        for name in (*TILE_KEYS, "doc_id", "component")
    }
    return {**passthrough_columns, "partners": partners}


def _verify_tile_candidates(tile: pa.RecordBatch, method: MinHash) -> Columns:
    """Verify candidate pairs by exact Jaccard similarity and return a spanning forest.

    Pairs that are already connected are skipped.
    """
    tile = tile.sort_by("doc_id")
    hashes, offsets = method.shingle_sets(tile["text"])
    shingles, dictionary = arrays.dictionary_encode(pa.array(hashes))
    sizes = np.diff(offsets)
    in_current_row = np.zeros(len(dictionary), bool)
    partner_ids, partner_offsets = arrays.flatten_list(tile["partners"])
    partner_rows = np.searchsorted(tile["doc_id"].to_numpy(), partner_ids.to_numpy())

    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row, partners in enumerate(np.split(partner_rows, partner_offsets[1:-1])):
        partners = partners[labels[partners] != labels[row]]
        if not len(partners):
            continue
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_current_row[row_shingles] = True
        is_shared = in_current_row[
            shingles[arrays.concat_ranges(offsets[partners], sizes[partners])]
        ]
        in_current_row[row_shingles] = False
        overlap = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        is_match = 100 * overlap >= method.threshold_percent * (
            sizes[row] + sizes[partners] - overlap
        )
        labels_to_merge = labels[np.append(partners[is_match], row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {
        "a": labels[labels != initial_labels],
        "b": initial_labels[labels != initial_labels],
    }
