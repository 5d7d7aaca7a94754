"""Detect near-duplicate embeddings with a forest of random-projection spill trees.

Each tree recursively splits the vectors by random hyperplanes until its leaves are small. Vectors
close to a hyperplane are assigned to both children (Liu et al., "An investigation of practical
approximate nearest neighbor algorithms", 2004). Exact cosine similarity is computed for vectors
that share a leaf in any tree, so there are no false positives. Matching pairs are then grouped into
connected components.

A node's hyperplane is derived from its id, so any task can traverse any tree without trees being
stored or broadcast. Spark only counts the members of each node to decide which need more splits.
"""

import functools
import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from txnlake.llm import arrays
from txnlake.llm.identity import deduplicate_by_id
from txnlake.llm.tasks import Columns, map_groups, map_slices
from txnlake.llm.tiles import TILE_KEYS, Pairs, deal_into_tiles, mark_active_members
from txnlake.operators.network.components import connected_components
from txnlake.operators.skew import lookup
from txnlake.operators.unions import union_by_name
from txnlake.sources.scratch import CountedDataFrame, Scratch, materialize

# Splits are uneven, so target leaves this many times smaller than the limit to keep re-splits rare.
_HEADROOM = 4

# A node retaining more than this fraction of its vectors after several splits is a tight cluster.
_TIGHT_CLUSTER_FRACTION = 0.8

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProjectionForest:
    """Similarity threshold and search parameters for near-duplicate detection.

    Vectors within ``spill`` of a hyperplane, measured in standard deviations of the projection, are
    assigned to both children. The forest has at least ``min_trees`` trees, and more when they are
    deep, so that a pair exactly at the threshold is missed with a probability of about
    ``miss_rate``.
    """

    threshold: float = 0.93
    leaf_size: int = 512
    spill: float = 0.1
    min_trees: int = 8
    miss_rate: float = 0.001
    block_vectors: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"The threshold must lie between 0 and 1, not at {self.threshold}"
            )

    @property
    def shrinkage(self) -> float:
        """The factor by which one split reduces a node's size, accounting for spill."""
        return 1 / NormalDist().cdf(self.spill)

    def trees_for(self, vector_count: int) -> int:
        if vector_count <= self.leaf_size:
            return self.min_trees
        depth = math.ceil(
            math.log(_HEADROOM * vector_count / self.leaf_size, self.shrinkage)
        )
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * self.threshold)
        margin = 2 * self.spill / distance
        separation_prob = (
            2
            * normal.pdf(0)
            * distance
            * (normal.pdf(margin) - margin * normal.cdf(-margin))
        )
        required_trees = math.log(self.miss_rate) / math.log(
            max(1 - (1 - separation_prob) ** depth, 1e-9)
        )
        return max(self.min_trees, math.ceil(required_trees))


def find_near_duplicate_vectors(
    embeddings: DataFrame, forest: ProjectionForest = ProjectionForest()
) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``, ``label``) by cosine similarity, per label.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (minimum
    id in the connected component) and ``kept`` (whether the two ids are equal). A vector has no
    links if it or its label is null, or if it is empty, zero or has a null or non-finite element.
    Vectors of different dimensions are not compared. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the maximum vector.

    Identical vectors are searched once. A tight cluster of distinct vectors stays in one leaf. Its
    core is provably a clique, so those links are counted without pairwise comparison; the remaining
    vectors are compared against it tile by tile.
    """
    vectors = deduplicate_by_id(embeddings, "vec_id", ["embedding", "label"])
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    with Scratch(embeddings.sparkSession) as scratch:
        points = scratch.store(
            vectors.where(is_valid)
            .groupBy("label", "embedding")
            .agg(
                F.min("vec_id").cast("long").alias("point"), count("*").alias("copies")
            )
        )
        matches = _compare_within_leaves(
            _build_trees(points, forest, scratch), points, forest, scratch
        )
        edges = matches.rows.select(col("root").alias("a"), col("point").alias("b"))
        components = connected_components(
            CountedDataFrame(edges, matches.count), scratch
        ).rows
        link_counts = matches.rows.groupBy("point").agg(F.sum("links").alias("links"))
        point_results = (
            points.join(link_counts, "point", "left")
            .join(components.withColumnRenamed("node", "point"), "point", "left")
            .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        )
        component_id = coalesce("component", "point", "vec_id")
        return materialize(
            lookup(
                vectors, point_results, ["label", "embedding"], spread_by=["vec_id"]
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _build_trees(
    points: DataFrame, forest: ProjectionForest, scratch: Scratch
) -> DataFrame:
    """Return ``(point, node)`` pairs for all leaves, with separate trees per label and dimension."""
    group_key = xxhash64("label", F.size("embedding"), lit(forest.seed))
    max_group_size = (
        points.groupBy(group_key).count().agg(zeroifnull(F.max("count"))).first()[0]
    )
    roots = transform(
        sequence(lit(1), lit(forest.trees_for(max_group_size))),
        lambda tree: xxhash64(group_key, tree),
    )
    members = points.select(
        "point", explode(roots).alias("node"), lit(math.inf).alias("ancestor_size")
    )
    node_size, leaves = col("count"), []
    while True:
        oversized, oversized_count = scratch.store_counted(
            members.groupBy("node", "ancestor_size")
            .count()
            .where(
                (node_size > forest.leaf_size)
                & (node_size <= _TIGHT_CLUSTER_FRACTION * col("ancestor_size"))
            )
            .drop("ancestor_size")
        )
        if not oversized_count:
            return union_by_name([*leaves, members]).select("point", "node")
        with_sizes = lookup(
            members,
            oversized,
            ["node"],
            table_rows=oversized_count,
            spread_by=["point"],
        )
        leaves.append(with_sizes.where(node_size.isNull()))
        members = scratch.store(
            map_slices(
                with_sizes.where(node_size.isNotNull()).join(
                    points.select("point", "embedding"), "point"
                ),
                functools.partial(_route_to_child_nodes, forest=forest),
                "point long, node long, ancestor_size double",
            )
        )


def _route_to_child_nodes(batch: pa.RecordBatch, forest: ProjectionForest) -> Columns:
    """Route each vector down the tree by as many levels as its current node's size requires."""
    unit_vectors = _normalise_vectors(batch["embedding"])
    node_sizes = batch["count"].to_numpy()
    split_counts = np.ceil(
        np.log(_HEADROOM * node_sizes / forest.leaf_size) / math.log(forest.shrinkage)
    )
    rows = np.arange(len(batch))
    nodes = batch["node"].to_numpy().view(np.uint64)
    for level in range(int(split_counts.max())):
        projections = np.einsum(
            "ij,ij->i",
            unit_vectors[rows],
            _generate_hyperplanes(nodes, unit_vectors.shape[1]),
        )
        done = split_counts[rows] <= level
        below = ~done & (projections < forest.spill)
        above = ~done & (projections >= -forest.spill)
        rows = np.r_[rows[done], rows[below], rows[above]]
        nodes = np.r_[
            nodes[done], arrays.mix64(nodes[below] - 1), arrays.mix64(nodes[above] - 2)
        ]
    return {
        "point": batch["point"].take(rows),
        "node": nodes.view(np.int64),
        "ancestor_size": node_sizes[rows].astype(float),
    }


def _generate_hyperplanes(nodes: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate each node's normal vector from random bytes, centred and scaled to unit variance."""
    word_indices = np.arange(math.ceil(dimensions / 8), dtype=np.uint64)
    random_bytes = arrays.mix64(nodes[:, None] + word_indices).view(np.uint8)[
        :, :dimensions
    ]
    return (random_bytes - 127.5) / math.sqrt((256**2 - 1) / 12)


def _normalise_vectors(column: pa.Array) -> np.ndarray:
    """Return L2-normalised float64 vectors, zero-padded to the largest dimension."""
    values, offsets = arrays.flatten_list(column)
    lengths = np.diff(offsets)
    vectors = np.zeros((len(column), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = values.to_numpy()
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_within_leaves(
    leaves: DataFrame, points: DataFrame, forest: ProjectionForest, scratch: Scratch
) -> CountedDataFrame:
    """Return the ``links`` count and local component ``root`` of each linked ``point`` per tile."""
    cliques, clique_member_count = scratch.store_counted(
        _find_cliques(leaves, points, forest, scratch)
    )
    members = scratch.store(
        lookup(
            leaves,
            cliques,
            ["point"],
            table_rows=clique_member_count,
            spread_by=["node"],
        ).select(
            col("node").alias("group"),
            "point",
            coalesce("clique", "point").alias("component"),
        )
    )
    point_groups = members.groupBy("point").agg(collect_list("group").alias("groups"))
    marked = mark_active_members(members, "point", scratch).withColumn("weight", lit(1))
    tiles = deal_into_tiles(marked, "point", forest.block_vectors, scratch)
    tile_links = map_groups(
        tiles.join(point_groups.join(points.drop("label"), "point"), "point"),
        TILE_KEYS,
        functools.partial(_compare_tile, threshold=forest.threshold),
        "point long, links long, root long",
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    with_sizes = lookup(
        cliques,
        clique_sizes,
        ["clique"],
        table_rows=clique_member_count,
        spread_by=["point"],
    )
    clique_links = with_sizes.selectExpr(
        "point", "size - copies AS links", "clique AS root"
    )
    return scratch.store_counted(tile_links.unionByName(clique_links))


def _find_cliques(
    leaves: DataFrame, points: DataFrame, forest: ProjectionForest, scratch: Scratch
) -> DataFrame:
    """Find cliques of mutually linked points in linear time.

    By the triangle inequality, points within half the threshold angle of a centre form a clique.
    Each large leaf uses its lowest-id point as a centre, and each point is assigned to the
    lowest-id centre in range.
    """
    min_cosine = math.cos(math.acos(forest.threshold) / 2) + _ROUNDING_TOLERANCE

    def filter_near_centre(batch: pa.RecordBatch) -> Columns:
        cosines = (
            _normalise_vectors(batch["embedding"]) * _normalise_vectors(batch["centre"])
        ).sum(axis=1)
        return batch.filter(cosines >= min_cosine)

    centres, centre_count = scratch.store_counted(
        leaves.groupBy("node")
        .agg(F.min("point").alias("point"), count("*").alias("size"))
        .where(col("size") > forest.block_vectors)
        .join(points, "point")
        .selectExpr("node", "point AS clique", "embedding AS centre")
    )
    candidates = lookup(
        leaves, centres, ["node"], "inner", table_rows=centre_count, spread_by=["point"]
    )
    return (
        map_slices(
            candidates.join(points, "point"),
            filter_near_centre,
            "point long, copies long, clique long",
        )
        .groupBy("point", "copies")
        .agg(F.min("clique").alias("clique"))
    )


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> Columns:
    tile = tile.sort_by("point")
    pairs = Pairs.of(tile)
    unit_vectors = _normalise_vectors(tile["embedding"])
    is_match = pairs.wanted & (
        unit_vectors[pairs.left] @ unit_vectors[pairs.right].T >= threshold
    )
    if is_match.any():
        is_match &= pairs.first_met_here(tile)
    left, right = pairs.where(is_match)
    copies = tile["copies"].to_numpy()
    size = len(tile)
    link_counts = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    linked_rows = np.flatnonzero(link_counts)
    return {
        "point": tile["point"].take(linked_rows),
        "links": link_counts[linked_rows].astype(np.int64),
        "root": tile["point"].take(
            arrays.label_components(size, left, right)[linked_rows]
        ),
    }
