"""Compare group members pairwise in tiles of bounded size.

Each group is partitioned into blocks, and a tile is a pair of blocks. A task compares a tile's rows
using matrix operations and returns about one row per member, so pairs are never materialized as
rows and no task holds an entire large group. Members are *active* or *passive*. Two passive members
are never compared, which makes the cost linear for a group dominated by one ``component``. Pairs
within the same component are also skipped.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from txnlake.llm import arrays
from txnlake.operators.skew import lookup
from txnlake.sources.scratch import Scratch

_GROUPS_PER_BATCH = 2048

TILE_KEYS = ("group", "left_block", "right_block")


def mark_active_members(members: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Flag members outside the largest ``component`` of their ``group`` as ``active``.

    Groups with only one component are dropped.
    """
    mixed_groups, group_count = scratch.store_counted(
        members.groupBy("group", "component")
        .agg(count("*").alias("members"))
        .groupBy("group")
        .agg(
            F.max(struct("members", "component"))["component"].alias("largest"),
            count("*").alias("components"),
        )
        .where("components > 1")
    )
    joined = lookup(
        members,
        mixed_groups,
        ["group"],
        "inner",
        table_rows=group_count,
        spread_by=[key],
    )
    return joined.select(
        *members.columns, (col("component") != col("largest")).alias("active")
    )


def deal_into_tiles(
    members: DataFrame, key: str, block_weight: int, scratch: Scratch
) -> DataFrame:
    """Replicate each member to its tiles, identified by the ``TILE_KEYS`` columns.

    ``members`` must have ``group``, ``key``, ``component``, ``active`` and ``weight``, and is read
    twice. ``block_weight`` is the target total weight per block. Groups with no pairs to compare
    are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(
            when(condition, least("weight", lit(block_weight))).otherwise(0)
        )
        return ceil(total_weight / block_weight).cast("int")

    fits_one_block = count_blocks(lit(True)) == 1
    block_counts, group_count = scratch.store_counted(
        members.groupBy("group")
        .agg(
            count("*").alias("members"),
            count_blocks(col("active")).alias("active_blocks"),
            when(fits_one_block, 0)
            .otherwise(count_blocks(~col("active")))
            .alias("passive_blocks"),
        )
        .where("members > 1 AND active_blocks > 0")
        .drop("members")
    )
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    in_active_block = col("active") | (passive_blocks == 0)
    block_id = when(in_active_block, pmod(xxhash64(key), active_blocks)).otherwise(
        active_blocks + pmod(xxhash64(key), passive_blocks)
    )
    partner_count = when(in_active_block, active_blocks + passive_blocks).otherwise(
        active_blocks
    )
    return (
        lookup(
            members,
            block_counts,
            ["group"],
            "inner",
            table_rows=group_count,
            spread_by=[key],
        )
        .withColumn("block", block_id.cast("int"))
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .withColumn("left_block", least("block", "partner"))
        .withColumn("right_block", greatest("block", "partner"))
        .drop("weight", "active_blocks", "passive_blocks", "partner")
    )


class Pairs(NamedTuple):
    """A tile's left and right row indices, with a mask (``wanted``) of the pairs to compare."""

    left: np.ndarray
    right: np.ndarray
    wanted: np.ndarray

    @classmethod
    def of(cls, tile: pa.RecordBatch) -> "Pairs":
        block_ids = tile["block"].to_numpy()
        is_active = tile["active"].to_numpy(zero_copy_only=False)
        is_left = is_active & (block_ids == tile["left_block"][0].as_py())
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(block_ids == tile["right_block"][0].as_py())
        components = tile["component"].to_numpy()
        is_canonical_pair = ~is_left[right] | (left[:, None] < right)
        return cls(
            left,
            right,
            is_canonical_pair & (components[left, None] != components[right]),
        )

    def where(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of candidate pairs in ``mask`` (left by right), sorted by left row."""
        left, right = np.nonzero(mask & self.wanted)
        return self.left[left], self.right[right]

    def first_met_here(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of pairs whose ``groups`` share no id lower than this tile's group.

        This ensures that a pair occurring in several groups is processed only once.
        """
        groups, offsets = arrays.flatten_list(tile["groups"])
        is_earlier = groups.to_numpy() < tile["group"][0].as_py()
        rows = arrays.parent_indices(offsets)[is_earlier]
        earlier_groups, group_indices = np.unique(
            groups.to_numpy()[is_earlier], return_inverse=True
        )
        is_first_occurrence = np.ones_like(self.wanted)
        for start in range(0, len(earlier_groups), _GROUPS_PER_BATCH):
            in_batch = (group_indices >= start) & (
                group_indices < start + _GROUPS_PER_BATCH
            )
            membership = np.zeros(
                (len(tile), min(_GROUPS_PER_BATCH, len(earlier_groups) - start)),
                np.float32,
            )
            membership[rows[in_batch], group_indices[in_batch] - start] = 1
            is_first_occurrence &= membership[self.left] @ membership[self.right].T == 0
        return is_first_occurrence
