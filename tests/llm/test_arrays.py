import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import components, documents, split_words
from tests.support import make_df_from_columns, records, values
from txnlake.llm import arrays
from txnlake.llm.identity import deduplicate_by_id
from txnlake.llm.ranking import rank_within_group
from txnlake.llm.tasks import map_groups, map_slices
from txnlake.llm.texts import WordSequences
from txnlake.llm.tiles import TILE_KEYS, Pairs, deal_into_tiles
from txnlake.sources.scratch import Scratch

fast_settings = settings(max_examples=100, deadline=None, database=None)


@fast_settings
@given(st.lists(st.none() | st.text("ab é\n\t\x0b\x1c\u00a0", max_size=12), min_size=1))
def test_word_splitting_matches_regex_on_sliced_array(texts):
    words = WordSequences(pa.array(["skipped", *texts], pa.string())[1:])
    rebuilt = words.join(np.arange(words.offsets[-1]), words.offsets).to_pylist()
    assert rebuilt == [" ".join(split_words(text)).encode() for text in texts]


@fast_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_rolling_hashes_and_rolling_min(numbers, width):
    windows = [
        tuple(numbers[start : start + width])
        for start in range(len(numbers) - width + 1)
    ]
    hashes = arrays.rolling_hashes(np.array(numbers), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert arrays.rolling_min(np.array(numbers), width).tolist() == list(
        map(min, windows)
    )


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert arrays.label_components(20, left, right).tolist() == components(20, edges)


def test_map_slices_limits_size_without_splitting_oversized_row(spark):
    def measure_batch(batch):
        return {
            "rows": [len(batch)],
            "size": [sum(map(len, batch["text"].to_pylist()))],
        }

    df = documents(spark, ["x" * 100] * 60 + ["y" * 5000]).coalesce(1)
    slice_stats = records(
        map_slices(df, measure_batch, "rows long, size long", slice_bytes=1000)
    )
    assert sum(stats["rows"] for stats in slice_stats) == 61
    assert sorted(stats["size"] for stats in slice_stats)[-2] <= 1000


def test_deduplicate_by_id_drops_duplicate_and_null_ids(spark):
    df = documents(spark, ["a", "b", None, "c", "d", "d"], ids=[1, 1, 1, None, 2, 2])
    deduplicated_df = deduplicate_by_id(df, "doc_id", ["text"])
    assert values(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, "d")]


def test_ranks_skewed_group_across_partitions(spark):
    groups = [
        None if n % 10 == 0 else "hot" if n % 10 < 8 else f"g{n % 7}"
        for n in range(500)
    ]
    df = make_df_from_columns(spark, group=groups, n=list(range(500)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = rank_within_group(df, col("group"), ["n"], "rank", Scratch(spark))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert values(ranked_df, "n", "rank") == [
        (n, groups[:n].count(groups[n])) for n in range(500)
    ]


def test_tiles_cover_each_pair_with_active_member_exactly_once(spark):
    groups = [0] * 60 + [1] * 3 + [2]
    active = [n % 3 == 0 for n in range(64)]
    members_df = make_df_from_columns(
        spark, group=groups, n=list(range(64)), active=active, weight=[1] * 64
    )

    def enumerate_pairs(tile):
        pair_ids = np.sort(
            tile["n"].to_numpy()[np.stack(Pairs.of(tile).where(True))], axis=0
        )
        return {
            "low": pair_ids[0],
            "high": pair_ids[1],
            "size": [len(tile)] * pair_ids.shape[1],
        }

    tiles_df = deal_into_tiles(
        members_df.withColumn("component", col("n")), "n", 8, Scratch(spark)
    )
    pairs_df = map_groups(
        tiles_df, TILE_KEYS, enumerate_pairs, "low long, high long, size long"
    )
    actual = values(pairs_df, "low", "high", "size")
    assert [pair[:2] for pair in actual] == [
        (low, high)
        for low in range(64)
        for high in range(low + 1, 64)
        if groups[low] == groups[high] and (active[low] or active[high])
    ]
    assert max(size for *_, size in actual) < 30
