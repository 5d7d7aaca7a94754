import itertools
import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_document_texts,
)
from tests.support import make_df_from_columns
from tests.test_lost_executors import losing_executors
from txnlake.llm import packing, queries
from txnlake.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_counts,
    plan_packing,
)
from txnlake.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


def compute_expected_segments(texts, tokenizer_path, capacity):
    """Return each segment's serialized token IDs, keyed by document ID and start offset."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    segments = {}
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for index, segment in enumerate(itertools.batched(ids, capacity)):
            segments[doc_id, index * capacity] = struct.pack(
                f"<{len(segment)}I", *segment
            )
    return segments


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, then return their count."""
    lengths = Counter()
    for row in collect_sorted(packed_df, "sequence_id", "offset"):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def test_query_packs_all_segments_with_near_optimal_sequence_count(
    spark, small_dir, tokenizer_path
):
    segments = compute_expected_segments(
        read_document_texts(small_dir), tokenizer_path, 4096
    )
    packed_df = queries.packed_pieces(spark, small_dir)
    assert [
        tuple(row.values())[:5] for row in collect_sorted(packed_df, "doc_id", "piece")
    ] == [
        (doc_id, start // 4096, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, start), ids in segments.items()
    ]
    min_sequences = math.ceil(sum(map(len, segments.values())) / 4 / 4096)
    assert validate_and_count_sequences(packed_df, 4096) <= min_sequences + 1


def test_edge_case_texts_round_trip_through_packing(spark, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_text(1, 2000),
        *["the same short text"] * 200,
    ]
    df = documents(
        spark, [*texts, texts[3], "no id"], ids=[*range(len(texts)), 3, None]
    )
    packed_df = packing.pack(
        packing.tokenize_into_segments(df, tokenizer_path, 1, capacity=32), 32
    )
    sequences = [
        row["token_ids"]
        for row in collect_sorted(packing.assemble_sequences(packed_df), "sequence_id")
    ]
    assert len(sequences) == validate_and_count_sequences(packed_df, 32)
    assert compute_expected_segments(texts, tokenizer_path, 32) == {
        (row["doc_id"], row["start"]): sequences[row["sequence_id"]][
            4 * row["offset"] : 4 * (row["offset"] + row["length"])
        ]
        for row in collect_sorted(packed_df)
    }


def test_packing_is_deterministic_under_executor_loss(spark):
    segments_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 31 + 1 length"
    )
    with losing_executors(spark):
        recovered_df = packing.pack(segments_df, 32)
    assert collect_sorted(recovered_df) == collect_sorted(packing.pack(segments_df, 32))


def test_extra_columns_pass_through_unless_overwritten(spark):
    extra_columns = {
        name: ["x", "y"] for name in ("rank", "row", "offset", "sequences")
    }
    segments_df = make_df_from_columns(
        spark, doc_id=[1, 2], piece=[0, 0], length=[3, 5], **extra_columns
    )
    packed_df = packing.pack(segments_df, 8)
    assert [
        (row["rank"], row["row"], row["offset"]) for row in collect_sorted(packed_df)
    ] == [
        ("x", "x", 5),
        ("y", "y", 0),
    ]


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_segment_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack(
            make_df_from_columns(
                spark, doc_id=[1, 2], piece=[0, 0], length=[4, length]
            ),
            8,
        )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_matches_length_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    planned_counts = np.zeros(len(counts) + 1, int)
    for runs, sequence_count in plan_packing(histogram):
        assert sum(length * segment_count for length, segment_count in runs) <= len(
            counts
        )
        for length, segment_count in runs:
            planned_counts[length] += segment_count * sequence_count
    assert planned_counts.tolist() == histogram.tolist()


def test_fitted_patterns_outperform_greedy_best_fit():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 22, 37]] = [600, 600, 300, 600, 600]
    patterns = enumerate_patterns(histogram)
    pattern_counts = dict(
        zip(map(tuple, patterns.tolist()), fit_counts(patterns, histogram).round())
    )
    assert pattern_counts == {(37, 37, 26): 300, (51, 27, 22): 600}
    assert sum(pattern.sequences for pattern in plan_packing(histogram)) == 900
    assert sum(pattern.sequences for pattern in best_fit_decreasing(histogram)) > 1000
