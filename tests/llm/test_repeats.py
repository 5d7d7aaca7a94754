"""Test the passage and byte deduplication operators against brute-force implementations."""

import itertools
import random
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, inline

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    collect_sorted,
    generate_text,
    read_document_texts,
    replace_random_words,
    split_words,
)
from tests.support import assert_same_rows, values
from txnlake.llm import arrays, queries, stretches
from txnlake.llm.relative_lz import find_long_factors, remove_repeated_passages
from txnlake.llm.spans import remove_spans
from txnlake.llm.stretches import AnchoredWindowSpec
from txnlake.llm.suffix_index import (
    SuffixIndex,
    get_active_levels,
    remove_repeated_bytes,
    strip_repeated_text,
)
from txnlake.llm.texts import ByteSequences, WordSequences
from txnlake.operators.unions import union_by_name
from txnlake.sources.scratch import Scratch


def sliding_windows(units, length):
    return [units[i : i + length] for i in range(len(units) - length + 1)]


def cut(units, starts, length):
    """Remove the windows at ``starts`` and return (removed count, spans, remaining units)."""
    mask = [False] * len(units)
    for start in starts:
        mask[start : start + length] = [True] * length
    boundaries = [
        i
        for i, (a, b) in enumerate(itertools.pairwise([False, *mask, False]))
        if a != b
    ]
    spans = [
        {"start": start, "stop": stop}
        for start, stop in itertools.batched(boundaries, 2)
    ]
    return (
        sum(mask),
        spans,
        [unit for unit, is_removed in zip(units, mask) if not is_removed],
    )


def brute_force_passage_dedup(texts, length=20):
    first_seen = {}
    for doc_id, words in enumerate(tuple(split_words(text)) for text in texts):
        windows = enumerate(sliding_windows(words, length))
        occurrences = (((doc_id, i), window) for i, window in windows)
        duplicate_starts = [
            pos[1]
            for pos, window in occurrences
            if first_seen.setdefault(window, pos) != pos
        ]
        n_removed, spans, kept = cut(words, duplicate_starts, length)
        counts = {"doc_id": doc_id, "n_words": len(words), "n_removed": n_removed}
        yield {**counts, "spans": spans, "text": " ".join(kept)}


def brute_force_byte_dedup(texts, length=400):
    contents = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(window)
        for content in contents
        for window in sliding_windows(content, length)
    )
    for doc_id, content in enumerate(contents):
        windows = enumerate(sliding_windows(content, length))
        n_removed, spans, kept = cut(
            content, [i for i, w in windows if hash_counts[hash(w)] > 1], length
        )
        counts = {"doc_id": doc_id, "n_bytes": len(content), "n_removed": n_removed}
        yield {**counts, "spans": spans, "kept": bytes(kept)}


def brute_force_combined_dedup_texts(texts):
    """Return the texts with repeated 400-byte substrings and 50-word passages removed."""
    return (
        kept.decode(errors="ignore") for kept in brute_force_combined_dedup_bytes(texts)
    )


def brute_force_combined_dedup_bytes(texts):
    passages = [sliding_windows(tuple(split_words(text)), 50) for text in texts]
    passage_counts = Counter(itertools.chain.from_iterable(passages))
    for text, windows, byte_result in zip(
        texts, passages, brute_force_byte_dedup(texts)
    ):
        content = (text or "").encode()
        word_offsets = [
            word.span() for word in WORD_PATTERN.finditer(content.decode("latin-1"))
        ]
        _, runs, _ = cut(
            word_offsets,
            [i for i, window in enumerate(windows) if passage_counts[window] > 1],
            50,
        )
        spans = [
            range(word_offsets[run["start"]][0], word_offsets[run["stop"] - 1][1])
            for run in runs
        ]
        spans += [range(span["start"], span["stop"]) for span in byte_result["spans"]]
        _, _, kept = cut(content, itertools.chain.from_iterable(spans), 1)
        yield bytes(kept)


def generate_repetitive_texts():
    """Generate exact and near duplicates, texts sharing a passage or line, and periodic texts."""
    passage = generate_text(1, 90)
    line = generate_text(2, 16)
    long_text = generate_text(3, 20_000)
    return [
        *(
            f"{generate_text(n, 80)} {passage}\n{generate_text(-n - 1000, 80, 4000)}"
            for n in range(10, 40)
        ),
        *(
            f"{generate_text(n % 9, 70, 3000)}\n{line}\t{generate_text(n, 80)}"
            for n in range(40, 80)
        ),
        *(replace_random_words(generate_text(4, 400), n, 3) for n in range(10)),
        *[generate_text(5, 100)] * 20,
        *(generate_text(n, 1500, vocabulary=2) for n in range(3)),
        *(
            "ha " * 700,
            "ha  " * 30,
            "ab cd é " * 300,
            "\x00" * 401,
            "\x00" * 399 + "\x01",
        ),
        *("so " * 20, "ho " * 21, "to and fro " * 8, "z" * 400, "q" * 401, "uvw" * 135),
        *(" ".join(generate_text(6, 20).split()[:count]) for count in (19, 20, 19, 20)),
        *(long_text, long_text[50_000:50_399], long_text[60_000:60_400]),
        *EDGE_CASE_TEXTS,
    ]


def test_passage_dedup_matches_brute_force(spark):
    texts = generate_repetitive_texts()
    window_spec = AnchoredWindowSpec(WordSequences, 20, 6, max_variants=4)
    result_df = remove_repeated_passages(
        documents(spark, texts), window_spec, windows_per_block=500
    )
    assert collect_sorted(result_df) == list(brute_force_passage_dedup(texts))


def test_byte_dedup_matches_brute_force(spark):
    texts = generate_repetitive_texts()
    window_spec = AnchoredWindowSpec(ByteSequences, 400, 64, max_variants=4)
    result_df = remove_repeated_bytes(
        documents(spark, texts), window_spec, suffixes_per_shard=5000
    )
    assert collect_sorted(result_df) == list(brute_force_byte_dedup(texts))


def test_combined_dedup_matches_brute_force(spark):
    texts = generate_repetitive_texts()
    passage_spec = AnchoredWindowSpec(WordSequences, 50, 10, max_variants=4)
    for count in (49, 50, 51):
        words = generate_text(count + 500, count).split()
        texts += [f"é {' '.join(words)}\nend", "\t".join(["start", *words])]
    result_df = strip_repeated_text(documents(spark, texts), passages=passage_spec)
    stripped = [row["text"] for row in collect_sorted(result_df)]
    assert stripped == list(brute_force_combined_dedup_texts(texts))
    assert stripped[-6:] == [*texts[-6:-4], *["é \nend", "start\t"] * 2]


def test_short_windows_on_two_letter_alphabet_with_large_table_code_paths(
    spark, as_if_large
):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab ", k=rng.randrange(150))) for _ in range(40)]
    df = documents(spark, texts)
    passages_df = remove_repeated_passages(
        df, AnchoredWindowSpec(WordSequences, 3, 1, max_variants=30)
    )
    bytes_df = remove_repeated_bytes(
        df, AnchoredWindowSpec(ByteSequences, 9, 4, max_variants=20), batches=3
    )
    assert collect_sorted(passages_df) == list(brute_force_passage_dedup(texts, 3))
    assert collect_sorted(bytes_df) == list(brute_force_byte_dedup(texts, 9))


def test_passage_query_matches_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, small_dir).toArrow(), expected)


def test_byte_query_reports_digests(spark, tiny_dir):
    texts = read_document_texts(tiny_dir)
    reference_results = zip(
        brute_force_byte_dedup(texts), brute_force_combined_dedup_bytes(texts)
    )
    expected = [
        (
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            sha256(row["kept"]).hexdigest(),
        )
        + (row["n_bytes"] - len(kept), sha256(kept).hexdigest())
        for row, kept in reference_results
    ]
    actual = collect_sorted(queries.repeated_bytes(spark, tiny_dir))
    assert [tuple(row.values())[1:] for row in actual] == expected


def test_byte_query_reports_passages_shorter_than_byte_window(spark, at):
    passage = generate_text(1, 51)
    periodic_text = "é" * 201
    unique_text = generate_text(2, 200)
    assert len(passage) + 2 < 400
    texts = [f"a {passage} b", f"c {passage} d {periodic_text}", unique_text, None]
    documents(spark, texts).write.parquet(at("tables/documents.parquet"))
    expected = [
        (0, 0, texts[0], len(passage), "a  b"),
        (402, 1, f"c {passage} d ", 402 + len(passage), "c  d "),
        (0, 0, unique_text, 0, unique_text),
        (0, 0, "", 0, ""),
    ]
    assert collect_sorted(queries.repeated_bytes(spark, at("tables"))) == [
        {
            "doc_id": doc_id,
            "n_bytes": len((texts[doc_id] or "").encode()),
            "n_removed": n_removed,
            "n_spans": n_spans,
            "kept_sha256": sha256(kept.encode()).hexdigest(),
            "n_removed_with_passages": n_removed_with_passages,
            "kept_with_passages_sha256": sha256(
                kept_with_passages.encode()
            ).hexdigest(),
        }
        for doc_id, (
            n_removed,
            n_spans,
            kept,
            n_removed_with_passages,
            kept_with_passages,
        ) in enumerate(expected)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(st.lists(st.integers(0, 1), max_size=20), min_size=1, max_size=5),
    window=st.integers(1, 5),
)
def test_factors_cover_exactly_the_previously_seen_windows(texts, window):
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in texts]))
    words = np.array(list(itertools.chain(*texts)), np.int32)
    expected = brute_force_passage_dedup(
        [" ".join(map(str, text)) for text in texts], window
    )
    assert set(arrays.concat_ranges(*find_long_factors(words, offsets, window))) == {
        offsets[row["doc_id"]] + i
        for row in expected
        for span in row["spans"]
        for i in range(span["start"], span["stop"])
    }


def test_common_line_does_not_cause_anchor_skew(spark):
    texts = [
        f"{generate_text(n, 30)} {generate_text(0, 25)} {generate_text(n + 1000, 30)}"
        for n in range(1, 200)
    ]
    window_spec = AnchoredWindowSpec(WordSequences, 20, 6, max_variants=10)
    variants_df = stretches.find_candidate_segments(
        documents(spark, texts), window_spec, Scratch(spark)
    ).variants
    assert max(values(variants_df.groupBy("anchor").count(), "count"), default=0) <= 10


def test_persisted_index_accepts_incremental_batches_and_merges_levels(spark, at):
    texts = [
        f"{generate_text(n, 30)} {generate_text(100 + n % 4, 20)} {generate_text(n + 50, 30)}"
        for n in range(10)
    ]
    df = documents(spark, texts)
    window_spec = AnchoredWindowSpec(ByteSequences, 60, 16)

    def add_batch(batch_id):
        batch_df = df.where(floor(col("doc_id") / 2) + 1 == batch_id)
        return SuffixIndex(spark, at("index"), 3, window_spec).add_documents(
            batch_id, batch_df
        )

    span_dfs = [add_batch(batch_id) for batch_id in (1, 2, 3, 3, 4, 5, 6)]
    result_df = remove_spans(
        df, union_by_name(span_dfs), ByteSequences
    ).withColumnRenamed("n_units", "n_bytes")
    assert collect_sorted(result_df) == list(brute_force_byte_dedup(texts, 60))
    assert span_dfs[1].count() == 0 and set(values(span_dfs[2], "doc_id")) == {
        0,
        1,
        4,
        5,
    }

    merged_df = spark.read.parquet(at("index/through_batch_4")).select(
        inline("stretches")
    )
    assert get_active_levels(6) == [6, 4] and set(values(merged_df, "doc_id")) == set(
        range(8)
    )
    with pytest.raises(ValueError, match="does not follow"):
        add_batch(9)
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, at("index"), 4, window_spec)


def test_persisted_index_resplits_anchor_skewed_by_later_batches(spark, at):
    texts = [
        f"{generate_text(n, 12)} {generate_text(0, 7)} {generate_text(100 + n % 5, 5)} {n}"
        for n in range(1, 13)
    ]
    df = documents(spark, texts)
    window_spec = AnchoredWindowSpec(ByteSequences, 60, 16, max_variants=4)
    index = SuffixIndex(spark, at("index"), 1, window_spec)
    span_dfs = [
        index.add_documents(n + 1, df.where(f"doc_id DIV 4 = {n}")) for n in range(3)
    ]
    result_df = remove_spans(
        df, union_by_name(span_dfs), ByteSequences
    ).withColumnRenamed("n_units", "n_bytes")
    assert collect_sorted(result_df) == list(brute_force_byte_dedup(texts, 60))

    levels_df = spark.read.parquet(
        at("index/through_batch_2"), at("index/through_batch_3")
    )
    anchor_counts_df = levels_df.select(inline("stretches")).groupBy("anchor").count()
    assert max(values(anchor_counts_df, "count")) <= 4
    assert spark.read.parquet(at("index/crowded_by_batch_2")).count() > 0


def test_strip_repeated_text_preserves_character_boundaries_and_other_columns(spark):
    # In UTF-8, "é"/"ĩ" share their last byte, and "é"/"è" share their first.
    shared = generate_text(1, 100)
    texts = [f"aé{shared}éb", f"cĩ{shared}èd", f"cĩ{shared}èd", None, shared]
    conflicting_cols = {
        name: list("vwwyz") for name in ("spans", "kept", "start", "others")
    }
    stripped_df = strip_repeated_text(
        documents(spark, texts, [1, 2, 2, 3, None], **conflicting_cols)
    )
    assert collect_sorted(stripped_df) == [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(conflicting_cols, value)}
        for doc_id, text, value in [(1, "ab", "v"), (2, "cd", "w"), (3, "", "y")]
    ]


def test_duplicate_row_does_not_match_itself(spark):
    df = documents(
        spark,
        [generate_text(1, 100)] * 3,
        [5, 5, None],
        start=[1, 2, 3],
        anchor=[4, 5, 6],
    )
    assert values(remove_repeated_passages(df), "doc_id", "n_removed") == [(5, 0)]


def test_passage_dedup_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
