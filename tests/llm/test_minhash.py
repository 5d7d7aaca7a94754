import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    collect_sorted,
    generate_text,
    read_document_texts,
    replace_random_words,
    split_words,
)
from tests.support import values
from txnlake.llm import minhash, queries, tiles
from txnlake.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_near_duplicates(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in enumerate(components(len(texts), edges))
    ]


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_near_duplicates(read_document_texts(small_dir), 4)
    assert collect_sorted(queries.document_duplicates(spark, small_dir)) == expected


def test_skewed_buckets_near_threshold_match_brute_force(spark, at_any_size):
    base_text = generate_text(1, 200)
    passage = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    edit_chain = itertools.accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, seed, 3),
        initial=generate_text(4, 200),
    )
    texts = [
        *(
            replace_random_words(base_text, seed, 5 - seed % 5)
            for seed in range(100, 220)
        ),
        *(
            f"{replace_random_words(passage, n, 1 + n % 2)} {generate_text(n, 3)}"
            for n in range(300, 380)
        ),
        *edit_chain,
        *[generate_text(5, 50)] * 40,
        long_text,
        replace_random_words(long_text, 6, 100).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(block_documents=16)
    )
    assert collect_sorted(result_df) == brute_force_near_duplicates(texts, 5)


def test_prunes_candidates_sharing_a_passage_without_missing_duplicates(
    spark, monkeypatch
):
    passage = generate_text(1, 100)
    tiled_row_counts = []
    texts = [
        f"{passage} {generate_text(seed, 40 - seed % 38)}" for seed in range(380, 980)
    ]
    texts += [
        replace_random_words(text, seed, 1) for seed, text in enumerate(texts[:8])
    ]

    def tile_and_record_count(*args):
        tiles_df = tiles.deal_into_tiles(*args)
        tiled_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(minhash, "deal_into_tiles", tile_and_record_count)
    result_df = find_near_duplicates(
        documents(spark, texts), MinHash(block_documents=16)
    )
    assert collect_sorted(result_df) == brute_force_near_duplicates(texts, 5)
    assert sum(tiled_row_counts[1:]) < 5 * len(texts)


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    assert values(find_near_duplicates(documents(spark, texts)), "component_id") == [
        0,
        0,
        2,
        3,
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_correct_for_random_bit_collisions(bits):
    hasher = MinHash(bits=bits, bands=401)
    texts = [
        replace_random_words(generate_text(0, 400), 1, count)
        for count in (0, 4, 20, 60, 400)
    ]
    signatures = hasher.pack(hasher.minima(*hasher.shingle_sets(pa.array(texts))))
    shingle_sets = [shingles(text, 5) for text in texts]
    exact = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert signatures.shape[1] == -(-hasher.permutations * bits // 64)
    np.testing.assert_allclose(
        hasher.estimate(signatures[:1], signatures)[0], exact, atol=0.07
    )


def test_deduplication_preserves_extra_columns_with_conflicting_names(spark):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(1, 30),
        None,
        "no id",
    ]
    conflicting_columns = {
        name: list("aabcd") for name in ("kept", "others", "component_id", "a.b")
    }
    df = documents(spark, texts, ids=[7, 7, 9, -1, None], **conflicting_columns)
    assert collect_sorted(drop_near_duplicates(df)) == [
        {"doc_id": -1, "text": None, **dict.fromkeys(conflicting_columns, "c")},
        {"doc_id": 7, "text": texts[0], **dict.fromkeys(conflicting_columns, "a")},
    ]


def test_null_and_blank_texts_are_not_duplicates(spark):
    result_df = find_near_duplicates(documents(spark, [None, "", " ", None]))
    assert values(result_df, "n_shingles", "kept") == [(0, True)] * 4
