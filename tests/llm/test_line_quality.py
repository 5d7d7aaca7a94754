import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_document_texts,
    split_words,
)
from tests.support import make_df_from_columns, values
from txnlake.llm import line_quality, queries
from txnlake.llm.crf import LinearChainCRF

# Boilerplate and content of a synthetic web page.
MENU = "Home | News | Sport | Login\nSHARE THIS\n>> Next"
ARTICLE = (
    "The river rose slowly through the night, and by morning the lower road was under water.\n"
    "Nobody was hurt\n"
    "Most families had already moved their animals to the hill farms on the day before."
)


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def assert_base_metrics(scored_df, texts):
    for row, text in zip(collect_sorted(scored_df), texts, strict=True):
        expected = compute_base_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_query_computes_metrics_for_every_document(spark, small_dir):
    assert_base_metrics(
        queries.document_quality(spark, small_dir), read_document_texts(small_dir)
    )


def test_metrics_for_edge_cases_and_threshold_boundaries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a\na\n\n \n \na \na\r\nb\na",
            "a",
            "\na\n",
            "go " * 8,
            "go " * 9,
            "<#é*$> %&|",
        ),
        *(
            generate_text(1, 19),
            generate_text(1, 20),
            generate_text(2, 60_000).replace("7 ", "7\n"),
        ),
        *(
            f"{generate_text(3, 15)} {generate_text(4, count)} {generate_text(3, 15)}"
            for count in (69, 70)
        ),
    ]
    assert_base_metrics(line_quality.score_documents(documents(spark, texts)), texts)
    assert_base_metrics(line_quality.score_documents(documents(spark, [None])), [None])


def test_labels_lines_in_context_and_filters_by_content_share(spark):
    menus = "\n".join(f"Page {n} | Tag {n}" for n in range(30))
    texts = [f"{MENU}\n\n{ARTICLE}\n{MENU}", f"{menus}\n{ARTICLE}"]
    article, index_page = collect_sorted(
        line_quality.score_documents(documents(spark, texts))
    )
    assert (
        article["boilerplate_lines"] == [0, 1, 2, 7, 8, 9]
        and article["content_share"] > 0.5
    )
    assert not index_page["base_failed"] and not index_page["kept"]


def test_fitted_model_classifies_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    model = line_quality.fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = labels_df.where("doc_id % 2 = 1")
    scored_df = line_quality.score_documents(docs_df, model).join(held_out_df, "doc_id")
    outcomes = Counter(values(scored_df.where("NOT base_failed"), "quality", "kept"))
    assert outcomes[1, True] >= 0.99 * (outcomes[1, True] + outcomes[1, False])
    assert outcomes[0, False] >= 0.9 * (outcomes[0, True] + outcomes[0, False]) > 0


@pytest.mark.parametrize("qualities", [[1, 1], [0, None], [None, None]])
def test_fit_returns_prior_model_with_fewer_than_two_classes(spark, qualities):
    labels_df = make_df_from_columns(
        spark, doc_id=[0, 1], quality=pa.array(qualities, pa.int32())
    )
    docs_df = documents(spark, [f"{ARTICLE}\n" * 20, f"{MENU}\n" * 20])
    assert line_quality.fit_line_model(docs_df, labels_df) == line_quality.PRIOR_MODEL


def test_filter_returns_passing_rows_unchanged(spark):
    conflicting_columns = {
        name: list("aabcd") for name in ("kept", "n_words", "others")
    }
    df = documents(
        spark,
        [ARTICLE, ARTICLE, ARTICLE, MENU, None],
        [1, 1, None, 2, 3],
        **conflicting_columns,
    )
    assert collect_sorted(line_quality.filter_by_quality(df)) == collect_sorted(
        df.where("kept <= 'b'")
    )


@pytest.mark.parametrize("switch_cost", [-0.7, 0.0, 1.5])
def test_viterbi_matches_brute_force(switch_cost):
    def brute_force_decode(scores):
        def score_labels(labels):
            return scores @ labels - switch_cost * np.count_nonzero(np.diff(labels))

        return max(
            itertools.product([True, False], repeat=len(scores)), key=score_labels
        )

    scores = np.random.default_rng(0).normal(size=45)
    offsets = np.cumsum([0, *range(10)])
    actual = LinearChainCRF((1.0,), switch_cost).viterbi(scores[:, None], offsets)
    chains = np.split(scores, offsets[1:-1])
    assert actual.tolist() == [
        label for chain in chains for label in brute_force_decode(chain)
    ]


def test_refit_recovers_true_crf_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.5])
    switch_cost = 1.2
    features = rng.normal(size=(4000, 5, 2))
    labellings = np.array(list(itertools.product([False, True], repeat=5)))
    scores = features @ weights @ labellings.T - switch_cost * np.diff(labellings).sum(
        axis=1
    )
    labels = labellings[np.argmax(scores + rng.gumbel(size=scores.shape), axis=1)]
    model = LinearChainCRF((0.0, 0.0), 0.0).refit(features, labels, prior_strength=1.0)
    np.testing.assert_allclose(
        [*model.weights, model.switch_cost], [1.5, -0.5, 1.2], atol=0.07
    )
