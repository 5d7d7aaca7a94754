"""Score document quality by the fraction of text in content lines.

A linear-chain conditional random field (CRF) classifies each line as content or boilerplate, using
language-independent features and the labels of adjacent lines: a short line surrounded by prose is
content, while the same line surrounded by menus is boilerplate. Two fixed rules take precedence
and reject documents that are too short or too repetitive.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from txnlake.functions.names import columns
from txnlake.llm import arrays
from txnlake.llm.crf import LinearChainCRF
from txnlake.llm.identity import nest_other_columns, unnest_other_columns
from txnlake.llm.tasks import Columns, map_slices
from txnlake.llm.texts import WordSequences

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_FRACTION = 0.5

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

# Line features and their prior weights before training. Positive weights favour content.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": 1.0,
    "ends_sentence": 1.5,
    "repeats_earlier_line": -1.0,
    "capital_share": -5.0,
    "digit_share": -3.0,
    "symbols_per_word": -10.0,
    "exclamations_per_word": -4.0,
    "stops_per_word": 0.0,
    "short_word_share": 0.0,
    "stutter_share": -8.0,
    "log_word_length": 0.0,
}
FEATURES = tuple(_PRIOR_WEIGHTS)
PRIOR_MODEL = LinearChainCRF(tuple(_PRIOR_WEIGHTS.values()), switch_cost=1.0)

_PRIOR_STRENGTH = 1.0
_TRAINING_CHAIN_LINES = 16

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


def score_documents(
    documents: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_FRACTION,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row's ``text`` without a shuffle. Returns the ``keep`` columns, followed by:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 8-grams that occur more than once in the text;
    - ``base_failed``: fewer than 20 words, or more than 30% of them repeated;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``;
    - ``content_share``: the fraction of ``word_chars`` in content lines;
    - ``boilerplate_lines``: zero-based indices, among all lines, of the non-blank boilerplate lines.

    Null, empty and blank texts fail, with all counts and ``content_share`` set to 0. Every input
    row, including duplicates, produces one output row.
    """
    score_fn = functools.partial(
        _score_batch, model=model, min_content_share=min_content_share
    )
    input_df = documents.select(columns(dict.fromkeys([*keep, "text"])))
    return map_slices(input_df, score_fn, _QUALITY_SCHEMA, keep)


def filter_by_quality(
    documents: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_FRACTION,
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as ``kept``, unchanged."""
    nested_df = nest_other_columns(documents)
    scored_df = score_documents(
        nested_df, model, min_content_share, keep=["text", "others"]
    )
    return unnest_other_columns(scored_df.where("kept"), documents.columns)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 50_000,
) -> LinearChainCRF:
    """Fit the CRF on the ``documents`` that have ``labels`` (``doc_id``, ``quality``).

    A line is labelled content if its document's quality is 1, and boilerplate if it is 0. The
    documents are concatenated in pseudorandom order and split into chains, so that the training
    data includes label transitions. A deterministic sample of at most ``max_lines`` lines from at
    most ``max_documents`` labelled documents is collected to the driver. Null labels are ignored,
    and conflicting labels resolve to the highest. Returns ``PRIOR_MODEL`` unless the sample
    contains both classes.
    """
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_content"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    lines = (
        map_slices(
            sample_df.select(
                xxhash64("doc_id", "text").alias("draw"), "is_content", "text"
            ),
            _extract_labelled_lines,
            "draw long, line long, is_content boolean, features array<double>",
        )
        .orderBy("draw", "line")
        .limit(max_lines)
        .toArrow()
    )
    lines = lines[: len(lines) - len(lines) % _TRAINING_CHAIN_LINES]
    is_content = lines["is_content"].to_numpy().reshape(-1, _TRAINING_CHAIN_LINES)
    if is_content.all() or not is_content.any():
        return PRIOR_MODEL
    features = arrays.to_matrix(lines["features"].combine_chunks()).reshape(
        *is_content.shape, -1
    )
    return PRIOR_MODEL.refit(features, is_content, _PRIOR_STRENGTH)


class _Lines:
    """The non-blank lines in a batch of texts. ``offsets`` delimits the lines of each text."""

    def __init__(self, texts: pa.Array):
        self.words = WordSequences(texts)
        self._bytes = self.words.bytes
        newline_ends = np.flatnonzero(self._bytes.values == ord("\n")) + 1
        bounds = np.union1d(newline_ends, self._bytes.offsets)
        non_blank = np.flatnonzero(np.diff(np.searchsorted(self.words.starts, bounds)))
        self._starts = bounds[non_blank]
        self._stops = bounds[non_blank + 1] - (
            self._bytes.values[bounds[non_blank + 1] - 1] == ord("\n")
        )
        self._word_offsets = np.searchsorted(
            self.words.starts, np.r_[self._starts, bounds[-1]]
        )
        self.offsets = np.searchsorted(self._starts, self._bytes.offsets)
        self.rows = arrays.parent_indices(self.offsets)
        self.numbers = (
            non_blank - np.searchsorted(bounds, self._bytes.offsets)[self.rows]
        )

        word_bytes = arrays.totals(
            self.words.stops - self.words.starts, self._word_offsets
        )
        self.characters = word_bytes - self._count(self._bytes.is_continuation())
        self.symbols = self._count(self._bytes.is_one_of(SYMBOLS))
        self.is_repeat = self._repeats_earlier_line()

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per line and columns in ``FEATURES`` order."""
        word_counts = np.diff(self._word_offsets)
        char_counts = np.maximum(self.characters, 1)
        last_bytes = self._bytes.values[
            self.words.stops[self._word_offsets[1:] - 1] - 1
        ]
        repeats_previous_word = np.diff(self.words.ids, prepend=-1) == 0
        repeats_previous_word[self._word_offsets[:-1]] = False
        is_short = self.words.stops - self.words.starts <= 3

        def per_word(count: np.ndarray) -> np.ndarray:
            return np.minimum(count / word_counts, 1)

        feature_values = {
            "bias": np.ones(len(word_counts)),
            "log_words": np.log(word_counts),
            "ends_sentence": np.isin(last_bytes, list(b'.?!"')),
            "repeats_earlier_line": self.is_repeat,
            "capital_share": self._count(self._bytes.is_between(*b"AZ")) / char_counts,
            "digit_share": self._count(self._bytes.is_between(*b"09")) / char_counts,
            "symbols_per_word": per_word(self.symbols),
            "exclamations_per_word": per_word(
                self._count(self._bytes.is_one_of(b"!?"))
            ),
            "stops_per_word": per_word(self._count(self._bytes.is_one_of(b".,"))),
            "short_word_share": per_word(arrays.totals(is_short, self._word_offsets)),
            "stutter_share": per_word(
                arrays.totals(repeats_previous_word, self._word_offsets)
            ),
            "log_word_length": np.log(char_counts / word_counts),
        }
        return np.column_stack([feature_values[name] for name in FEATURES])

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each line. The mask must exclude whitespace."""
        return arrays.totals(byte_mask, np.r_[self._starts, len(byte_mask)])

    def _repeats_earlier_line(self) -> np.ndarray:
        offsets_with_gaps = np.r_[
            0, np.column_stack([self._starts, self._stops]).ravel()
        ]
        codes, dictionary = arrays.dictionary_encode(
            arrays.to_binary_column(self._bytes.values, offsets_with_gaps)
        )
        is_repeat = np.ones(len(self._starts), bool)
        is_repeat[
            np.unique(self.rows * len(dictionary) + codes[1::2], return_index=True)[1]
        ] = False
        return is_repeat


def _count_repeated_words(words: WordSequences) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    ngram_counts = np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], ngram_counts)
    row_indices = arrays.parent_indices(arrays.lengths_to_offsets(ngram_counts))
    hashes = arrays.rolling_hashes(words.ids, REPEAT_WINDOW)[
        starts
    ] + row_indices.astype(np.uint64)
    codes, _ = arrays.dictionary_encode(pa.array(hashes))
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(words.offsets[-1], bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return arrays.totals(is_covered, words.offsets)


def _score_batch(
    batch: pa.RecordBatch, model: LinearChainCRF, min_content_share: float
) -> Columns:
    lines = _Lines(batch["text"])
    is_content = model.viterbi(lines.features(), lines.offsets)
    sum_per_text = functools.partial(arrays.totals, offsets=lines.offsets)
    word_counts = np.diff(lines.words.offsets)
    repeated_counts = _count_repeated_words(lines.words)
    char_counts = sum_per_text(lines.characters)
    base_failed = (word_counts < MIN_WORDS) | (
        100 * repeated_counts > MAX_REPEAT_PERCENT * word_counts
    )
    content_share = sum_per_text(lines.characters * is_content) / np.maximum(
        char_counts, 1
    )
    return {
        "n_words": word_counts,
        "word_chars": char_counts,
        "n_symbols": sum_per_text(lines.symbols),
        "n_dup_lines": sum_per_text(lines.is_repeat),
        "n_repeat_words": repeated_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": arrays.to_list_column(
            lines.numbers[~is_content],
            arrays.lengths_to_offsets(sum_per_text(~is_content)),
        ),
    }


def _extract_labelled_lines(batch: pa.RecordBatch) -> Columns:
    lines = _Lines(batch["text"])
    return {
        "draw": batch["draw"].take(lines.rows),
        "line": lines.numbers,
        "is_content": batch["is_content"].take(lines.rows),
        "features": arrays.matrix_to_list_column(lines.features()),
    }
