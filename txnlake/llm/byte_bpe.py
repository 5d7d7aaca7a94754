"""Byte-level BPE (Radford et al., 2019): encoding with offsets, and decoding.

A vocabulary is stored as a rank file: each line has a base64-encoded token and its id. The
``tokenizers`` library works on characters, so each byte is mapped to a printable character, and
decoding reverses that mapping. A token may contain only part of a multi-byte character; both
offset computation and decoding handle this case.
"""

import base64
import codecs
import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from txnlake.functions.names import columns
from txnlake.llm import arrays
from txnlake.llm.tasks import Columns, map_slices
from txnlake.llm.texts import ByteSequences
from txnlake.llm.tokenizing import TOKEN_ID_DTYPE, TOKENIZER_SLICE_BYTES, Vocabulary

# The GPT-2 split pattern: contractions, then letters, digits or symbols, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_TO_CHAR = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

_DECODED_SCHEMA = "decoded_bytes binary, decoded_text string, pending_bytes binary"


def bytes_to_unicode(token: bytes) -> str:
    """Map each byte of a token to its printable character."""
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def unicode_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class RankFileTokenizerBuilder:
    """Builds a tokenizer from a rank file. Each match of ``pattern`` is encoded independently."""

    pattern: str = SPLIT_PATTERN

    def __call__(self, content: bytes) -> Tokenizer:
        ranks = _parse_ranks(content)
        # Any adjacent pair that forms a token can merge; the lowest-ranked token has priority.
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(self.pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer


def encode(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    *,
    with_offsets: bool = True,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's ``text`` and return the ``keep`` columns and the packed ``token_ids``.

    ``with_offsets`` adds ``token_starts`` and ``token_stops``, the character span of each token. A
    character split across tokens is included in each of their spans. Null and empty texts produce
    no tokens, and special token strings are treated as ordinary text. Every input row, including
    duplicates, produces one output row.
    """
    vocabulary = Vocabulary.load(
        documents.sparkSession, ranks_path, RankFileTokenizerBuilder(pattern)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(batch["text"])
        encoded = {"token_ids": arrays.to_binary_column(ids, offsets)}
        if with_offsets:
            encoded |= _compute_character_offsets(
                ByteSequences(batch["text"]), ids, offsets, vocabulary
            )
        return encoded

    schema = (
        "token_ids binary"
        + ", token_starts array<int>, token_stops array<int>" * with_offsets
    )
    input_df = documents.select(columns(dict.fromkeys([*keep, "text"])))
    return map_slices(input_df, encode_batch, schema, keep, TOKENIZER_SLICE_BYTES)


def decode(
    encoded: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's packed ``token_ids``, which may be any slice of a text's ids.

    Returns the ``keep`` columns, the full ``decoded_bytes`` and their ``decoded_text``. If the ids
    end mid-character, the incomplete bytes are omitted from the text and returned as
    ``pending_bytes``, to be prepended to the next slice's bytes. Other invalid UTF-8 is replaced
    with U+FFFD. Null is treated as an empty sequence; an out-of-vocabulary id fails the job.
    """
    vocabulary = Vocabulary.load(
        encoded.sparkSession, ranks_path, RankFileTokenizerBuilder()
    )
    input_df = encoded.select(columns(dict.fromkeys([*keep, "token_ids"])))
    return map_slices(
        input_df,
        lambda batch: _decode(batch["token_ids"], vocabulary),
        _DECODED_SCHEMA,
        keep,
    )


def round_trip(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode and decode in a single pass to validate a vocabulary against a corpus.

    Chaining :func:`encode` and :func:`decode` would need two Python workers per task and twice the
    memory.
    """
    vocabulary = Vocabulary.load(
        documents.sparkSession, ranks_path, RankFileTokenizerBuilder(pattern)
    )

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = arrays.to_binary_column(*vocabulary.encode(batch["text"]))
        return {"token_ids": token_ids, **_decode(token_ids, vocabulary)}

    input_df = documents.select(columns(dict.fromkeys([*keep, "text"])))
    return map_slices(
        input_df,
        round_trip_batch,
        f"token_ids binary, {_DECODED_SCHEMA}",
        keep,
        TOKENIZER_SLICE_BYTES,
    )


def _decode(token_ids: pa.Array, vocabulary: Vocabulary) -> Columns:
    packed, offsets = arrays.flatten_binary(token_ids)
    token_bytes, token_offsets = _lookup_token_bytes(
        packed.view(TOKEN_ID_DTYPE), vocabulary
    )
    decoded = arrays.to_binary_column(
        token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
    )
    texts, pending = [], []
    for row_bytes in decoded.to_pylist():
        text, consumed = codecs.utf_8_decode(row_bytes, "replace", False)
        texts.append(text)
        pending.append(row_bytes[consumed:])
    return {"decoded_bytes": decoded, "decoded_text": texts, "pending_bytes": pending}


def _parse_ranks(content: bytes) -> dict[str, int]:
    entries = (line.rpartition(b" ") for line in content.splitlines() if line.strip())
    return {
        bytes_to_unicode(base64.b64decode(token)): int(rank)
        for token, _, rank in entries
    }


@functools.lru_cache(maxsize=1)
def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the id-to-bytes lookup table. Unused ids and a trailing sentinel entry are null."""
    ranks = _parse_ranks(vocabulary.content.value)
    tokens = {rank: unicode_to_bytes(token) for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
    )


def _lookup_token_bytes(
    ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    table = _build_decode_table(vocabulary)
    tokens = table.take(np.minimum(ids, len(table) - 1))
    if tokens.null_count:
        unknown_ids = ids[tokens.is_null().to_numpy(zero_copy_only=False)]
        raise ValueError(f"The vocabulary has no token with id {unknown_ids[0]}")
    return arrays.flatten_binary(tokens)


def _compute_character_offsets(
    text_bytes: ByteSequences,
    ids: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
) -> Columns:
    """Derive character offsets from token byte lengths, since tokens cover each text without gaps."""
    _, token_offsets = _lookup_token_bytes(ids, vocabulary)
    cumulative_chars = arrays.lengths_to_offsets(~text_bytes.is_continuation())
    text_starts = cumulative_chars[text_bytes.offsets][arrays.parent_indices(offsets)]
    return {
        "token_starts": arrays.to_list_column(
            cumulative_chars[token_offsets[:-1] + 1] - 1 - text_starts, offsets
        ),
        "token_stops": arrays.to_list_column(
            cumulative_chars[token_offsets[1:]] - text_starts, offsets
        ),
    }
