"""Batch text encoding with the ``tokenizers`` library, with caching of common words.

Many tokenizers never merge across the start of a whitespace run. For these, texts are split into
chunks at those boundaries, and only chunks missing from the worker's cache are encoded. Other
tokenizers receive whole texts. Token ids are serialized as ``binary``: little-endian unsigned
32-bit integers, the format that training jobs read.
"""

import functools
import itertools
import operator
import os
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from txnlake.llm import arrays
from txnlake.llm.texts import ByteSequences
from txnlake.sources.files import split_path

TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger slices contain more duplicate chunks, and each distinct chunk is looked up only once.
TOKENIZER_SLICE_BYTES = 1 << 21

# Each worker caches two generations of this many chunks, about 12 MB each, excluding long chunks.
_CHUNKS_PER_GENERATION = 300_000
_MAX_CACHED_CHUNK_LENGTH = 64
_CHUNKS_PER_CALL = 256

# The library's per-text overhead costs as much as encoding a word. Chunks matching this pattern
# tokenize independently when concatenated, so many of them are encoded as a single text.
_ASCII_CHUNK_PATTERN = r"^[\t-\r ]+[!-~]+$"

# Encoded both whole and in chunks to check whether chunking changes a tokenizer's output.
_PROBE_TEXT = "It's  a test:\n\n 1,234.5 \tcafés,\r\nand  (more) of the\nsame.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def token_count(packed_ids: Column | str) -> Column:
    return (length(packed_ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, read once and broadcast so that executors do not need a local copy."""

    digest: str
    build: Callable[[bytes], Tokenizer]
    content: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        build: Callable[[bytes], Tokenizer] | None = None,
    ) -> "Vocabulary":
        """Load a local file or URI. ``build`` parses it, by default as ``tokenizers`` JSON."""
        uri = path if "://" in path else f"file://{os.path.abspath(path)}"
        folder, name = split_path(spark, uri)
        content = folder.read_bytes(name)
        digest = xxhash.xxh3_128_hexdigest(content)
        return cls(
            digest, build or _load_json_tokenizer, spark.sparkContext.broadcast(content)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, without adding special tokens."""
        return _get_encoder(self).encode(texts)


def _load_json_tokenizer(content: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(content)


@functools.lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> "ChunkEncoder":
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(vocabulary.build(vocabulary.content.value))


class ChunkEncoder:
    """An encoder with a bounded chunk cache that produces the same ids as whole-text encoding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self.cuts_texts = _splits_at_white_space(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text = ByteSequences(texts)
        boundaries = (
            _find_chunk_boundaries(text) if self.cuts_texts else np.unique(text.offsets)
        )
        indices, unique_chunks = arrays.dictionary_encode(
            arrays.to_binary_column(text.values, boundaries)
        )
        data, offsets = arrays.flatten_binary(
            self._packed_ids(unique_chunks).take(indices)
        )
        text_offsets = offsets[np.searchsorted(boundaries, text.offsets)]
        return data.view(TOKEN_ID_DTYPE), text_offsets // TOKEN_ID_DTYPE.itemsize

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return ids for distinct ``chunks`` and move short ones to the front of the LRU cache."""
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        is_hit = chunk_indices >= 0
        source_indices = np.full(len(chunks), -1)
        source_indices[chunk_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(source_indices < 0)
        is_ascii_chunk = pc.match_substring_regex(
            chunks.take(misses), _ASCII_CHUNK_PATTERN
        )
        can_concat = is_ascii_chunk.to_numpy(zero_copy_only=False) & self.cuts_texts
        concat_indices = misses[can_concat]
        separate_indices = misses[~can_concat]
        source_indices[np.r_[concat_indices, separate_indices]] = len(
            self._ids
        ) + np.arange(len(misses))
        encoded = [
            encode(chunks.take(indices[start : start + _CHUNKS_PER_CALL]))
            for encode, indices in (
                (self._encode_joined, concat_indices),
                (self._encode_chunks, separate_indices),
            )
            for start in range(0, len(indices), _CHUNKS_PER_CALL)
        ]
        packed = pa.concat_arrays([self._ids, *encoded]).take(source_indices)

        is_cacheable = pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
        self._chunks, self._ids = (
            pa.concat_arrays([new.filter(is_cacheable), cached.filter(~is_hit)])[
                : 2 * _CHUNKS_PER_GENERATION
            ]
            for new, cached in ((chunks, self._chunks), (packed, self._ids))
        )
        return packed

    def _encode_joined(self, chunks: pa.Array) -> pa.Array:
        """Encode ASCII chunks as one text, or separately if a token crosses a chunk boundary."""
        text, boundaries = arrays.flatten_binary(chunks)
        encoding = self._tokenizer.encode(
            text.tobytes().decode(), add_special_tokens=False
        )
        spans = np.fromiter(itertools.chain.from_iterable(encoding.offsets), np.int64)
        offsets = np.searchsorted(spans[::2], boundaries)
        if not np.array_equal(
            offsets, np.searchsorted(spans[1::2], boundaries, "right")
        ):
            return self._encode_chunks(chunks)
        return arrays.to_binary_column(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        ids, offsets = arrays.flatten_list(id_lists)
        return arrays.to_binary_column(ids.to_numpy().astype(TOKEN_ID_DTYPE), offsets)


def _splits_at_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether chunking the probe text preserves its word boundaries and token ids.

    Comparing ids alone is not enough: the vocabulary may simply lack the probe's merges.
    """

    def encode_by_word(text: str) -> list[list[int]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        by_word = itertools.groupby(
            zip(encoding.word_ids, encoding.ids), operator.itemgetter(0)
        )
        return [[token for _, token in word] for _, word in by_word]

    probe = ByteSequences(pa.array([_PROBE_TEXT]))
    chunks = arrays.to_binary_column(
        probe.values, _find_chunk_boundaries(probe)
    ).to_pylist()
    return encode_by_word(_PROBE_TEXT) == [
        word for chunk in chunks for word in encode_by_word(chunk.decode())
    ]


def _find_chunk_boundaries(text: ByteSequences) -> np.ndarray:
    """Return the text boundaries and every offset where ASCII whitespace follows non-whitespace.

    The preceding character must not be non-ASCII whitespace either. In UTF-8, that is two bytes
    starting with C2 or three starting with E1 to E3, so no split is made after any such character.
    """
    is_space = text.is_space()
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:] &= text.values[:-1] != 0xC2
    is_boundary[3:] &= ~text.is_between(0xE1, 0xE3)[:-2]
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)
