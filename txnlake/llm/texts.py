"""Represent a text column as a flat sequence of units: UTF-8 bytes or words."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnlake.llm import arrays


class ByteSequences:
    """A text column flattened to UTF-8 bytes. Null text is treated as empty."""

    def __init__(self, texts: pa.Array):
        self.values, self.offsets = arrays.flatten_binary(texts)

    def join(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build new texts from the bytes at ``positions``, split into rows at ``offsets``."""
        return arrays.to_binary_column(self.values[positions], offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.values == 0x20) | self.is_between(0x09, 0x0D)

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return self.is_between(0x80, 0xBF)

    def is_between(self, lower: int, upper: int) -> np.ndarray:
        return (self.values >= lower) & (self.values <= upper)

    def is_one_of(self, characters: bytes) -> np.ndarray:
        return functools.reduce(
            np.logical_or, (self.values == byte for byte in characters)
        )


class WordSequences:
    """A text column tokenized into words by splitting on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.bytes = ByteSequences(texts)
        self.in_word = ~self.bytes.is_space()
        continues_word = np.zeros(len(self.in_word) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.bytes.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bytes.offsets)
        self._words = arrays.to_binary_column(
            self.bytes.values[self.in_word],
            arrays.lengths_to_offsets(self.stops - self.starts),
        )

    @functools.cached_property
    def _encoded(self) -> tuple[np.ndarray, pa.Array]:
        return arrays.dictionary_encode(self._words)

    @property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word ids: collision-free, but only comparable within this instance."""
        return self._encoded[0]

    @functools.cached_property
    def values(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        ids, vocabulary = self._encoded
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(vocabulary))[ids]

    def join(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build new texts from the words at ``positions``, joined by single spaces."""
        word_lists = arrays.to_list_column(self._words.take(positions), offsets)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


type Unit = type[ByteSequences] | type[WordSequences]
