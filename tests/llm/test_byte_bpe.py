import base64
import hashlib
import random
import struct
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_document_texts,
)
from tests.support import make_df_from_columns, values
from txnlake.llm import byte_bpe, queries, tokenizing
from txnlake.llm.tokenizing import ChunkEncoder, resolve_tokenizer_path


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def expected(ranks_path):
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def generate_random_texts(count):
    """Generate adversarial strings whose tokens could change when split on whitespace."""
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200b'é¢€あ漢🙂\u0301İΣ1.!",
        "  ",
    ]
    fragments += ["'s", "'ll", "the", "ing", "aaa", "ab", "<|endoftext|>"]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def encode_in_chunks(tokenizer, texts):
    encoder, encoded = ChunkEncoder(tokenizer), []
    for batch_start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts[batch_start : batch_start + 500]))
        encoded += [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
    return encoded


def test_chunked_encoding_matches_full_text_encoding_with_small_cache(
    ranks_path, expected, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CHUNKS_PER_GENERATION", 50)
    texts = generate_random_texts(5000)
    bpe_tokenizer = byte_bpe.RankFileTokenizerBuilder()(Path(ranks_path).read_bytes())
    assert encode_in_chunks(bpe_tokenizer, texts) == list(
        map(expected.encode_ordinary, texts)
    )
    word_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected_ids = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_in_chunks(word_tokenizer, texts) == expected_ids
    assert (
        ChunkEncoder(bpe_tokenizer).cuts_texts
        and ChunkEncoder(word_tokenizer).cuts_texts
    )


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    spy = Mock(wraps=tokenizer)
    text = generate_text(1, 5000, vocabulary=10**6)
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_in_chunks(spy, [text]) == [expected_ids]
    batched_input_count = sum(
        len(call.args[0]) for call in spy.encode_batch_fast.call_args_list
    )
    assert spy.encode.call_count + batched_input_count < 100


def test_tokens_do_not_span_text_boundaries():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    tokenizer.add_tokens(["new york"])
    texts = [" new", " york"]
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_in_chunks(tokenizer, texts) == expected_ids


@pytest.mark.parametrize("letter", "az")
def test_skips_chunking_when_tokenizer_merges_across_spaces(letter):
    tokenizer = Tokenizer(
        models.BPE({letter: 0, " ": 1, f"{letter} ": 2}, [(letter, " ")])
    )
    texts = [f"{letter} {letter}", None, "", f" {letter}  "]
    assert encode_in_chunks(tokenizer, texts) == [[2, 0], [], [], [1, 2, 1]]


def test_pattern_joining_newlines_to_symbols_matches_tiktoken():
    pattern = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+(?!\S)|\s+"
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"!\n": 256}
    content = b"\n".join(
        b"%s %d" % (base64.b64encode(token), ranks[token]) for token in ranks
    )
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["Stop!\nGo", *generate_random_texts(1000)]
    actual = encode_in_chunks(
        byte_bpe.RankFileTokenizerBuilder(pattern)(content), texts
    )
    assert 256 in actual[0] and actual == list(map(reference.encode_ordinary, texts))


def test_query_matches_tiktoken(spark, small_dir, expected):
    actual = collect_sorted(queries.byte_bpe_round_trip(spark, small_dir))
    for row, text in zip(actual, read_document_texts(small_dir), strict=True):
        ids = expected.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(pack_token_ids(ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_texts_round_trip_with_offsets(spark, ranks_path, expected):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    encoded_df = byte_bpe.encode(documents(spark, texts, token_ids=texts), ranks_path)
    decoded_df = byte_bpe.decode(encoded_df, ranks_path, keep=encoded_df.columns)
    for row, text in zip(
        collect_sorted(decoded_df), (text or "" for text in texts), strict=True
    ):
        ids = expected.encode_ordinary(text)
        assert (row["token_ids"], row["decoded_text"]) == (pack_token_ids(ids), text)
        assert row["token_starts"] == expected.decode_with_offsets(ids)[1]
        spans = (
            text[a:b].encode() for a, b in zip(row["token_starts"], row["token_stops"])
        )
        for token, span in zip(expected.decode_tokens_bytes(ids), spans, strict=True):
            assert token in span and len(span) <= len(token) + 6


def test_character_split_across_slices_is_returned_as_pending_bytes(
    spark, ranks_path, expected
):
    ids = [expected.encode_single_token(bytes([byte])) for byte in "a漢b".encode()]
    token_slices = [pack_token_ids(ids[:3]), pack_token_ids(ids[3:]), None]
    slices_df = make_df_from_columns(spark, doc_id=[0, 1, 2], token_ids=token_slices)
    first, second, null_row = collect_sorted(byte_bpe.decode(slices_df, ranks_path))
    assert (first["decoded_text"], second["decoded_text"]) == ("a", "\ufffdb")
    assert (first["pending_bytes"] + second["decoded_bytes"]).decode() == "漢b"
    assert null_row["decoded_bytes"] == b""


def test_decode_rejects_unknown_token_id(spark, ranks_path):
    df = make_df_from_columns(
        spark, doc_id=[0], token_ids=[pack_token_ids([1, 4_000_000_000])]
    )
    with pytest.raises(PythonException, match="no token with id 4000000000"):
        byte_bpe.decode(df, ranks_path).collect()


def test_returns_one_output_row_per_input_row(spark, ranks_path):
    df = documents(spark, ["a", "a", "b"], ids=[1, 1, None])
    assert values(byte_bpe.encode(df, ranks_path), "doc_id") == [None, 1, 1]
    assert (
        byte_bpe.decode(byte_bpe.encode(df.limit(0), ranks_path), ranks_path).count()
        == 0
    )


def test_bytes_to_unicode_is_reversible_and_printable():
    unicode_text = byte_bpe.bytes_to_unicode(bytes(range(256)))
    assert byte_bpe.unicode_to_bytes(unicode_text) == bytes(range(256))
    assert unicode_text.isprintable() and unicode_text[ord(" ")] == "Ġ"
