"""Small test corpora and pure-Python helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "nul\x00 inside\x00",
    "no\u00a0break\u00a0 \u2003 and\x1c\x85 \u3000  others ",
    "Ünïcödé e\u0301 \u0301x ΟΔΟΣ 漢字かな 👩‍👩‍👧 🙂🙂",
    "it's we'll <|endoftext|> 12,345.6\r\n\r\n  end  ",
    "x" * 3000,
]


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(seed, word_count, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def replace_random_words(text, seed, count):
    """Return ``text`` with ``count`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark, texts, ids=None, **extra_columns):
    """Create a documents DataFrame with three partitions. IDs default to the text indices."""
    ids = range(len(texts)) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def read_document_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def collect_sorted(df, *sort_keys):
    return records(df.orderBy(*sort_keys or ["doc_id"]))


def components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
