"""Queries that run each corpus operator on a directory of input tables with production settings.

Where an operator returns full texts or token ids, the query returns their digests instead, so that
two runs can be compared without storing the corpus twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, size

from txnlake.llm import (
    byte_bpe,
    line_quality,
    minhash,
    packing,
    projection_forest,
    relative_lz,
    suffix_index,
    url_filter,
)
from txnlake.llm.tokenizing import token_count, resolve_tokenizer_path

# Vocabulary files, relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1

# Each URL rule is a host followed by a path prefix.
URL_ALLOWLIST = ("com/", "www.example.com/en/")
URL_BLOCKLIST = ("example.com/en/", "net/es/", "net/fr/")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the URL rules and the verdicts for its aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = url_filter.extract_declared_links(pages).union(
        url_filter.build_normalised_links(pages)
    )
    return url_filter.filter_urls(
        pages, url_filter.build_rule_table(spark, URL_ALLOWLIST, URL_BLOCKLIST), links
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return projection_forest.find_near_duplicate_vectors(embeddings)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of 4-word shingles have Jaccard similarity >= 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(documents, minhash.MinHash(shingle_words=4))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the 4096-token training sequences."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack ``documents``, replacing each segment's token ids with their checksum."""
    segments = packing.tokenize_into_segments(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.pack(
        segments.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return counts and a digest per document."""
    deduplicated = relative_lz.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    return byte_bpe.round_trip(documents, ranks_path).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and return counts and digests.

    Fifty words of prose rarely reach 400 bytes, so the last two columns report the bytes removed
    and the digest of the remaining text when repeated 50-word passages are also removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    deduplicated = suffix_index.remove_repeated_bytes(
        documents, passages=suffix_index.WORD_WINDOW_SPEC, apart=True
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_removed_with_passages",
        sha2("kept_with_passages", 256).alias("kept_with_passages_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a line-level model fitted on a sample of the labelled documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = line_quality.fit_line_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return line_quality.score_documents(documents, model).drop("boilerplate_lines")


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)])
               AS passage
    FROM texts
),
repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
