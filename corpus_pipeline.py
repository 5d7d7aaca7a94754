"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. Its result
is written to Parquet and read back, so no stage depends on the executors of another.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from txnlake.llm import line_quality, minhash, suffix_index
from txnlake.llm.queries import build_packing_layout, read_corpus_table
from txnlake.session import build_session
from txnlake.sources.scratch import Scratch, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    model = line_quality.fit_line_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return line_quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    This stage also drops rows with a null ID and deduplicates by ID.
    """
    return minhash.drop_near_duplicates(docs)


def strip_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 400-byte substring and every 50-word passage that occurs more than once.

    Both rules are needed: 50 words of prose rarely reach 400 bytes, and text without spaces has
    few words. Documents are retained even if all their text is removed.
    """
    stripped_df = suffix_index.strip_repeated_text(
        docs, passages=suffix_index.WORD_WINDOW_SPEC
    )
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting longer documents into segments."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and labels tables"
    )
    parser.add_argument(
        "--output-path", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
