import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_document_texts,
)
from tests.llm.test_minhash import brute_force_near_duplicates
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_repeats import (
    brute_force_byte_dedup,
    brute_force_combined_dedup_texts,
)
from tests.support import values
from txnlake.llm.queries import read_corpus_table
from txnlake.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    input_df = read_corpus_table(spark, tiny_dir, "documents")
    edge_case_rows = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows.append((None, read_document_texts(tiny_dir)[0], None, None, None))
    results = [
        input_df.union(spark.createDataFrame(edge_case_rows, input_df.schema)).union(
            input_df.limit(20)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tiny_dir)))
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    filtered, deduplicated, stripped = (
        collect_sorted(result.where("doc_id IS NOT NULL").distinct())
        for result in results[1:4]
    )

    assert (
        0.7 * input_df.count() < len(filtered) < input_df.count()
        and filtered[-1]["doc_id"] < 1000
    )
    assignments = brute_force_near_duplicates([row["text"] for row in filtered], 5)
    assert (
        deduplicated
        == [row for row, assignment in zip(filtered, assignments) if assignment["kept"]]
        != filtered
    )
    texts = [row["text"] for row in deduplicated]
    assert any(row["n_removed"] for row in brute_force_byte_dedup(texts))
    for row, text in zip(
        stripped, brute_force_combined_dedup_texts(texts), strict=True
    ):
        assert row["text"] == text
        assert row["n_chars"] == len(row["text"])
    assert values(results[4].where("piece = 0"), "doc_id") == [
        row["doc_id"] for row in stripped
    ]
    assert validate_and_count_sequences(results[4], 4096)


def test_removes_repeated_passage_over_50_words_but_under_400_bytes(spark):
    passage = generate_text(1, 51)
    unique_text = f"{generate_text(2, 60)}\n\n{generate_text(3, 60)}"
    assert len(passage) < 400
    input_df = documents(
        spark, [f"one {passage}\ntwo", f"three {passage} four", unique_text]
    )
    stripped_df = corpus_pipeline.strip_repeated_text(spark, input_df, "")
    assert [row["text"] for row in collect_sorted(stripped_df)] == [
        "one \ntwo",
        "three  four",
        unique_text,
    ]


def test_pipeline_handles_empty_corpus(spark, tiny_dir, at):
    for name in ("documents", "labels"):
        read_corpus_table(spark, tiny_dir, name).limit(0).write.parquet(
            at(f"{name}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, at(""))
    assert packed_df.count() == 0 and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
