import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from tests.support import list_data_files, values
from txnlake.llm import queries
from txnlake.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from txnlake.llm.tokenizing import resolve_tokenizer_path

SCHEMA = "source string, lang string, tokenizer_version string, n_tokens int"


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA).withColumn(
        "n_documents", lit("clash")
    )


def totals(rollup):
    return values(rollup.totals(), *rollup.totals().columns)


def test_token_counts_match_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    df = documents(spark, texts, source=texts, lang=texts, n_tokens=texts)
    tokenizer = Tokenizer.from_file(path)
    assert [
        row["n_tokens"] for row in collect_sorted(count_tokens(df, path, "v1"))
    ] == [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 3, 2, 1)])
def test_commits_are_order_independent_and_idempotent(spark, at, order):
    web = ("web", "en", "v1", 10)
    book = ("book", "de", "v1", 7)
    unknown = (None, None, "v1", None)
    after_df = counts(spark, ("web", "en", "v1", 4), ("web", "fr", "v2", 11))
    batches = {
        1: build_insert_deltas(counts(spark, web, web, web, book, unknown)),
        2: build_update_deltas(counts(spark, web, web), after_df),
        3: build_delete_deltas(counts(spark, book)),
    }
    applied = [
        TokenRollup(spark, at("totals")).commit(batches[batch_id], batch_id)
        for batch_id in order
    ]
    assert applied == [batch_id not in order[:i] for i, batch_id in enumerate(order)]
    assert totals(TokenRollup(spark, at("totals"))) == [
        (None, None, "v1", 1, 0),
        ("web", "en", "v1", 2, 14),
        ("web", "fr", "v2", 1, 11),
    ]


def test_failed_commit_leaves_no_state_and_can_be_retried(spark, at):
    rollup = TokenRollup(spark, at("totals"))
    deltas_df = build_insert_deltas(counts(spark, ("web", "en", "v1", 3)))
    with pytest.raises(Exception, match="stopped"):
        rollup.commit(
            deltas_df.withColumn("n_tokens", expr("bigint(raise_error('stopped'))")),
            "a",
        )
    assert totals(rollup) == [] and rollup.batch_ids() == []
    assert rollup.commit(deltas_df, "a") and rollup.commit(
        build_insert_deltas(counts(spark)), "empty"
    )
    assert totals(rollup) == [("web", "en", "v1", 1, 3)]


def test_consolidated_batches_are_counted_once_and_not_reread(spark, at):
    rollup = TokenRollup(spark, at("totals"))
    page_df = counts(spark, ("web", "en", "v1", 3))
    rollup.consolidate()
    rollup.commit(build_insert_deltas(page_df.union(page_df)), 2)
    rollup.consolidate()
    # Deliberately corrupt the batch's files so that any attempt to read them fails.
    for file in list_data_files(at("totals/batch_id=2")):
        file.write_bytes(b"unreadable")
    assert not rollup.commit(build_insert_deltas(page_df), 2) and rollup.commit(
        build_delete_deltas(page_df), 1
    )
    for _ in range(3):
        assert totals(TokenRollup(spark, at("totals"))) == [("web", "en", "v1", 1, 3)]
        rollup.consolidate()


def test_replayed_micro_batch_is_counted_once(spark, at):
    counts(spark, ("web", "en", "v1", 3), ("web", "en", "v1", 4)).write.parquet(
        at("counts")
    )
    rollup = TokenRollup(spark, at("totals"))
    for checkpoint in ("first", "second"):
        deltas_df = build_insert_deltas(
            spark.readStream.schema(SCHEMA).parquet(at("counts"))
        )
        writer = deltas_df.writeStream.foreachBatch(rollup.commit).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=at(checkpoint)).awaitTermination()
        assert totals(rollup) == [("web", "en", "v1", 2, 7)]


def test_rejects_path_traversal_in_batch_id(spark, at):
    with pytest.raises(ValueError, match="batch id"):
        TokenRollup(spark, at("totals")).commit(
            build_insert_deltas(counts(spark)), "../other"
        )
