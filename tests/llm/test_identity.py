import pytest
from pyspark.sql.functions import expr, to_json

from tests.llm.corpus import documents
from tests.support import get_physical_plan, values
from txnlake.llm.identity import (
    nest_other_columns,
    deduplicate_by_id,
    unnest_other_columns,
)


def test_skips_join_when_ids_are_unique(spark):
    result_df = deduplicate_by_id(
        documents(spark, ["a", "b", "c"], [1, 2, None]), "doc_id", ["text"]
    )
    assert values(result_df, "doc_id", "text") == [(1, "a"), (2, "b")]
    assert "Join" not in get_physical_plan(result_df)


def test_keeps_max_text_for_duplicate_id(spark, at_any_size):
    df = documents(spark, ["a", "b", None, None, None, "c"], [1, 1, 1, 2, 2, 3])
    result_df = deduplicate_by_id(df, "doc_id", ["text"])
    assert values(result_df, "doc_id", "text") == [(1, "b"), (2, None), (3, "c")]


@pytest.mark.parametrize(
    ("metadata", "expected"),
    [
        ("map('crawl', crawl)", '{"crawl":2}'),
        ("array(map('crawl', crawl))", '[{"crawl":2}]'),
        ("to_variant_object(struct(crawl))", '{"crawl":2}'),
    ],
)
def test_breaks_ties_on_non_orderable_column(spark, metadata, expected):
    df = documents(spark, ["b", "b", "a"], [1, 1, 1], crawl=[1, 2, 3])
    df = df.withColumn("metadata", expr(metadata)).drop("crawl")
    deduplicated_df = deduplicate_by_id(
        nest_other_columns(df), "doc_id", ["text", "others"]
    )
    result_df = unnest_other_columns(deduplicated_df, df.columns)
    assert result_df.dtypes == df.dtypes
    assert values(result_df, "doc_id", "text", to_json("metadata")) == [
        (1, "b", expected)
    ]
