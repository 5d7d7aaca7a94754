"""Data profiling: row distributions by label, type, hour and amount."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from txnlake.functions.clock import hour_of_day
from txnlake.functions.measures import sum_if
from txnlake.functions.names import column
from txnlake.functions.predicates import has_valid_type, is_amount_missing
from txnlake.operators.unions import union_by_name

# Lower bounds of the amount bands used to measure drift.
AMOUNT_BANDS = (0, 100, 1_000, 10_000, 100_000, 1_000_000)


def label_distribution(df: DataFrame) -> DataFrame:
    """Return the count and share of rows for each ``isfraud`` value, including null."""
    return (
        df.groupBy("isfraud")
        .agg(count("*").alias("row_count"))
        .withColumn("row_share", col("row_count") / _row_count(df))
    )


def type_domain(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct ``type`` per layer, with its row count and whether it is valid."""
    tagged_dfs = (
        df.select(lit(layer).alias("layer"), "type") for layer, df in layers.items()
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy("layer", "type")
        .agg(count("*").alias("row_count"))
        .withColumn("is_valid", has_valid_type())
    )


def drift(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare a raw batch's type, hour and amount distributions with those of Silver.

    The ``drift`` values for a dimension sum to its population stability index (PSI).
    """
    buckets = {"type": col("type"), "hour": hour_of_day(), "amount": _amount_band()}

    def count_by_bucket(df: DataFrame, layer: str) -> DataFrame:
        group_cols = (bucket.alias(name) for name, bucket in buckets.items())
        return df.groupBy(*group_cols).count().withColumn("layer", lit(layer))

    counts = (
        count_by_bucket(silver, "silver")
        .union(count_by_bucket(raw, "raw"))
        .withColumn("hour", col("hour").cast("string"))
        .unpivot(["layer", "count"], list(buckets), "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(
            sum_if(col("layer") == "silver", "count").alias("silver_rows"),
            sum_if(col("layer") == "raw", "count").alias("raw_rows"),
        )
    )
    expected = col("silver_share")
    actual = col("raw_share")
    return counts.withColumns(
        {
            "silver_share": try_divide("silver_rows", _row_count(silver)),
            "raw_share": try_divide("raw_rows", _row_count(raw)),
        }
    ).withColumn("drift", (actual - expected) * ln(try_divide(actual, expected)))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null, NaN, blank and padded value counts and maximum string length.

    Runs in a single scan without shuffling input rows, and helps find data quality issues that no
    rule covers yet. All Unicode whitespace counts, including tabs and non-breaking spaces.
    """
    profiles = []
    for name, dtype in df.dtypes:
        value = column(name)
        is_nan = isnan(value) if dtype in ("float", "double") else lit(False)
        string_value = value if dtype == "string" else lit(None).cast("string")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("null_count"),
                count_if(is_nan).alias("nan_count"),
                count_if(~string_value.rlike(r"(?U)\S")).alias("blank_count"),
                count_if(string_value.rlike(r"(?U)\A\s|\s\z")).alias("padded_count"),
                F.max(length(string_value)).alias("max_length"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _amount_band() -> Column:
    band = when(is_amount_missing(), None)
    for lower_bound in reversed(AMOUNT_BANDS):
        band = band.when(col("amount") >= lower_bound, str(lower_bound))
    return band.otherwise("negative")


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
