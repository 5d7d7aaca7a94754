"""Data quality checks for each layer. Results are returned as rows so every failure is reported."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from txnlake.functions.measures import zero_if_null
from txnlake.functions.names import find_missing_names, columns
from txnlake.functions.predicates import (
    has_destination,
    has_negative_amount,
    has_valid_type,
    is_fraud,
    is_incomplete,
    is_amount_missing,
)
from txnlake.operators.accounts import TOP_ACCOUNTS, top_accounts
from txnlake.operators.gold import Gold
from txnlake.operators.skew import lookup
from txnlake.operators.unions import union_by_name
from txnlake.schema import LINEAGE_COLUMNS, INGEST_TIMESTAMP, RAW_COLUMNS, RAW_SCHEMA

# Acceptance criteria: the required non-null columns, the expected fraud rate range, and the maximum
# difference between a stored mean and total / count.
KEY_COLUMNS = ("nameorig", "namedest", "amount", "type")
FRAUD_SHARE_BAND = (0.003, 0.007)
MEAN_TOLERANCE = 0.01


@dataclass(frozen=True)
class Rule:
    """An aggregate metric and the predicate it must satisfy. By default it must equal zero."""

    name: str
    observed: Column
    passes: Callable[[Column], Column] = lambda observed: observed == 0


def evaluate(
    df: DataFrame, rules: Sequence[Rule], observed_type: str = "bigint"
) -> DataFrame:
    """Evaluate rules in one scan, returning ``rule_name``, ``observed`` and ``passed`` for each."""
    metrics = df.agg(*(rule.observed.alias(rule.name) for rule in rules))
    results = (
        struct(
            lit(rule.name).alias("rule_name"),
            col(rule.name).cast(observed_type).alias("observed"),
            coalesce(rule.passes(col(rule.name)), lit(False)).alias("passed"),
        )
        for rule in rules
    )
    return metrics.select(inline(array(*results)))


def check_raw(
    raw: DataFrame, fraud_band: tuple[float, float] = FRAUD_SHARE_BAND
) -> DataFrame:
    """Validate a raw batch with any schema. Missing columns are treated as all null."""
    missing_cols = find_missing_names(RAW_COLUMNS, raw.columns)
    padded_df = raw.withColumns({name: lit(None) for name in missing_cols})
    fields_to_cast = (RAW_SCHEMA[name] for name in ("amount", "type", "isfraud"))
    # Check for nulls before casting; only the comparisons need the declared types.
    typed_df = padded_df.select(
        *(col(name).isNull().alias(f"lacks_{name}") for name in KEY_COLUMNS),
        *(col(field.name).try_cast(field.dataType) for field in fields_to_cast),
    )
    rules = [
        Rule("has_rows", count("*"), lambda row_count: row_count > 0),
        Rule("missing_columns", lit(len(missing_cols))),
        *(Rule(f"null_{name}", count_if(f"lacks_{name}")) for name in KEY_COLUMNS),
        Rule("negative_amount", count_if(has_negative_amount())),
        Rule("fraud_share", _fraud_share(), lambda share: share.between(*fraud_band)),
        Rule("invalid_type", count_if(~has_valid_type())),
    ]
    return evaluate(typed_df, rules, "double")


def check_bronze(bronze: DataFrame, raw: DataFrame) -> DataFrame:
    """Check that Bronze has lineage metadata and at least as many rows as the raw batch."""
    missing_cols = find_missing_names(LINEAGE_COLUMNS, bronze.columns)
    null_ts_count = (
        count("*")
        if INGEST_TIMESTAMP in missing_cols
        else count_if(col(INGEST_TIMESTAMP).isNull())
    )
    rules = [
        Rule(
            "rows_beyond_raw",
            count("*") - raw.count(),
            lambda count_diff: count_diff >= 0,
        ),
        Rule("missing_lineage_columns", lit(len(missing_cols))),
        Rule("null_ingest_timestamp", null_ts_count),
    ]
    return evaluate(bronze, rules)


def check_gold(gold: Gold, top_n: int = TOP_ACCOUNTS) -> DataFrame:
    """Check each Gold table for out-of-range or inconsistent metrics."""
    mean_error = F.abs(
        col("avg_amount") - try_divide("total_amount", "transaction_count")
    )
    daily_rules = [
        Rule("daily_metrics_rows", count("*"), lambda row_count: row_count > 0),
        Rule("negative_total_amount", count_if(col("total_amount") < 0)),
        Rule("inconsistent_avg", count_if(mean_error > MEAN_TOLERANCE)),
    ]
    fraud_rules = [
        Rule("fraud_summary_rows", count("*"), lambda row_count: row_count > 0),
        Rule("fraud_rate_out_of_range", count_if(~col("fraud_rate").between(0, 1))),
    ]
    account_rules = [
        Rule("top_accounts_rows", count("*"), lambda row_count: row_count <= top_n),
        Rule("negative_total_volume", count_if(col("total_volume") < 0)),
    ]
    return (
        evaluate(gold.daily_metrics, daily_rules)
        .union(evaluate(gold.fraud_summary, fraud_rules))
        .union(evaluate(gold.top_accounts, account_rules))
    )


def reconcile(gold: Gold, silver: DataFrame, top_n: int = TOP_ACCOUNTS) -> DataFrame:
    """Reconcile Gold's transaction count, fraud count and top accounts with current Silver data."""

    def compute_metrics(
        rule_name: str, df: DataFrame, **aggregates: Column
    ) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return df.agg(lit(rule_name).alias("rule_name"), *agg_exprs)

    actual_top = (
        gold.top_accounts.select("nameorig").distinct().withColumn("listed", lit(True))
    )
    expected_top = top_accounts(silver, top_n).join(actual_top, "nameorig", "left")
    metrics = [
        compute_metrics(
            "transaction_count", gold.daily_metrics, gold=F.sum("transaction_count")
        ),
        compute_metrics("transaction_count", silver, expected=count("*")),
        compute_metrics("fraud_count", gold.fraud_summary, gold=F.sum("fraud_count")),
        compute_metrics("fraud_count", silver.where(is_fraud()), expected=count("*")),
        compute_metrics(
            "top_accounts", expected_top, gold=count("listed"), expected=count("*")
        ),
    ]
    return (
        union_by_name(metrics)
        .groupBy("rule_name")
        .agg(
            *(
                zero_if_null(F.sum(side)).alias(f"{side}_value")
                for side in ("gold", "expected")
            )
        )
        .withColumn("passed", col("gold_value") == col("expected_value"))
    )


def rule_violations(df: DataFrame) -> DataFrame:
    """Return rows that violate a rule, with ``reasons`` and whether they will be ``dropped``."""
    violations = {
        "missing_nameorig": col("nameorig").isNull(),
        "missing_namedest": ~has_destination(),
        "missing_amount": is_amount_missing(),
        "missing_type": col("type").isNull(),
        "negative_amount": has_negative_amount(),
        "unknown_type": col("type").isNotNull() & ~has_valid_type(),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    return df.where(functools.reduce(Column.__or__, violations.values())).withColumns(
        {"reasons": reasons, "dropped": is_incomplete()}
    )


def validate_loads(bronze: DataFrame) -> DataFrame:
    """Count invalid rows per load. A load is ``accepted`` only if it has none."""
    violations = {
        "missing_key_rows": is_incomplete() | ~has_destination(),
        "negative_amount_rows": has_negative_amount(),
        "invalid_type_rows": ~has_valid_type(),
    }
    return (
        bronze.groupBy(*LINEAGE_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            _fraud_share().alias("fraud_share"),
        )
        .withColumn("accepted", greatest(*violations) == 0)
    )


def filter_by_loads(bronze: DataFrame, loads: DataFrame, load_count: int) -> DataFrame:
    """Filter Bronze to the given ``loads``. ``load_count`` is an upper bound on their number."""
    bronze_cols = columns(bronze.columns)
    return lookup(
        bronze,
        loads.select(*LINEAGE_COLUMNS),
        LINEAGE_COLUMNS,
        "inner",
        spread_by=bronze_cols,
        table_rows=load_count,
    ).select(bronze_cols)


def _fraud_share() -> Column:
    return try_divide(count_if(is_fraud()), count("*"))
