"""Run data quality checks on stored tables as a quality gate between jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from txnlake.functions.measures import zero_if_null
from txnlake.operators import quality
from txnlake.operators.accounts import TOP_ACCOUNTS
from txnlake.plans.gold import GoldPaths, read_gold
from txnlake.plans.silver import read_silver
from txnlake.sources.tables import read_table


class CheckFailed(RuntimeError):
    """Raised when a layer fails validation and should not be used downstream."""


@dataclass(frozen=True)
class CheckReport:
    """The result of every rule and the names of the failed rules."""

    rules: list[dict]
    failed: list[str]

    def require_passed(self) -> None:
        if self.failed:
            failures = [rule for rule in self.rules if not rule["passed"]]
            raise CheckFailed(f"Failed rules: {failures}")


def check_raw(
    spark: SparkSession,
    raw_path: str,
    min_fraud_share: float = quality.FRAUD_SHARE_BAND[0],
    max_fraud_share: float = quality.FRAUD_SHARE_BAND[1],
) -> CheckReport:
    """Validate a raw batch against the acceptance rules."""
    raw_df = read_table(spark, raw_path, "Raw delivery")
    return _build_report(quality.check_raw(raw_df, (min_fraud_share, max_fraud_share)))


def check_bronze(spark: SparkSession, bronze_path: str, raw_path: str) -> CheckReport:
    """Validate Bronze after a raw batch has been ingested."""
    bronze_df = read_table(spark, bronze_path, "Bronze")
    return _build_report(
        quality.check_bronze(bronze_df, read_table(spark, raw_path, "Raw delivery"))
    )


def check_gold(
    spark: SparkSession,
    silver_path: str,
    daily_metrics_path: str,
    fraud_summary_path: str,
    top_accounts_path: str,
    top_n: int = TOP_ACCOUNTS,
) -> CheckReport:
    """Validate the Gold tables and reconcile them with Silver."""
    gold = read_gold(
        spark, GoldPaths(daily_metrics_path, fraud_summary_path, top_accounts_path)
    )
    silver_df = read_silver(spark, silver_path)
    return _build_report(
        quality.check_gold(gold, top_n), quality.reconcile(gold, silver_df, top_n)
    )


def require_matching_totals(
    spark: SparkSession, silver_path: str, paths: GoldPaths
) -> None:
    """Raise ``CheckFailed`` unless Gold's row and fraud totals match Silver's.

    Unlike :func:`check_gold`, this ignores data quality issues in Silver and fails only if Gold is
    inconsistent with it, so it is safe to use as a blocking check.
    """
    gold = read_gold(spark, paths)
    totals = (
        read_silver(spark, silver_path)
        .agg(count("*"), zero_if_null(F.sum("isfraud")))
        .select(
            "*",
            gold.daily_metrics.agg(zero_if_null(F.sum("transaction_count"))).scalar(),
            gold.fraud_summary.agg(zero_if_null(F.sum("fraud_count"))).scalar(),
        )
        .first()
    )
    if totals[:2] != totals[2:]:
        raise CheckFailed(
            f"Silver has (rows, frauds) {totals[:2]} but Gold has {totals[2:]}"
        )


def _build_report(*result_dfs: DataFrame) -> CheckReport:
    rules = [row.asDict() for result_df in result_dfs for row in result_df.collect()]
    return CheckReport(
        rules, [rule["rule_name"] for rule in rules if not rule["passed"]]
    )
