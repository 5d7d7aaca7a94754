"""Feature engineering, training, evaluation and scoring for the fraud model."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnlake.functions.predicates import LARGE_TRANSFER_AMOUNT
from txnlake.ml import evaluation, models, splits
from txnlake.ml.importance import rank_features
from txnlake.plans import features, gold, layout, scoring, silver, training, workflow
from txnlake.queries import sql
from txnlake.queries.raw import expansion_size
from txnlake.queries.workspace import (
    BRONZE,
    DELIVERY_TIME,
    SILVER,
    Workspace,
    read_input,
)
from txnlake.schema import DAY_BUCKET, TRANSACTION_ID, LINEAGE_COLUMNS


def fraud_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, with lineage columns and one row per transaction."""
    workspace = Workspace(spark, data_dir)
    _write_features(workspace)
    return workspace.read("features")


FRAUD_FEATURES_SQL = f"""
SELECT transaction_id, step, amount,
       CAST(s.type = 'CASH_IN' AS INTEGER) AS is_cash_in,
       CAST(s.type = 'CASH_OUT' AS INTEGER) AS is_cash_out,
       CAST(s.type = 'DEBIT' AS INTEGER) AS is_debit,
       CAST(s.type = 'PAYMENT' AS INTEGER) AS is_payment,
       CAST(s.type = 'TRANSFER' AS INTEGER) AS is_transfer,
       newbalanceorig - oldbalanceorg AS orig_balance_delta,
       newbalancedest - oldbalancedest AS dest_balance_delta,
       {sql.HOUR_SQL} AS hour_of_day,
       CASE WHEN step IS NOT NULL THEN count(*) OVER (
           PARTITION BY nameorig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
       ) END AS rolling_count,
       avg_amount AS prev_day_avg_amount, fraud_rate AS prev_day_fraud_rate,
       isfraud, ingest_timestamp, source_file
FROM silver_transactions s LEFT JOIN ({sql.SILVER_DAILY_SQL}) previous
  ON previous.type = s.type AND previous.day_bucket = {sql.DAY_SQL} - 1
"""


def fraud_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after merging Bronze and rewriting only stale day partitions."""
    workspace = Workspace(spark, data_dir)
    silver_path = workspace.path("silver")
    daily_paths = (
        workspace.gold_paths.daily_metrics,
        workspace.gold_paths.fraud_summary,
    )
    layout.partition_by_day(spark, workspace.input_path(SILVER), silver_path)
    features.refresh_features(
        spark, silver_path, *daily_paths, workspace.path("features")
    )
    silver.merge_bronze(spark, workspace.input_path(BRONZE), silver_path)
    features.refresh_features(
        spark, silver_path, *daily_paths, workspace.path("features")
    )
    return workspace.read("features").drop(DAY_BUCKET)


FEATURES_AFTER_MERGE_SQL = f"""
WITH merged AS ({sql.merged_sql(sql.LATEST_BRONZE_SQL)})
SELECT * FROM (WITH silver_transactions AS (SELECT * FROM merged) {FRAUD_FEATURES_SQL})
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a time-based split and tag each transaction as ``train``, ``test`` or ``unusable``."""
    workspace = Workspace(spark, data_dir)
    training.split_by_time(
        spark,
        workspace.input_path(SILVER),
        workspace.path("train"),
        workspace.path("test"),
    )

    def tag_split(df: DataFrame, split_name: str) -> DataFrame:
        return df.select(
            TRANSACTION_ID, "step", "isfraud", lit(split_name).alias("split_name")
        )

    return (
        tag_split(workspace.read("train"), "train")
        .union(tag_split(workspace.read("test"), "test"))
        .union(tag_split(splits.unusable(workspace.input(SILVER)), "unusable"))
    )


TIME_SPLIT_SQL = """
SELECT transaction_id, step, isfraud,
       CASE WHEN isfraud IN (0, 1) AND step <= 576 THEN 'train'
            WHEN isfraud IN (0, 1) AND step > 576 THEN 'test' ELSE 'unusable' END AS split_name
FROM silver_transactions
"""


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC-ROC, precision, recall and F1 for the amount-based baseline."""
    return evaluation.classification_metrics(
        read_input(spark, data_dir, SILVER),
        evaluation.amount_baseline(),
        LARGE_TRANSFER_AMOUNT,
    )


SCORE_METRICS_SQL = """
WITH scored AS (
    SELECT isfraud = 1 AS fraud,
           CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN amount ELSE 0 END AS score
    FROM silver_transactions WHERE isfraud IN (0, 1)
), ranked AS (
    SELECT fraud, score > 200000 AS alert,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM scored
), counted AS (
    SELECT count(*) FILTER (fraud AND alert) AS tp, count(*) FILTER (NOT fraud AND alert) AS fp,
           count(*) FILTER (fraud AND NOT alert) AS fn,
           count(*) FILTER (NOT fraud AND NOT alert) AS tn, sum(mid_rank) FILTER (fraud) AS ranks
    FROM ranked
)
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (ranks - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc_roc
FROM counted
"""


def flag_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the large-transfer rule at each candidate threshold."""
    return evaluation.transfer_threshold_curve(read_input(spark, data_dir, SILVER))


FLAG_THRESHOLD_CURVE_SQL = """
WITH points AS (
    SELECT DISTINCT amount AS min_amount, count(*) OVER at_least AS alerts,
           count(*) FILTER (isfraud = 1) OVER at_least AS caught
    FROM silver_transactions WHERE type = 'TRANSFER' AND isfraud IN (0, 1)
    WINDOW at_least AS (ORDER BY amount DESC) QUALIFY isfraud = 1
), rates AS (
    SELECT *, caught / alerts AS fraud_precision,
           caught / (SELECT count(*) FROM silver_transactions WHERE isfraud = 1) AS fraud_recall
    FROM points
)
SELECT *, 2 * fraud_precision * fraud_recall / (fraud_precision + fraud_recall) AS f1 FROM rates
"""


def fraud_forest_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on a time split, save the model and metrics, and return test scores."""
    return _test_scores(Workspace(spark, data_dir), "forest")


def fraud_boosted_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on a time split, save the model and metrics, and return test scores."""
    return _test_scores(Workspace(spark, data_dir), "boosted")


def fraud_feature_table_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the feature table and return test predictions with their AUC."""
    workspace = Workspace(spark, data_dir)
    _write_features(workspace)
    paths = map(
        workspace.path, ("features", "model", "reports/metrics.json", "predictions")
    )
    report = training.train_from_features(spark, *paths)
    auc = models.load_metrics(spark, report.metrics_file)["auc_roc"]
    return workspace.read("predictions").withColumn("auc_roc", lit(auc).cast("double"))


def fraud_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation AUC of both model types and the test AUC of the selected model."""
    workspace = Workspace(spark, data_dir)
    report = training.select_model(
        spark, workspace.input_path(SILVER), workspace.path("model")
    )
    candidates = [
        {
            "model_kind": kind,
            "train_rows": report.train_rows,
            "validation_rows": report.validation_rows,
            "test_rows": report.test_rows,
            "validation_auc": auc,
            "chosen": kind == report.chosen,
            "test_auc": report.test_auc if kind == report.chosen else None,
        }
        for kind, auc in report.validation_auc.items()
    ]
    auc_columns = {
        name: col(name).cast("double") for name in ("validation_auc", "test_auc")
    }
    return spark.createDataFrame(pa.Table.from_pylist(candidates)).withColumns(
        auc_columns
    )


def fraud_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each backtest transaction with the latest model trained only on earlier data."""
    workspace = Workspace(spark, data_dir)
    training.backtest(
        spark,
        workspace.input_path(SILVER),
        workspace.path("scores"),
        workspace.path("metrics"),
    )
    return workspace.read("scores")


def fraud_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank random forest features by split importance and report their test-set importance."""
    return rank_features(read_input(spark, data_dir, SILVER))


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed test-set fraud rate in ten equal-width bins of random forest scores."""
    return evaluation.calibration(fraud_forest_train_job(spark, data_dir))


def fraud_batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on Silver, score new Bronze transactions and return the predictions table."""
    workspace = Workspace(spark, data_dir)
    silver_path = workspace.input_path(SILVER)
    model_path = workspace.path("model")
    training.train_on_all(spark, silver_path, model_path)
    scoring.score_new_transactions(
        spark,
        model_path,
        workspace.input_path(BRONZE),
        workspace.path("fraud_predictions"),
        silver_path,
    )
    return _select_prediction_columns(workspace.read("fraud_predictions"))


def sample_to_predictions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on the sample, stop after Silver, then resume and return the predictions."""
    workspace = Workspace(spark, data_dir)
    sample_path = workspace.csv_sample()
    sizes = expansion_size(spark, sample_path, batches=2)
    run_args = (spark, sample_path, workspace.root, DELIVERY_TIME, *sizes)
    workflow.sample_to_predictions(*run_args, stop_after="silver")
    workflow.sample_to_predictions(*run_args)
    return _select_prediction_columns(workspace.read("gold/fraud_predictions"))


def _write_features(workspace: Workspace) -> None:
    daily_paths = (
        workspace.gold_paths.daily_metrics,
        workspace.gold_paths.fraud_summary,
    )
    gold.write_daily_tables(workspace.input(SILVER), *daily_paths)
    input_paths = (workspace.input_path(SILVER), *daily_paths)
    features.build_features(workspace.spark, *input_paths, workspace.path("features"))


def _test_scores(workspace: Workspace, kind: str) -> DataFrame:
    paths = (workspace.input_path(SILVER), workspace.path("model"))
    training.train_and_test(
        workspace.spark, *paths, kind=kind, test_scores_path=workspace.path("scores")
    )
    return workspace.read("scores")


def _select_prediction_columns(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.select(*training.PREDICTION_COLUMNS, *LINEAGE_COLUMNS)
