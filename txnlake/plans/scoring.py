"""Batch scoring jobs that apply a saved fraud model and write predictions with lineage columns."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txnlake.functions.clock import expand_days
from txnlake.functions.keys import KEY_FIELDS
from txnlake.ml import models
from txnlake.ml.features import prepare_scoring_rows, with_rolling_count
from txnlake.operators.cleaning import clean, keep_latest
from txnlake.operators.layout import distinct_days, filter_by_days
from txnlake.operators.upsert import BY_CONTENT, candidate_rows, unmatched_target_rows
from txnlake.plans.silver import merge_key, merge_transactions
from txnlake.plans.training import PREDICTION_COLUMNS
from txnlake.schema import LINEAGE_COLUMNS
from txnlake.sources.scratch import Scratch
from txnlake.sources.tables import Table, read_table


@dataclass(frozen=True)
class ScoringReport:
    scored_rows: int


def score_new_transactions(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    predictions_path: str,
    silver_path: str,
) -> ScoringReport:
    """Score transactions not yet in Silver, from an input with lineage columns such as Bronze.

    A sender's recent activity includes both the Silver rows and the new rows. Predictions are
    upserted, so a rerun leaves one per transaction and preserves those from earlier runs.
    """
    model = models.load(spark, model_path)
    silver = Table(spark, silver_path, "Silver")
    existing_df = silver.read()
    incoming_df = clean(read_table(spark, input_path, "Input table"))
    with Scratch(spark) as scratch:
        candidates_df = candidate_rows(existing_df, incoming_df, merge_key(silver))
        new_df = scratch.store(
            unmatched_target_rows(keep_latest(incoming_df), candidates_df)
        )
        history_df = filter_by_days(
            existing_df, expand_days(distinct_days(new_df), before=1)
        )
        return _write_predictions(
            model, with_rolling_count(new_df, history_df), predictions_path
        )


def score_silver(
    spark: SparkSession,
    model_path: str,
    silver_path: str,
    predictions_path: str,
    after_step: int | None = None,
) -> ScoringReport:
    """Score Silver rows after ``after_step`` (e.g. the training cutoff), or all rows if None."""
    model = models.load(spark, model_path)
    silver = Table(spark, silver_path, "Silver")
    features_df = prepare_scoring_rows(silver.read(), after_step)
    return _write_predictions(
        model, features_df, predictions_path, merge_key(silver) is BY_CONTENT
    )


def _write_predictions(
    model: PipelineModel, df: DataFrame, path: str, ids_from_content: bool = True
) -> ScoringReport:
    """Score ``df`` and upsert the predictions, keeping the key fields for partition pruning."""
    scored_df = models.score(model, df).select(
        *PREDICTION_COLUMNS, *LINEAGE_COLUMNS, *KEY_FIELDS
    )
    predictions = Table(df.sparkSession, path)
    return ScoringReport(
        merge_transactions(predictions, scored_df, own_ids=ids_from_content)
    )
