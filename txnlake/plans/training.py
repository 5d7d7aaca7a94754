"""Jobs for time-based data splits and for training, selecting and backtesting the fraud model."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from txnlake.functions.predicates import is_fraud
from txnlake.ml import models
from txnlake.ml.evaluation import classification_metrics, model_metrics
from txnlake.ml.features import (
    ALL_FEATURES,
    PREVIOUS_DAY_FEATURES,
    ROW_FEATURES,
    STORED_FEATURES,
    prepare_labelled_examples,
)
from txnlake.ml.models import (
    CLASSIFIERS,
    DECISION_THRESHOLD,
    MAX_TRAINING_ROWS,
    ModelSpec,
)
from txnlake.ml.splits import CUTOFF_STEP, between_steps, usable_rows_between_steps
from txnlake.operators.unions import union_by_name
from txnlake.parallel import run_concurrently, parallel_map
from txnlake.plans.silver import read_silver
from txnlake.schema import TRANSACTION_ID, LINEAGE_COLUMNS
from txnlake.sources.scratch import Scratch
from txnlake.sources.tables import Table, read_table, write_table

PREDICTION_COLUMNS = (TRANSACTION_ID, "isfraud", "fraud_probability", "prediction")

# By default, model selection validates on days 19-24 and backtests retrain after days 12, 18, 24.
VALIDATION_START_STEP = 432
BACKTEST_CUTOFFS = (288, 432, 576)

_METRICS_FILE = "metrics.json"
_UNUSED_BY_MODELS = ("nameorig", "namedest", "isflaggedfraud", *LINEAGE_COLUMNS)


@dataclass(frozen=True)
class SplitReport:
    train_rows: int
    train_fraud_rows: int
    test_rows: int
    test_fraud_rows: int


@dataclass(frozen=True)
class TrainingReport:
    metrics: dict
    metrics_file: str


@dataclass(frozen=True)
class SelectionReport:
    train_rows: int
    validation_rows: int
    test_rows: int
    validation_auc: dict[str, float | None]
    chosen: str
    test_auc: float | None


@dataclass(frozen=True)
class BacktestReport:
    scored_rows: int


def split_by_time(
    spark: SparkSession,
    silver_path: str,
    train_path: str,
    test_path: str,
    cutoff_step: int = CUTOFF_STEP,
) -> SplitReport:
    """Write usable rows up to the cutoff as the training set, and later ones as the test set."""
    silver_df = read_silver(spark, silver_path)

    def write_and_count(df: DataFrame, path: str) -> Row:
        return write_table(df, path).agg(count("*"), count_if(is_fraud())).first()

    splits = (
        usable_rows_between_steps(silver_df, through=cutoff_step),
        usable_rows_between_steps(silver_df, after=cutoff_step),
    )
    train_counts, test_counts = parallel_map(
        spark, write_and_count, splits, (train_path, test_path)
    )
    return SplitReport(*train_counts, *test_counts)


def train_and_test(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    cutoff_step: int = CUTOFF_STEP,
    kind: str = "forest",
    test_scores_path: str | None = None,
    metrics_path: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TrainingReport:
    """Fit a model on the rows up to the cutoff, evaluate it on later rows and save it.

    Test metrics are written to ``metrics_path``, which defaults to ``metrics.json`` in the model
    directory. Test scores are written if ``test_scores_path`` is set. Training data with more than
    ``max_training_rows`` labelled rows is downsampled to that size with a fixed seed.
    """
    with Scratch(spark) as scratch:
        examples_df = _materialize_examples(spark, silver_path, scratch)
        spec = ModelSpec(kind, max_training_rows=max_training_rows)
        model = models.fit(
            usable_rows_between_steps(examples_df, through=cutoff_step), spec
        )

        def evaluate_model() -> dict:
            scores_df = models.score(
                model, usable_rows_between_steps(examples_df, cutoff_step)
            ).select(*PREDICTION_COLUMNS)
            eval_df = (
                write_table(scores_df, test_scores_path)
                if test_scores_path
                else scores_df
            )
            return {
                "model_kind": kind,
                "cutoff_step": cutoff_step,
                **model_metrics(eval_df),
            }

        metrics, _ = run_concurrently(
            spark, evaluate_model, lambda: models.save(spark, model, model_path)
        )
    return _build_report(
        spark, metrics, metrics_path or f"{model_path}/{_METRICS_FILE}"
    )


def train_from_features(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    metrics_path: str,
    predictions_path: str,
    cutoff_step: int = CUTOFF_STEP,
    kind: str = "forest",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TrainingReport:
    """Fit a model on the stored feature table up to the cutoff and score all later rows.

    Unlike the other models, this one also uses Gold's previous-day aggregates. The saved model is
    reloaded for scoring, and metrics for the labelled predictions are written to ``metrics_path``.
    """
    features_df = read_table(spark, features_path, "Feature table")
    spec = ModelSpec(kind, STORED_FEATURES, max_training_rows=max_training_rows)
    models.save(
        spark,
        models.fit(usable_rows_between_steps(features_df, through=cutoff_step), spec),
        model_path,
    )
    holdout_df = between_steps(features_df, cutoff_step, None)
    scored_df = models.score(models.load(spark, model_path), holdout_df)
    predictions_df = write_table(
        scored_df.select(
            TRANSACTION_ID,
            *PREVIOUS_DAY_FEATURES,
            *PREDICTION_COLUMNS[1:],
            *LINEAGE_COLUMNS,
        ),
        predictions_path,
    )
    metrics = {
        "model_kind": kind,
        "cutoff_step": cutoff_step,
        **model_metrics(predictions_df),
    }
    return _build_report(spark, metrics, metrics_path)


def train_on_all(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    kind: str = "forest",
    use_history: bool = True,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TrainingReport:
    """Fit and save a production model on labelled rows from all days, with no holdout set.

    If ``use_history`` is False, the model uses only row-level features and can score a stream.
    """
    silver_df = read_silver(spark, silver_path)
    features = ALL_FEATURES if use_history else ROW_FEATURES
    spec = ModelSpec(kind, features, max_training_rows=max_training_rows)
    model = models.fit(
        prepare_labelled_examples(silver_df) if use_history else silver_df, spec
    )
    models.save(spark, model, model_path)
    metrics = {"model_kind": kind, "importances": models.get_feature_importances(model)}
    return _build_report(spark, metrics, f"{model_path}/{_METRICS_FILE}")


def select_model(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    train_through: int = VALIDATION_START_STEP,
    validate_through: int = CUTOFF_STEP,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SelectionReport:
    """Select the classifier with the best validation AUC, refit it, test it once and save it.

    The test set is not used for selection. Defaults to the forest on a tie or if no AUC is defined.
    """
    if train_through >= validate_through:
        raise ValueError(
            f"Validation must end after step {train_through}, not {validate_through}"
        )
    with Scratch(spark) as scratch:
        examples_df = _materialize_examples(spark, silver_path, scratch)
        bounds = itertools.pairwise([None, train_through, validate_through, None])
        train_df, validation_df, test_df = splits = [
            usable_rows_between_steps(examples_df, *steps) for steps in bounds
        ]

        def fit_model(df: DataFrame, kind: str) -> PipelineModel:
            return models.fit(df, ModelSpec(kind, max_training_rows=max_training_rows))

        def compute_validation_auc(kind: str) -> float | None:
            return model_metrics(
                models.score(fit_model(train_df, kind), validation_df)
            )["auc_roc"]

        validation_auc = dict(
            zip(CLASSIFIERS, parallel_map(spark, compute_validation_auc, CLASSIFIERS))
        )
        best_kind = max(validation_auc, key=lambda kind: validation_auc[kind] or 0.0)
        model = fit_model(
            usable_rows_between_steps(examples_df, through=validate_through), best_kind
        )
        metrics = {
            "model_kind": best_kind,
            **model_metrics(models.score(model, test_df)),
        }
        row_counts = parallel_map(spark, DataFrame.count, splits)
    models.save(spark, model, model_path)
    models.save_metrics(spark, metrics, f"{model_path}/{_METRICS_FILE}")
    return SelectionReport(*row_counts, validation_auc, best_kind, metrics["auc_roc"])


def backtest(
    spark: SparkSession,
    silver_path: str,
    scores_path: str,
    metrics_path: str,
    cutoffs: Sequence[int] = BACKTEST_CUTOFFS,
    kind: str = "forest",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> BacktestReport:
    """Run a walk-forward backtest: retrain at each cutoff and score the rows up to the next one.

    Writes all scores and a metrics table with one row per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    spec = ModelSpec(kind, max_training_rows=max_training_rows)
    with Scratch(spark) as scratch:
        examples_df = _materialize_examples(spark, silver_path, scratch)

        def score_period(cutoff: int, next_cutoff: int | None) -> DataFrame:
            model = models.fit(
                usable_rows_between_steps(examples_df, through=cutoff), spec
            )
            scored_df = models.score(
                model, usable_rows_between_steps(examples_df, cutoff, next_cutoff)
            )
            cutoff_step = lit(cutoff).alias("cutoff_step")
            return scored_df.select(
                TRANSACTION_ID, cutoff_step, "isfraud", "fraud_probability"
            )

        period_scores = parallel_map(spark, score_period, cutoffs, [*cutoffs[1:], None])
        scores_df = write_table(union_by_name(period_scores), scores_path)

        def evaluate_period(cutoff: int) -> DataFrame:
            period_df = scores_df.where(col("cutoff_step") == cutoff)
            probability = col("fraud_probability")
            metrics_df = classification_metrics(
                period_df, probability, DECISION_THRESHOLD, scratch
            )
            return metrics_df.select(lit(cutoff).alias("cutoff_step"), "*")

        Table(spark, metrics_path).replace(
            union_by_name(parallel_map(spark, evaluate_period, cutoffs))
        )
    return BacktestReport(scores_df.count())


def _materialize_examples(
    spark: SparkSession, silver_path: str, scratch: Scratch
) -> DataFrame:
    """Materialize all usable rows with their features once, for reuse in training and testing."""
    examples_df = prepare_labelled_examples(read_silver(spark, silver_path))
    return scratch.store(examples_df.drop(*_UNUSED_BY_MODELS))


def _build_report(
    spark: SparkSession, metrics: dict, metrics_path: str
) -> TrainingReport:
    models.save_metrics(spark, metrics, metrics_path)
    return TrainingReport(metrics, metrics_path)
