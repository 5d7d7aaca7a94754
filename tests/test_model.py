"""Test the fraud model for out-of-time accuracy, data leakage and persistence."""

import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, when

from tests.support import (
    NAN,
    bronze_rows,
    make_df_from_columns,
    read_input_records,
    pairwise_auc,
    records,
    run_queries,
    silver_rows,
    stored,
    unreadable_day,
    values,
)
from txnlake.ml import evaluation, features, models
from txnlake.operators.cleaning import clean
from txnlake.plans import scoring, training
from txnlake.plans.silver import merge_bronze
from txnlake.queries import fraud_model
from txnlake.queries.workspace import BRONZE, SILVER, input_path, read_input
from txnlake.schema import TRANSACTION_ID
from txnlake.sources.tables import read_table


def read_labelled_records(data_dir, after):
    rows = read_input_records(data_dir, SILVER)
    return [
        row for row in rows if row["isfraud"] in (0, 1) and (row["step"] or 0) > after
    ]


def ids(rows):
    return sorted(row[TRANSACTION_ID] for row in rows)


def assert_valid_scores(rows):
    assert all(0 <= row["fraud_probability"] <= 1 for row in rows)
    assert all(row["prediction"] == (row["fraud_probability"] > 0.5) for row in rows)


@pytest.fixture(scope="module")
def results(spark, small_dir, medium_dir):
    futures = run_queries(
        spark,
        small_dir,
        [
            fraud_model.sample_to_predictions_run,
            fraud_model.fraud_walk_forward_backtest,
            fraud_model.fraud_batch_scoring_job,
            fraud_model.fraud_forest_train_job,
            fraud_model.fraud_feature_table_model_job,
            fraud_model.fraud_feature_importance,
            fraud_model.fraud_score_calibration,
        ],
    )
    # Boosted trees need more fraud rows than the small dataset contains.
    boosted_queries = [
        fraud_model.fraud_boosted_train,
        fraud_model.fraud_model_selection,
    ]
    futures |= run_queries(spark, medium_dir, boosted_queries)
    return lambda query: futures[query].result().to_pylist()


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """Return a directory with a trained ``model`` and test ``scores``, plus the training report."""
    output_dir = tmp_path_factory.mktemp("trained")
    paths = (input_path(small_dir, SILVER), f"{output_dir}/model")
    return output_dir, training.train_and_test(
        spark, *paths, test_scores_path=f"{output_dir}/scores"
    )


def test_random_forest_detects_fraud_in_holdout_set(results, small_dir):
    scores = results(fraud_model.fraud_forest_train_job)
    assert ids(scores) == ids(read_labelled_records(small_dir, after=576))
    assert_valid_scores(scores)
    assert pairwise_auc(scores) >= 0.85


def test_boosted_trees_detect_fraud_in_holdout_set(results, medium_dir):
    scores = results(fraud_model.fraud_boosted_train)
    assert ids(scores) == ids(read_labelled_records(medium_dir, after=576))
    assert_valid_scores(scores)
    assert pairwise_auc(scores) >= 0.9


def test_only_best_validation_model_is_evaluated_on_test_set(results, medium_dir):
    candidates = results(fraud_model.fraud_model_selection)
    rejected, selected = sorted(candidates, key=lambda row: row["chosen"])
    assert (rejected["chosen"], rejected["test_auc"], selected["chosen"]) == (
        False,
        None,
        True,
    )
    assert (
        selected["validation_auc"] >= rejected["validation_auc"]
        and selected["test_auc"] >= 0.9
    )
    assert selected["test_rows"] == len(read_labelled_records(medium_dir, after=576))
    assert selected["validation_rows"] + selected["test_rows"] == len(
        read_labelled_records(medium_dir, after=432)
    )


def test_backtest_scores_each_row_with_latest_prior_model(results, small_dir):
    scores = results(fraud_model.fraud_walk_forward_backtest)
    cutoffs = training.BACKTEST_CUTOFFS
    assert {row[TRANSACTION_ID]: row["cutoff_step"] for row in scores} == {
        row[TRANSACTION_ID]: max(cutoff for cutoff in cutoffs if cutoff < row["step"])
        for row in read_labelled_records(small_dir, after=288)
    }
    for cutoff in cutoffs:
        assert (
            pairwise_auc([row for row in scores if row["cutoff_step"] == cutoff]) >= 0.8
        )


def test_batch_scoring_covers_exactly_the_new_transactions(results, spark, small_dir):
    scores = results(fraud_model.fraud_batch_scoring_job)
    bronze_ids = set(
        values(clean(read_input(spark, small_dir, BRONZE)), TRANSACTION_ID)
    )
    assert ids(scores) == sorted(
        bronze_ids - set(ids(read_input_records(small_dir, SILVER)))
    )
    assert_valid_scores(scores)
    assert pairwise_auc(scores) >= 0.8


def test_end_to_end_pipeline_produces_accurate_predictions(results):
    scores = results(fraud_model.sample_to_predictions_run)
    assert len(set(ids(scores))) == len(scores)
    assert_valid_scores(scores)
    assert pairwise_auc(scores) >= 0.8


def test_importances_are_ranked_and_normalized_and_top_features_reduce_log_loss(
    results,
):
    ranking = results(fraud_model.fraud_feature_importance)
    importances = [row["importance"] for row in ranking]
    assert {row["feature"] for row in ranking} == set(features.ALL_FEATURES)
    assert [row["importance_rank"] for row in ranking] == list(
        range(1, len(ranking) + 1)
    )
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert sum(row["log_loss_increase"] for row in ranking[:3]) > 0


def test_calibration_bins_cover_each_test_score_once(results):
    scores = results(fraud_model.fraud_forest_train_job)
    bins = results(fraud_model.fraud_score_calibration)
    assert sum(score_bin["transaction_count"] for score_bin in bins) == len(scores)
    for score_bin in bins:
        bin_index = round(score_bin["min_probability"] * 10)
        bin_rows = [
            row
            for row in scores
            if min(int(row["fraud_probability"] * 10), 9) == bin_index
        ]
        assert score_bin["transaction_count"] == len(bin_rows)
        assert score_bin["fraud_rate"] == pytest.approx(
            sum(row["isfraud"] for row in bin_rows) / len(bin_rows)
        )


def test_saved_metrics_match_saved_scores(spark, trained):
    output_dir, report = trained
    scores = records(read_table(spark, f"{output_dir}/scores"))
    true_positives = sum(row["isfraud"] * row["prediction"] for row in scores)
    metrics = json.loads(Path(report.metrics_file).read_text())
    assert metrics["auc_roc"] == pytest.approx(pairwise_auc(scores))
    assert metrics["fraud_recall"] == pytest.approx(
        true_positives / sum(row["isfraud"] for row in scores)
    )
    assert {"fraud_precision", "f1"} <= metrics.keys()


def test_probabilities_are_independent_of_test_labels_and_file_layout(
    spark, small_dir, trained, at
):
    flipped_label = when(col("step") > 576, 1 - col("isfraud")).otherwise(
        col("isfraud")
    )
    silver_df = (
        read_input(spark, small_dir, SILVER)
        .withColumn("isfraud", flipped_label)
        .repartition(5)
    )
    paths = (stored(silver_df, at("silver")), at("model"))
    training.train_and_test(spark, *paths, test_scores_path=at("scores"))
    baseline_df, retrained_df = (
        read_table(spark, path) for path in (f"{trained[0]}/scores", at("scores"))
    )
    assert values(baseline_df, TRANSACTION_ID, "fraud_probability") == values(
        retrained_df, TRANSACTION_ID, "fraud_probability"
    )


def test_reloaded_model_reproduces_original_scores(spark, small_dir, trained, at):
    output_dir, _ = trained
    scoring.score_silver(
        spark, f"{output_dir}/model", input_path(small_dir, SILVER), at("out"), 576
    )
    original_scores, reloaded_scores = (
        dict(values(read_table(spark, path), TRANSACTION_ID, "fraud_probability"))
        for path in (f"{output_dir}/scores", at("out"))
    )
    assert original_scores.items() <= reloaded_scores.items()


def test_scoring_handles_edge_case_rows_and_is_idempotent(spark, trained, at):
    edge_cases = [
        {"step": None},
        {"type": "?", "step": 2},
        {"oldbalanceorg": NAN, "amount": float("inf")},
    ]
    bronze_path = stored(bronze_rows(spark, {}, *edge_cases), at("bronze"))
    silver_path = stored(clean(bronze_rows(spark, {})), at("silver"))
    for _ in range(2):
        report = scoring.score_new_transactions(
            spark, f"{trained[0]}/model", bronze_path, at("predictions"), silver_path
        )
    predictions = records(read_table(spark, at("predictions")))
    assert report.scored_rows == len(predictions) == len(edge_cases)
    assert_valid_scores(predictions)


def test_missing_model_features_or_labels_raise_clear_errors(spark, at):
    with pytest.raises(FileNotFoundError, match="Fraud model not found"):
        scoring.score_silver(spark, at("model"), at("silver"), at("predictions"))
    with pytest.raises(FileNotFoundError, match="Feature table not found"):
        training.train_from_features(
            spark, *map(at, ("features", "model", "metrics", "out"))
        )
    with pytest.raises(ValueError, match="no labelled rows"):
        models.fit(
            features.prepare_labelled_examples(silver_rows(spark, {"isfraud": None}))
        )


def test_features_exclude_current_and_future_steps_but_count_unlabelled_rows(spark):
    base_rows = [
        {"step": 5, "isfraud": None},
        {"step": 6, "isfraud": None},
        {"step": 30},
    ]
    for rows in (base_rows, [*base_rows, {"step": 30}, {"step": 31}]):
        examples_df = features.prepare_labelled_examples(
            silver_rows(spark, *rows), after=29
        )
        assert values(
            examples_df.where(f"{TRANSACTION_ID} = 't2'"), "rolling_count"
        ) == [1]


@pytest.mark.parametrize("max_rows", [models.MAX_TRAINING_ROWS, 2000])
@pytest.mark.parametrize("kind", models.CLASSIFIERS)
def test_model_detects_rare_fraud_with_low_cardinality_feature(spark, kind, max_rows):
    df = spark.range(40_000).selectExpr(
        f"string(id) AS {TRANSACTION_ID}",
        "int(id % 200 = 0) AS isfraud",
        "if(id % 200 = 0, 101.0D, id % 3 * 50.0D) AS amount",
    )
    spec = models.ModelSpec(kind, {"amount": "amount"}, max_training_rows=max_rows)
    assert (
        models.score(models.fit(df, spec), df).where("prediction != isfraud").count()
        == 0
    )


def test_feature_table_model_scores_every_row_after_cutoff(results, small_dir):
    scores = results(fraud_model.fraud_feature_table_model_job)
    holdout_rows = [
        row for row in read_input_records(small_dir, SILVER) if (row["step"] or 0) > 576
    ]
    assert ids(scores) == ids(holdout_rows)
    assert_valid_scores(scores)
    [auc] = {row["auc_roc"] for row in scores}
    assert auc == pytest.approx(pairwise_auc(scores)) and auc >= 0.8


def test_saved_model_loads_with_plain_mllib(trained):
    assert len(PipelineModel.load(f"{trained[0]}/model").stages) == 3


def test_scoring_prunes_old_silver_and_prediction_partitions(spark, trained, at):
    merge_bronze(
        spark, stored(bronze_rows(spark, {}, {"step": 99}), at("bronze")), at("silver")
    )
    job_args = (spark, f"{trained[0]}/model", at("silver"), at("predictions"))
    scoring.score_silver(*job_args)
    with unreadable_day(at("silver"), 0), unreadable_day(at("predictions"), 0):
        assert scoring.score_silver(*job_args, after_step=72).scored_rows == 1
    assert values(spark.read.parquet(at("predictions")), "step") == [1, 99]


def test_auc_matches_mllib(spark, at_any_size):
    row_ids = range(200)
    df = make_df_from_columns(
        spark,
        isfraud=[int(n % 7 == 0) for n in row_ids],
        score=[n * 37 % 53 / 53 for n in row_ids],
    )
    [metrics] = records(evaluation.classification_metrics(df, col("score"), 0.5))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="isfraud", numBins=0
    )
    assert metrics["auc_roc"] == pytest.approx(evaluator.evaluate(df))
