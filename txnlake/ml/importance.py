"""Feature importance for the fraud model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    inline,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
)

from txnlake.functions.predicates import is_fraud
from txnlake.ml import models
from txnlake.ml.features import prepare_labelled_examples
from txnlake.ml.splits import CUTOFF_STEP
from txnlake.sources.scratch import materialize

_MIN_PROBABILITY = 1e-6


def rank_features(
    silver: DataFrame,
    cutoff_step: int = CUTOFF_STEP,
    spec: models.ModelSpec = models.ModelSpec(),
) -> DataFrame:
    """Fit a model up to the cutoff and return one row per feature, ranked by ``importance``.

    ``importance`` is the feature's share of the impurity decrease in training. It is biased towards
    high-cardinality features, so ``log_loss_increase`` adds a measure on the holdout set: the rise
    in log loss when the feature is replaced by its median. Both classes are weighted equally in
    that loss, since the minority class would otherwise have little effect on it.
    """
    model = models.fit(prepare_labelled_examples(silver, through=cutoff_step), spec)
    importances = models.get_feature_importances(model)
    losses_df = _compute_ablation_losses(
        model, prepare_labelled_examples(silver, after=cutoff_step)
    )
    baseline_col, *ablation_cols = losses_df.columns
    loss_col_by_feature = dict(zip(importances, ablation_cols))
    ranking = sorted(importances, key=lambda feature: (-importances[feature], feature))
    entries = (
        struct(
            lit(feature).alias("feature"),
            lit(rank).alias("importance_rank"),
            lit(importances[feature]).alias("importance"),
            (col(loss_col_by_feature[feature]) - col(baseline_col)).alias(
                "log_loss_increase"
            ),
        )
        for rank, feature in enumerate(ranking, start=1)
    )
    return losses_df.select(inline(array(*entries)))


def _compute_ablation_losses(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return one row of mean log losses: the baseline, then with each input set to its median."""
    imputer, assembler, classifier = model.stages
    input_cols = assembler.getInputCols()
    imputed_df = materialize(imputer.transform(df).select("isfraud", *input_cols))
    medians = imputed_df.agg(
        *(percentile_approx(name, 0.5) for name in input_cols)
    ).first()
    ablated_input = col("held_input")
    ablation_exprs = {
        name: when(ablated_input == name, median).otherwise(col(name))
        for name, median in zip(input_cols, medians)
    }
    variants = ["none", *input_cols]
    variants_df = imputed_df.withColumn("held_input", explode(lit(variants)))
    probability = col("fraud_probability")
    true_class_probability = when(is_fraud(), probability).otherwise(1 - probability)
    loss = -ln(greatest(true_class_probability, lit(_MIN_PROBABILITY)))
    return (
        models.score(
            PipelineModel([assembler, classifier]),
            variants_df.withColumns(ablation_exprs),
        )
        .groupBy(ablated_input, "isfraud")
        .agg(avg(loss).alias("loss"))
        .agg(
            *(
                avg(when(ablated_input == name, col("loss"))).alias(name)
                for name in variants
            )
        )
    )
