"""Fitting, applying, saving and loading fraud classifiers."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from txnlake.functions.draws import uniform
from txnlake.functions.names import columns
from txnlake.functions.predicates import is_fraud, is_labelled
from txnlake.ml.features import ALL_FEATURES, ROW_FEATURES
from txnlake.schema import TRANSACTION_ID
from txnlake.sources import staging
from txnlake.sources.files import Folder, split_path
from txnlake.sources.scratch import Scratch

DECISION_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000_000

CLASSIFIERS = {
    "forest": (
        RandomForestClassifier,
        {"numTrees": 30, "maxDepth": 5, "minInstancesPerNode": 20},
    ),
    "boosted": (
        GBTClassifier,
        {"maxIter": 10, "maxDepth": 3, "minInstancesPerNode": 50, "stepSize": 0.3},
    ),
}

# Declare the classes up front so that MLlib skips scanning for them and accepts data with no fraud.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_INPUT_PREFIX = "input_"
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ModelSpec:
    """Classifier and feature configuration. ``settings`` overrides the default MLlib parameters.

    Training uses all labelled rows, up to about ``max_training_rows``. Larger inputs are reduced to
    a seeded sample of that size. The majority class is downsampled first, and sample weights
    compensate for the dropped rows.
    """

    kind: str = "forest"
    features: Mapping[str, str] = field(default_factory=lambda: ALL_FEATURES)
    settings: Mapping[str, object] = field(default_factory=dict)
    seed: int = 42
    max_training_rows: int = MAX_TRAINING_ROWS

    def __post_init__(self):
        if self.kind not in CLASSIFIERS:
            raise ValueError(
                f"The model kind must be one of {list(CLASSIFIERS)}, not {self.kind}"
            )


def fit(df: DataFrame, spec: ModelSpec = ModelSpec()) -> PipelineModel:
    """Fit an ``isfraud`` classifier on the labelled rows of ``df``, reading them once.

    The returned pipeline includes the feature preprocessing stages.
    """
    imputer = _build_imputation_stage(spec.features)
    input_cols = [_INPUT_PREFIX + name for name in spec.features]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    estimator_cls, defaults = CLASSIFIERS[spec.kind]
    classifier = estimator_cls(
        labelCol="label",
        weightCol="weight",
        seed=spec.seed,
        **{**defaults, **spec.settings},
    )
    random_value = uniform(TRANSACTION_ID, spec.seed, "training").alias("draw")
    labelled_df = imputer.transform(df.where(is_labelled())).select(
        random_value, "isfraud", *input_cols
    )
    with Scratch(df.sparkSession) as scratch:
        # Persist because MLlib makes several passes over its input.
        train_df = _build_weighted_training_set(
            labelled_df, spec.max_training_rows, scratch
        ).persist()
        try:
            fitted_model = classifier.fit(assembler.transform(train_df))
        finally:
            train_df.unpersist()
    # copy() drops the training summary, which holds the session and cannot be sent to executors.
    return PipelineModel([imputer, assembler, fitted_model.copy()])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` and ``prediction`` to a batch or streaming DataFrame."""
    probability = vector_to_array("probability")[1].alias("fraud_probability")
    return (
        model.transform(df)
        .select(*columns(df.columns), probability)
        .withColumn(
            "prediction", (col("fraud_probability") > DECISION_THRESHOLD).cast("int")
        )
    )


def needs_history(model: PipelineModel) -> bool:
    """Return whether the model uses a feature that cannot be computed from a single row."""
    return not set(get_feature_importances(model)) <= set(ROW_FEATURES)


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return the normalised impurity-based importance of each feature."""
    _, assembler, classifier = model.stages
    names = (name.removeprefix(_INPUT_PREFIX) for name in assembler.getInputCols())
    return dict(zip(names, classifier.featureImportances.toArray().tolist()))


def save(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save ``model`` to ``path`` for ``PipelineModel.load``, keeping any old model until commit."""
    folder = Folder(spark, path)
    staging_dir = staging.generate_staging_name()
    staging.complete_pending_commit(folder)
    model.write().save(f"{folder.path}/{staging_dir}")
    parts = folder.names(staging_dir)
    staging.switch(folder, parts, [(f"{staging_dir}/{part}", part) for part in parts])


def save_metrics(spark: SparkSession, metrics: Mapping, path: str) -> None:
    """Write ``metrics`` as a JSON file at exactly ``path``."""
    folder, name = split_path(spark, path)
    folder.write_json(name, dict(metrics))


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model most recently saved at ``path``."""
    folder = Folder(spark, path)
    staging.complete_pending_commit(folder)
    if not folder.exists("metadata"):
        raise FileNotFoundError(f"Fraud model not found at {path}; train one first")
    return PipelineModel.load(path)


def load_metrics(spark: SparkSession, path: str) -> dict:
    folder, name = split_path(spark, path)
    return folder.read_json(name)


def _build_imputation_stage(features: Mapping[str, str]) -> SQLTransformer:
    """Build the stage that computes each feature, imputing 0 for null or NaN to keep every row."""
    input_exprs = (
        f"coalesce(nanvl(double({sql}), 0D), 0D) AS {_INPUT_PREFIX}{name}"
        for name, sql in features.items()
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(input_exprs)} FROM __THIS__")


def _build_weighted_training_set(
    labelled_df: DataFrame, max_rows: int, scratch: Scratch
) -> DataFrame:
    """Build the training set, with ``label`` and ``weight`` columns and a deterministic layout.

    MLlib generates random numbers per partition. Partitioning and row order depend only on the
    data, so a seeded fit is reproducible on any cluster, even if a lost partition is recomputed.
    """
    materialized_df, class_counts = scratch.store_measured(
        labelled_df,
        count_if(is_fraud()).alias("frauds"),
        count_if(~is_fraud()).alias("others"),
    )
    num_fraud = class_counts["frauds"]
    num_non_fraud = class_counts["others"]
    if not num_fraud + num_non_fraud:
        raise ValueError("There are no labelled rows to train on")

    def get_downsample_factor(class_count: int, other_class_count: int) -> int:
        return max(
            1, math.ceil(class_count / max(max_rows / 2, max_rows - other_class_count))
        )

    downsample_factor = when(
        is_fraud(), get_downsample_factor(num_fraud, num_non_fraud)
    ).otherwise(get_downsample_factor(num_non_fraud, num_fraud))
    class_weight = when(is_fraud(), _fraud_weight(num_fraud, num_non_fraud)).otherwise(
        1
    )
    return (
        materialized_df.where(col("draw") * downsample_factor < 1)
        .repartition(
            math.ceil(min(num_fraud + num_non_fraud, max_rows) / _ROWS_PER_TASK), "draw"
        )
        .sortWithinPartitions(materialized_df.columns)
        .select(
            *materialized_df.drop("draw", "isfraud").columns,
            col("isfraud")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            (downsample_factor.cast("double") * class_weight).alias("weight"),
        )
    )


def _fraud_weight(num_fraud: int, num_non_fraud: int) -> int:
    """Return a weight that partly offsets class imbalance. Integers sum exactly in any order."""
    return max(1, round(math.sqrt(num_non_fraud / max(num_fraud, 1))))
