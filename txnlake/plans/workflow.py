"""Resumable workflows that run jobs in order, from raw to Gold or from a sample to predictions."""

import dataclasses
import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from txnlake.ml.splits import CUTOFF_STEP
from txnlake.operators import expansion
from txnlake.operators.accounts import TOP_ACCOUNTS
from txnlake.plans import bronze, checks, gold, raw, scoring, silver, training
from txnlake.sources.files import Folder

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class RunReport:
    """Reports for all completed stages, and the names of those skipped as already complete."""

    stages: dict[str, dict]
    skipped: list[str]


class LakePaths:
    """Paths of a workflow's layers and artifacts under one root directory."""

    def __init__(self, root: str):
        self.raw = f"{root}/raw"
        self.bronze = f"{root}/bronze"
        self.silver = f"{root}/silver"
        self.gold = gold.GoldPaths.under(f"{root}/gold")
        self.top_account_transactions = f"{root}/gold/top_account_transactions"
        self.predictions = f"{root}/gold/fraud_predictions"
        self.model = f"{root}/fraud_model"
        self.runs = f"{root}/runs"


def raw_to_gold(
    spark: SparkSession,
    raw_path: str,
    lake_path: str,
    load_time: datetime,
    source_name: str | None = None,
    top_n: int = TOP_ACCOUNTS,
    stop_after: str | None = None,
) -> RunReport:
    """Run the ``bronze``, ``silver`` and ``gold`` stages on raw input, with data quality checks.

    Calling this again with the same input and load time resumes the run instead of repeating it.
    Earlier loads that are already merged into Silver are skipped.
    """
    lake = LakePaths(lake_path)
    stages = _layer_stages(
        spark, lake, raw_path, load_time, source_name or raw_path, top_n
    )
    run_name = _run_name(load_time, raw_path, source_name, top_n)
    return _run_stages(Folder(spark, f"{lake.runs}/{run_name}"), stages, stop_after)


def sample_to_predictions(
    spark: SparkSession,
    sample_path: str,
    lake_path: str,
    load_time: datetime,
    row_count: int = raw.ROW_COUNT,
    batch_size: int = raw.BATCH_SIZE,
    fraud_ratio: float | None = None,
    account_pool: int = expansion.ACCOUNT_POOL,
    cutoff_step: int = CUTOFF_STEP,
    top_n: int = TOP_ACCOUNTS,
    stop_after: str | None = None,
) -> RunReport:
    """Run ``expand``, ``bronze``, ``silver``, ``gold``, ``join``, ``train`` and ``score`` in order.

    Calling this again with the same parameters resumes at the first incomplete stage. The sample's
    labels are preserved unless ``fraud_ratio`` is set, since random labels cannot be learned.
    Generated rows stay on the same side of the cutoff as their source row to prevent train/test
    leakage.
    """
    lake = LakePaths(lake_path)
    sizes = (row_count, batch_size)
    expansion_options = {"account_pool": account_pool, "cutoff_step": cutoff_step}
    stages = {
        "expand": lambda: raw.expand_sample(
            spark, sample_path, lake.raw, *sizes, fraud_ratio, **expansion_options
        ),
        **_layer_stages(spark, lake, lake.raw, load_time, lake.raw, top_n),
        "join": lambda: gold.join_top_accounts(
            spark, lake.silver, lake.gold.top_accounts, lake.top_account_transactions
        ),
        "train": lambda: training.train_and_test(
            spark, lake.silver, lake.model, cutoff_step
        ),
        "score": lambda: scoring.score_silver(
            spark, lake.model, lake.silver, lake.predictions, cutoff_step
        ),
    }
    run_name = _run_name(
        load_time, sample_path, sizes, fraud_ratio, account_pool, cutoff_step, top_n
    )
    return _run_stages(Folder(spark, f"{lake.runs}/{run_name}"), stages, stop_after)


def _layer_stages(
    spark: SparkSession,
    lake: LakePaths,
    raw_path: str,
    load_time: datetime,
    source: str,
    top_n: int,
) -> Stages:
    def load_bronze() -> bronze.IngestReport:
        report = bronze.ingest_idempotent(
            spark, raw_path, lake.bronze, load_time, source
        )
        checks.check_bronze(spark, lake.bronze, raw_path).require_passed()
        return report

    def publish_gold() -> gold.PublishReport:
        report = gold.publish_gold(spark, lake.silver, *lake.gold, top_n)
        checks.require_matching_totals(spark, lake.silver, lake.gold)
        return report

    return {
        "bronze": load_bronze,
        "silver": lambda: silver.merge_bronze(
            spark, lake.bronze, lake.silver, load_time
        ),
        "gold": publish_gold,
    }


def _run_name(load_time: datetime, *parameters) -> str:
    digest = hashlib.sha256(
        repr((load_time.timestamp(), parameters)).encode()
    ).hexdigest()
    return f"{int(load_time.timestamp())}-{digest[:16]}"


def _run_stages(
    checkpoint_dir: Folder, stages: Stages, stop_after: str | None
) -> RunReport:
    """Run the stages that have no checkpoint. Each is safe to rerun if its checkpoint is lost."""
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"Cannot stop after {stop_after}; the stages are {list(stages)}"
        )
    reports, skipped = {}, []
    for name, stage in stages.items():
        checkpoint_file = f"{name}.json"
        if checkpoint_dir.exists(checkpoint_file):
            skipped.append(name)
        else:
            checkpoint_dir.create_json(checkpoint_file, dataclasses.asdict(stage()))
        reports[name] = checkpoint_dir.read_json(checkpoint_file)
        log.info("Stage %s is finished: %s", name, reports[name])
        if name == stop_after:
            break
    return RunReport(reports, skipped)
