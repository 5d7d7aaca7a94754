"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlake import queries
from txnlake.plans import (
    bronze,
    change_feed,
    checks,
    features,
    gold,
    layout,
    migration,
    raw,
    scoring,
    silver,
    training,
    workflow,
)
from txnlake.session import build_session
from txnlake.streaming import layers, monitors, reviews, velocity
from txnlake.streaming.feeds import Feed, StreamRun


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in :mod:`txnlake.queries` taking ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a query on a data lake or input directory, and show the result or write it as Parquet."""
    registry = discover_queries()
    if name not in registry:
        raise ValueError(
            f"There is no query {name}. The queries are: {', '.join(sorted(registry))}"
        )
    result_df = registry[name](spark, data_dir)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


COMMANDS = {
    "load-csv": raw.load_csv,
    "convert-csv": raw.convert_csv,
    "cast-delivery": raw.cast_delivery,
    "expand": raw.expand_sample,
    "copy-in-batches": raw.copy_in_batches,
    "ingest": bronze.ingest,
    "append-loads": bronze.append_loads,
    "quarantine": bronze.quarantine_violations,
    "gate-loads": bronze.gate_loads,
    "merge": silver.merge_bronze,
    "merge-new-loads": silver.merge_new_loads,
    "merge-with-feed": change_feed.merge_with_feed,
    "withdraw-loads": silver.withdraw_loads,
    "apply-verdicts": silver.apply_verdicts,
    "verify-ids": silver.verify_ids,
    "dev-sample": silver.cut_dev_sample,
    "publish-gold": gold.publish_gold,
    "refresh-gold": gold.refresh_daily_table,
    "publish-top-accounts": gold.publish_top_accounts,
    "join-top-accounts": gold.join_top_accounts,
    "partition-by-day": layout.partition_by_day,
    "compact": layout.compact,
    "list-leftovers": layout.list_leftovers,
    "migrate": migration.migrate_layers,
    "check-raw": checks.check_raw,
    "check-bronze": checks.check_bronze,
    "check-gold": checks.check_gold,
    "features": features.build_features,
    "refresh-features": features.refresh_features,
    "split": training.split_by_time,
    "train": training.train_and_test,
    "train-from-features": training.train_from_features,
    "train-on-all": training.train_on_all,
    "select-model": training.select_model,
    "backtest": training.backtest,
    "score-new": scoring.score_new_transactions,
    "score-silver": scoring.score_silver,
    "raw-to-gold": workflow.raw_to_gold,
    "sample-to-predictions": workflow.sample_to_predictions,
    "stream-bronze": layers.ingest_bronze,
    "stream-silver": layers.upsert_silver,
    "stream-new-transactions": layers.emit_new_transactions,
    "stream-gold": layers.maintain_daily_gold,
    "stream-fraud-share": monitors.monitor_fraud_share,
    "stream-velocity-alerts": velocity.raise_velocity_alerts,
    "stream-top-accounts": monitors.watch_top_accounts,
    "stream-verdicts": reviews.match_verdicts,
    "stream-scores": monitors.score_transactions,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report as JSON. Return 1 if the command or a check fails."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = COMMANDS[command](
            build_session(f"txnlake {command}"), **_build_job_arguments(options)
        )
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        checks.CheckFailed,
    ) as error:
        print(f"txnlake {command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(json.dumps(dataclasses.asdict(result), indent=2))
    return int(isinstance(result, checks.CheckReport) and bool(result.failed))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnlake", description="Jobs on tables of transactions."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Turn ``bronze_path: str`` into ``--bronze-path``, and so on. Callbacks get no option."""
    is_optional = isinstance(parameter.annotation, types.UnionType)
    param_type = (
        typing.get_args(parameter.annotation)[0]
        if is_optional
        else parameter.annotation
    )
    if typing.get_origin(param_type) is Callable:
        return
    if param_type is StreamRun:
        parser.add_argument("--checkpoint-path", required=True)
        parser.add_argument(
            "--interval", help='such as "1 minute"; default: drain, then stop'
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have landed"
        )
        parser.add_argument("--extra-columns", help='such as "channel STRING"')
        return

    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif typing.get_origin(param_type) is Sequence:
        kwargs.update(type=typing.get_args(param_type)[0], nargs="+")
    else:
        parse = _instant if param_type is datetime else param_type
        kwargs["type"] = _make_optional_parser(parse) if is_optional else parse
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_job_arguments(options: dict) -> dict:
    """Group the shared streaming options into ``Feed`` and ``StreamRun`` arguments."""
    if "checkpoint_path" not in options:
        return options
    stream_config = StreamRun(options.pop("checkpoint_path"), options.pop("interval"))
    read_options = {
        name: options.pop(name) for name in ("files_per_batch", "extra_columns")
    }
    sources = {
        name: dataclasses.replace(value, **read_options)
        for name, value in options.items()
        if isinstance(value, Feed)
    }
    return {**options, **sources, "run": stream_config}


def _make_optional_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``parse`` so that the string ``none`` is parsed as ``None``."""

    def value(text: str) -> object:
        return None if text == "none" else parse(text)

    return value


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
