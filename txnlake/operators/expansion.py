"""Synthetic transaction generation from a sample, and downsampling of large tables.

Every random value is derived by hashing a row identifier with the seed, so results are
deterministic across clusters, partitionings and retries.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, try_add, when

from txnlake.functions.clock import step_as_long
from txnlake.functions.draws import bernoulli, uniform_int, uniform
from txnlake.operators.numbering import POSITION, IndexedRows
from txnlake.operators.rules import closing_destination_balance, closing_origin_balance
from txnlake.operators.skew import HotKeys, lookup
from txnlake.schema import TRANSACTION_ID

DRAW_ID = "draw_id"

# Synthesis defaults: random seed, maximum relative amount jitter, account pool size, number of
# possible step shifts and fraction of rows labelled as fraud.
SEED = 42
AMOUNT_JITTER = 0.15
ACCOUNT_POOL = 1_000_000_000
STEP_SHIFTS = 500
FRAUD_RATIO = 0.005

_MIN_DRAWS_PER_TASK = 20_000
_MAX_DRAWS_PER_TASK = 2_000_000


def resample(population: IndexedRows, draw_ids: range, seed: int = SEED) -> DataFrame:
    """Sample one row of ``population`` per ``draw_id``, uniformly with replacement.

    Unlike ``sample``, this returns an exact count, and any subrange of ``draw_ids`` can be
    generated independently. Positions are uniformly distributed, so the join has no hot keys even
    when the population is too large to broadcast.
    """
    if draw_ids and not population.count:
        raise ValueError("Cannot draw rows from an empty table")
    spark = population.rows.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, len(draw_ids) // _MIN_DRAWS_PER_TASK
    )
    num_partitions = max(1, parallelism, len(draw_ids) // _MAX_DRAWS_PER_TASK)
    sampled_positions = (
        spark.range(draw_ids.start, draw_ids.stop, draw_ids.step, num_partitions)
        .toDF(DRAW_ID)
        .withColumn(
            POSITION, uniform_int(max(population.count, 1), DRAW_ID, seed, "row")
        )
    )
    no_hot_keys = HotKeys([POSITION])
    return lookup(
        sampled_positions,
        population.rows,
        [POSITION],
        "inner",
        table_rows=population.count,
        hot=no_hot_keys,
    ).drop(POSITION)


@dataclass(frozen=True)
class SynthesisConfig:
    """Settings for turning a sampled row into a synthetic transaction.

    A ``fraud_ratio`` of None keeps the original label; a model cannot learn random labels. A small
    ``account_pool`` gives accounts a transaction history, which most lack with the default. Rows
    are never shifted past ``cutoff_step``, so a split at that step keeps all copies of a source row
    on the same side.
    """

    seed: int = SEED
    fraud_ratio: float | None = FRAUD_RATIO
    account_pool: int = ACCOUNT_POOL
    hot_share: float = 0.0
    hot_accounts: int = 1
    cutoff_step: int | None = None

    def perturbation(self) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that perturbs rows by ``draw_id`` and recomputes closing balances."""
        jitter_factor = (
            1
            - AMOUNT_JITTER
            + 2 * AMOUNT_JITTER * uniform(DRAW_ID, self.seed, "amount")
        )
        shift = uniform_int(STEP_SHIFTS, DRAW_ID, self.seed, "step")
        if self.cutoff_step is not None:
            shift_bound = self.cutoff_step - step_as_long() + 1
            shift = when(shift_bound > 0, shift % shift_bound).otherwise(shift)
        is_reassigned, hot_sender = _skew_draws(
            self.hot_share, self.hot_accounts, DRAW_ID, self.seed
        )
        perturbed_cols = {
            "amount": col("amount") * jitter_factor,
            "step": try_add("step", shift.cast("int")),
            "nameorig": when(is_reassigned, hot_sender).otherwise(
                self._account("origin")
            ),
            "namedest": self._account("dest"),
        }
        if self.fraud_ratio is not None:
            perturbed_cols["isfraud"] = bernoulli(
                self.fraud_ratio, DRAW_ID, self.seed, "label"
            ).cast("int")
        closing_balances = {
            "newbalanceorig": closing_origin_balance(),
            "newbalancedest": closing_destination_balance(),
        }
        return lambda df: df.withColumns(perturbed_cols).withColumns(closing_balances)

    def _account(self, side: str) -> Column:
        account_number = uniform_int(self.account_pool, DRAW_ID, self.seed, side)
        return concat(lit("C"), account_number.cast("string"))


def inject_account_skew(
    df: DataFrame,
    fraction: float,
    hot_accounts: int,
    id_col: str = TRANSACTION_ID,
    seed: int = SEED,
) -> DataFrame:
    """Reassign a random ``fraction`` of the rows to the senders ``HOT0``, ``HOT1`` and so on.

    Adds ``original_nameorig`` and ``moved``. Intended for testing jobs under data skew.
    """
    is_reassigned, hot_sender = _skew_draws(fraction, hot_accounts, id_col, seed)
    return df.withColumns(
        {
            "original_nameorig": col("nameorig"),
            "nameorig": when(is_reassigned, hot_sender).otherwise(col("nameorig")),
            "moved": is_reassigned,
        }
    )


def _skew_draws(
    fraction: float, num_accounts: int, id_col: str, seed: int
) -> tuple[Column, Column]:
    """Return expressions for whether a row is reassigned and for its hot sender."""
    account_number = uniform_int(num_accounts, id_col, seed, "hot")
    return bernoulli(fraction, id_col, seed, "move"), concat(
        lit("HOT"), account_number.cast("string")
    )


def sample_accounts(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Keep all rows of a random ``fraction`` of senders, so per-sender features stay correct."""
    return df.where(bernoulli(fraction, "nameorig", seed, "account"))
