"""Query entry points that run the models on a source folder.

Trained models are saved under `target`, or in a scratch folder if no target is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swapflow.learning.attackers import cluster_attackers_by_operator
from swapflow.learning.launch_survival import build_launch_examples, survival_scores
from swapflow.learning.segments import wallet_segments
from swapflow.learning.victim_risk import victim_risk
from swapflow.plans.first_trades import launches
from swapflow.plans.matching import read_matched
from swapflow.plans.queries import mev_flags
from swapflow.plans.sandwiches import with_neighbours
from swapflow.sources.tables import read_first_trades, read_swaps, read_trades
from swapflow.storage.warehouse import Warehouse


def learn_victim_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    learn_before: date = date(2025, 2, 24),
) -> DataFrame:
    """Train on transactions before `learn_before` and predict sandwich probability for the rest."""
    return victim_risk(
        mev_flags(spark, source), Warehouse.at(spark, target), learn_before
    )


def learn_launch_survival(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    learn_before: date = date(2025, 2, 23),
) -> DataFrame:
    """Predict each token's six-hour survival probability from its first ten minutes of trading.

    Trains on launches before `learn_before` and scores the rest.
    """
    trades = read_trades(spark, source)
    swaps = read_swaps(spark, source)
    examples = build_launch_examples(
        trades, swaps, launches(swaps, read_first_trades(spark, source))
    )
    return survival_scores(examples, Warehouse.at(spark, target), learn_before)


def learn_wallet_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster active wallets into five segments by trading behaviour."""
    return wallet_segments(read_trades(spark, source))


def learn_attacker_operators(spark: SparkSession, source: str) -> DataFrame:
    """Cluster attacker wallets by operator, using shared sandwiches and distinctive behaviour."""
    return cluster_attackers_by_operator(
        read_matched(spark, source, then=with_neighbours)
    )
