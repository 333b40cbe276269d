"""Segment active wallets by trading behaviour to distinguish bot types from human traders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from swapflow.functions.amounts import is_buy, safe_divide
from swapflow.plans.records import distinct_trades
from swapflow.storage.scratch import materialize

FEATURES = ["log_trades", "log_coins", "buy_share", "log_size", "log_fee"]

# Floating-point error can give a constant feature a standard deviation of about this size.
_ZERO_SPREAD_TOLERANCE = 1e-12


def wallet_features(trades: DataFrame, min_trades: int = 5) -> DataFrame:
    """Compute `FEATURES` for every wallet with at least `min_trades` distinct trades."""
    log_size, log_fee = (
        log1p(coalesce(avg(F.abs(col(name).cast("double"))), lit(0.0)))
        for name in ("lamports", "fee")
    )
    return (
        distinct_trades(
            trades, "signing_wallet", "coin", "direction", "lamports", "fee"
        )
        .groupBy("signing_wallet")
        .agg(
            count("*").alias("trades"),
            log(count("*")).alias("log_trades"),
            log(count_distinct("coin")).alias("log_coins"),
            safe_divide(count_if(is_buy()), count("*")).alias("buy_share"),
            log_size.alias("log_size"),
            log_fee.alias("log_fee"),
        )
        .where(col("trades") >= min_trades)
        .drop("trades")
    )


def wallet_segments(
    trades: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each active wallet's features and k-means `segment`, where 0 is the least active.

    Features are scaled to unit variance so that they are weighted equally.
    """
    wallets = materialize(wallet_features(trades))
    stddevs = (
        wallets.agg(*[stddev_pop(name).alias(name) for name in FEATURES])
        .fillna(0)
        .first()
    )
    scaled = [
        col(name) / stddevs[name]
        for name in FEATURES
        if stddevs[name] > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled:
        return wallets.withColumn("segment", lit(0))

    points = wallets.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(points).select(*wallets.columns, segment)
