"""Cluster agencies into peer groups by commitment size and budget execution rates."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.money import money_sum
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import materialize_and_aggregate

N_GROUPS = 4
FEATURES = ("log_size", "liquidation_rate", "payment_rate")
MAX_ITERATIONS = 100
# A single k-means run often converges to a poor local optimum, so keep the best of several.
N_INITIALIZATIONS = 4
# A standard deviation this small is floating-point noise, so the feature is treated as constant.
MIN_SPREAD = 1e-12


def build_agency_profiles(silver: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per agency code, over rows where all three amounts are positive."""
    committed, liquidated, paid = (money_sum(amount) for amount in schemas.AMOUNTS)
    return (
        silver.filter(
            F.col("codigo_orgao").isNotNull() & (F.least(*schemas.AMOUNTS) > 0)
        )
        .groupBy("codigo_orgao")
        .agg(
            F.log(committed / F.count("*")).alias("log_size"),
            F.least(liquidated / committed, F.lit(1.0)).alias("liquidation_rate"),
            F.least(paid / liquidated, F.lit(1.0)).alias("payment_rate"),
        )
    )


def assign_peer_groups(profiles: DataFrame, model_dir: str, seed: int = 0) -> DataFrame:
    """Add ``cluster_no`` to each profile by running k-means on the standardised features.

    Feature means and standard deviations are written to ``<model_dir>/scaling``, and each cluster's
    size and feature means to ``<model_dir>/clusters``.
    """
    spark = profiles.sparkSession
    profiles, n_agencies = materialize_and_aggregate(profiles, F.count("*"))
    if not n_agencies:
        return profiles.withColumn("cluster_no", F.lit(0))

    moments = (
        F.struct(F.lit(name), F.avg(name), F.stddev_pop(name)) for name in FEATURES
    )
    scaling = profiles.agg(F.array(*moments).alias("moments")).select(
        F.inline("moments").alias("feature", "mean", "spread")
    )
    standardised = [
        (F.col(name) - mean) / stddev if stddev > MIN_SPREAD else F.lit(0.0)
        for name, mean, stddev in VersionedDataset(spark, f"{model_dir}/scaling")
        .replace(scaling)
        .collect()
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    clustered = (
        _fit_best_model(features_df, seed)
        .transform(features_df)
        .select(*profiles.columns, "cluster_no")
    )

    means = (F.avg(name).alias(name) for name in FEATURES)
    cluster_stats = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("n_agencies"), *means
    )
    VersionedDataset(spark, f"{model_dir}/clusters").replace(cluster_stats)
    return clustered


def _fit_best_model(features_df: DataFrame, seed: int) -> KMeansModel:
    """Fit k-means with several seeds concurrently and return the lowest-cost model.

    Each thread inherits its own copy of the caller's Spark local properties.
    """

    def fit(seed_offset: int) -> KMeansModel:
        k_means = KMeans(k=N_GROUPS, maxIter=MAX_ITERATIONS, predictionCol="cluster_no")
        return k_means.setSeed(seed + seed_offset).fit(features_df)

    with ThreadPoolExecutor(N_INITIALIZATIONS) as pool:
        spark = features_df.sparkSession
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), i)
            for i in range(N_INITIALIZATIONS)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
