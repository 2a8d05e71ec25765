"""Anomaly scoring: rank records by their deviation from agency, peer and year baselines.

Each record has three features: its size, the liquidated share of its commitment, and the paid share
of the liquidated amount. Each feature is centered on the peer group (same parent and year), then
compared with the agency's other records on that scale. The median and IQR replace the mean and
standard deviation, so that the outliers being detected do not inflate the spread.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.operators.ordering import with_row_numbers
from erario.operators.skew import lookup_join

# Lower bound on each feature's spread, to avoid false positives for low-variance agencies.
MIN_SPREAD = {"size": 0.25, "liquidation": 0.02, "payment": 0.02}
# Weight of the peer-group prior, as an equivalent number of the agency's own records.
PRIOR_RECORDS = 5
IQR_PER_STDDEV = 1.349
# Quartiles use binned values, with this many bins per minimum spread. Binning bounds each group's
# aggregation state and, unlike a sketch, gives the same ranking regardless of partitioning.
STEPS_PER_SPREAD = 10


def _feature_columns() -> dict[str, Column]:
    """Build features that stay finite for zero and negative amounts and compress large ones."""

    def asinh_ratio(numerator: str, denominator: str) -> Column:
        return F.asinh(F.col(numerator) / F.greatest(F.abs(denominator), F.lit(1.0)))

    return {
        "size": F.log1p(F.abs("empenhado")),
        "liquidation": asinh_ratio("liquidado", "empenhado"),
        "payment": asinh_ratio("pago", "liquidado"),
    }


def _with_group_stats(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add a struct with the group size ``n`` and each feature's median and spread."""
    feature_stats = []
    for feature, min_spread in MIN_SPREAD.items():
        bin_width = min_spread / STEPS_PER_SPREAD
        quartiles = F.percentile(
            F.rint(F.col(feature) / bin_width) * bin_width, [0.25, 0.5, 0.75]
        )
        spread = (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
        feature_stats.append(
            F.struct(quartiles[1].alias("middle"), spread.alias("spread")).alias(
                feature
            )
        )
    group_stats = df.groupBy(*keys).agg(
        F.struct(F.count("*").alias("n"), *feature_stats).alias(output_col)
    )
    return lookup_join(df, group_stats, keys)


def compute_anomaly_scores(silver: DataFrame) -> DataFrame:
    """Add a robust z-score per feature, their Euclidean norm as ``score``, and ``main_reason``."""
    df = silver.withColumns(
        {**_feature_columns(), "cohort": F.struct("orgao_superior", "ano")}
    )
    df = _with_group_stats(df, ["cohort"], "peers").withColumns(
        {
            feature: F.col(feature) - F.col(f"peers.{feature}.middle")
            for feature in MIN_SPREAD
        }
    )
    df = _with_group_stats(df, ["codigo_orgao"], "own")

    n_other_records = F.coalesce(F.col("own.n") - 1, F.lit(0))
    agency_weight = n_other_records / (n_other_records + PRIOR_RECORDS)
    z_scores = {}
    for feature, min_spread in MIN_SPREAD.items():
        expected = agency_weight * F.zeroifnull(f"own.{feature}.middle")
        spread = agency_weight * F.zeroifnull(f"own.{feature}.spread")
        spread += (1 - agency_weight) * F.col(f"peers.{feature}.spread")
        z_scores[f"{feature}_z"] = (F.col(feature) - expected) / F.greatest(
            spread, F.lit(min_spread)
        )

    reasons = (
        F.struct(F.abs(f"{feature}_z"), F.lit(feature).alias("trait"))
        for feature in MIN_SPREAD
    )
    return df.withColumns(z_scores).select(
        *silver.columns,
        *z_scores,
        F.sqrt(sum(F.col(name) ** 2 for name in z_scores)).alias("score"),
        F.greatest(*reasons)["trait"].alias("main_reason"),
    )


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Rank records by descending score. Silver rows are unique, so their columns break all ties."""
    return with_row_numbers(scores, [F.desc("score"), *schemas.SILVER.names], "rnk")
