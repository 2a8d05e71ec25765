"""Queries that fit models on the input tables and save them to ``store`` or the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from erario.learning import anomalies, forecasts, name_matcher, peer_groups, yearly_fits
from erario.plans import dated_feed, inputs
from erario.sources import tables
from erario.sources.workspace import new_output_path

FORECAST_YEAR = 2024


def agency_trend_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear trend to each agency's yearly totals and forecast one year ahead."""
    return yearly_fits.fit_trend_lines(inputs.yearly_totals(spark, sf_dir))


def like_for_like_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a yearly payment index that controls for agencies entering or leaving the data."""
    return yearly_fits.like_for_like_index(tables.read(spark, sf_dir, tables.SILVER))


def paid_amount_model(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Predict each agency's latest-year payments from commitments, training on earlier years."""
    model = forecasts.PaymentRateModel(
        spark, store or new_output_path(spark, "payment-rates")
    )
    predictions, _ = forecasts.predict_newest_year(
        tables.read(spark, sf_dir, tables.SILVER), model
    )
    return predictions


def monthly_spend_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each parent's monthly payments in 2024 and a seasonal forecast from earlier years."""
    feed = tables.read(spark, sf_dir, tables.DATED_FEED)
    entries = dated_feed.entries(feed, ["orgao_superior", "data_referencia", "pago"])
    monthly_forecasts, _ = forecasts.forecast_months(entries, FORECAST_YEAR)
    return monthly_forecasts


def agency_profile_clusters(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Cluster agencies into four peer groups by commitment size and budget execution rates."""
    profiles = peer_groups.build_agency_profiles(
        tables.read(spark, sf_dir, tables.SILVER)
    )
    return peer_groups.assign_peer_groups(
        profiles, store or new_output_path(spark, "peer-groups")
    )


def name_match_classifier(
    spark: SparkSession, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Predict the match probability of each held-out or unlabeled pair of agency names."""
    matcher = name_matcher.NameMatcher(
        spark, store or new_output_path(spark, "name-matcher")
    )
    pairs = tables.read(spark, sf_dir, tables.NAME_PAIRS)
    scores, _ = name_matcher.score_candidate_pairs(pairs, matcher)
    return scores


def payment_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all records by how anomalous their amounts are for their agency, peers and year."""
    return anomalies.rank_by_score(
        anomalies.compute_anomaly_scores(tables.read(spark, sf_dir, tables.SILVER))
    )
