"""Test fitted models against reference solutions or by their accuracy on held-out data."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario import schemas
from erario.learning import (
    anomalies,
    forecasts,
    name_matcher,
    peer_groups,
    plain_sql,
    queries,
    yearly_fits,
)
from erario.plans import dated_feed
from erario.sources import tables
from erario.sources.datasets import VersionedDataset
from tests.support import assert_rows_equal, make_silver_row, fetch_sql_rows


def is_positive_finite(column_name: str):
    return (F.col(column_name) > 0) & (F.col(column_name) < math.inf)


class TestLikeForLikeIndex:
    def test_matches_dense_least_squares_fit(self, spark, odd):
        codes, years, log_totals = map(
            np.array, zip(*fetch_sql_rows(odd, plain_sql.LOG_TOTALS_SQL))
        )
        unique_years, agency_counts = np.unique(years, return_counts=True)
        design_matrix = np.hstack(
            [years[:, None] == unique_years, codes[:, None] == np.unique(codes)]
        )
        year_effects = np.linalg.lstsq(design_matrix.astype(float), log_totals)[0][
            : len(unique_years)
        ]
        index = 100 * np.exp(year_effects - year_effects[0])
        expected = zip(unique_years.tolist(), agency_counts.tolist(), index.tolist())
        assert_rows_equal(queries.like_for_like_index(spark, odd), expected)

    def test_indexes_only_years_connected_by_shared_agencies(self, frame):
        payments = [
            ("A", 1.0, 1),
            ("A", 2.0, 3),
            ("B", 900.0, 3),
            ("B", 2700.0, 2),
            ("C", 5.0, 4),
        ]
        silver = frame(schemas.SILVER, [make_silver_row(*row) for row in payments])
        index_df = yearly_fits.like_for_like_index(silver)
        assert_rows_equal(
            index_df, [(1, 1, 100.0), (2, 1, 600.0), (3, 2, 200.0), (4, 1, None)]
        )


class TestPaidAmounts:
    def test_beats_baseline_without_target_leakage(
        self, spark, medium_tables, tmp_path
    ):
        silver = tables.read(spark, medium_tables, tables.SILVER)
        model = forecasts.PaymentRateModel(spark, str(tmp_path))
        predictions, errors = forecasts.predict_newest_year(silver, model)
        rows = predictions.collect()
        median_error = np.median(
            [abs(math.log(row.predicted_pago / row.pago)) for row in rows]
        )
        assert median_error == pytest.approx(errors.model, rel=0.05)
        assert median_error <= 0.7 * errors.baseline

        perturbed_target = F.when(F.col("ano") == rows[0].ano, 3).otherwise(1) * F.col(
            "pago"
        )
        new_predictions, _ = forecasts.predict_newest_year(
            silver.withColumn("pago", perturbed_target), model
        )
        assert_rows_equal(
            new_predictions.drop("pago"), predictions.drop("pago").collect()
        )

    def test_saved_model_scores_known_and_unseen_agencies(self, spark, frame, tmp_path):
        train_df = frame(
            "codigo_orgao string, empenhado double, pago double", [("A", 4.0, 1.0)]
        )
        forecasts.PaymentRateModel(spark, str(tmp_path)).fit(train_df)
        commitments = frame(
            "codigo_orgao string, empenhado double", [("A", 8.0), ("new", 40.0)]
        )
        scored_df = forecasts.PaymentRateModel(spark, str(tmp_path)).predict(
            commitments
        )
        assert_rows_equal(
            scored_df.select("codigo_orgao", "predicted_pago"),
            [("A", 2.0), ("new", 10.0)],
        )

    def test_predicts_all_latest_commitments_on_edge_cases(self, spark, odd):
        actual = queries.paid_amount_model(spark, odd).filter(
            is_positive_finite("predicted_pago")
        )
        assert_rows_equal(
            actual.drop("predicted_pago"),
            fetch_sql_rows(odd, plain_sql.NEWEST_COMMITMENTS_SQL),
        )


class TestMonthlyForecast:
    COLUMNS = ["orgao_superior", "data_referencia", "pago"]

    def test_beats_uniform_baseline(self, spark, medium_tables):
        feed = tables.read(spark, medium_tables, tables.DATED_FEED)
        _, errors = forecasts.forecast_months(
            dated_feed.entries(feed, self.COLUMNS), 2024
        )
        assert errors.model < errors.baseline

    def test_learns_seasonality_from_prior_years_only(self, frame):
        peak_months = {2022: 12, 2023: 12, 2024: 6}
        rows = [
            (parent, date(year, month, 1), 900.0 if month == peak_month else 100.0)
            for parent in "ABCDEF"
            for year, peak_month in peak_months.items()
            for month in range(1, 13)
        ]
        entries = frame(
            "orgao_superior string, data_referencia date, pago double", rows
        )
        forecast_df, _ = forecasts.forecast_months(entries, 2024)
        forecast_by_month = dict(
            forecast_df.groupBy("mes").avg("forecast_pago").collect()
        )
        assert forecast_by_month[6] == pytest.approx(forecast_by_month[5])
        assert forecast_by_month[12] > 4 * forecast_by_month[5]

    def test_forecasts_every_month_on_edge_cases(self, spark, odd):
        actual = queries.monthly_spend_forecast(spark, odd).filter(
            is_positive_finite("forecast_pago")
        )
        assert_rows_equal(
            actual.drop("forecast_pago"),
            fetch_sql_rows(odd, plain_sql.ACTUAL_MONTHS_SQL),
        )


class TestPeerGroups:
    def test_clusters_are_compact_and_model_is_saved(
        self, spark, medium_tables, tmp_path
    ):
        profiles = peer_groups.build_agency_profiles(
            tables.read(spark, medium_tables, tables.SILVER)
        )
        rows = peer_groups.assign_peer_groups(profiles, str(tmp_path)).collect()
        features = np.array([row[1:4] for row in rows])
        labels = np.array([row[4] for row in rows])
        standardized = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [standardized[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
        assert ((standardized - centroids[labels]) ** 2).sum() <= 0.4 * (
            standardized**2
        ).sum()

        expected_scaling = zip(
            peer_groups.FEATURES, features.mean(0).tolist(), features.std(0).tolist()
        )
        assert_rows_equal(
            VersionedDataset(spark, f"{tmp_path}/scaling").read(), expected_scaling
        )
        members = {label: features[labels == label] for label in range(4)}
        expected_clusters = [
            (label, len(rows), *rows.mean(axis=0).tolist())
            for label, rows in members.items()
        ]
        assert_rows_equal(
            VersionedDataset(spark, f"{tmp_path}/clusters").read(), expected_clusters
        )

    def test_profiles_match_reference_sql_on_edge_cases(self, spark, odd):
        actual = queries.agency_profile_clusters(spark, odd).filter(
            "cluster_no BETWEEN 0 AND 3"
        )
        assert_rows_equal(
            actual.drop("cluster_no"),
            fetch_sql_rows(odd, plain_sql.AGENCY_PROFILES_SQL),
        )

    def test_identical_agencies_share_one_cluster(self, frame, tmp_path):
        silver = frame(schemas.SILVER, [make_silver_row(code, 0.1) for code in "ABC"])
        clustered_df = peer_groups.assign_peer_groups(
            peer_groups.build_agency_profiles(silver), str(tmp_path)
        )
        assert_rows_equal(clustered_df.select("cluster_no"), [(0,)] * 3)


class TestNameMatcher:
    def test_is_accurate_on_held_out_pairs_and_scores_new_pairs(
        self, spark, frame, medium_tables, tmp_path
    ):
        pairs = tables.read(spark, medium_tables, tables.NAME_PAIRS)
        matcher = name_matcher.NameMatcher(spark, str(tmp_path))
        scores, accuracy = name_matcher.score_candidate_pairs(pairs, matcher)
        labeled_rows = scores.join(pairs.dropna(), "pair_id").collect()
        assert accuracy == pytest.approx(
            np.mean([r.predicted == r.same_agency for r in labeled_rows])
        )
        assert accuracy >= 0.9

        # Synthetic agency names.
        canonical = "Fundo de Hortas Escolares de Tiberaçu"
        labels = {
            " fundo de hortas escolares de tiberacu": 1,
            "Escola de Marés de Lopanga": 0,
        }
        new_pairs = frame(
            "nome_a string, nome_b string", [(name, canonical) for name in labels]
        )
        assert_rows_equal(
            matcher.score(new_pairs).select("nome_a", "predicted"), labels.items()
        )

    def test_identical_pairs_get_equal_scores_on_edge_cases(self, spark, odd):
        remaining_pairs = {
            row[0]: row[1:]
            for row in fetch_sql_rows(odd, plain_sql.CANDIDATE_PAIRS_SQL)
        }
        probability_by_pair = {}
        for pair_id, probability, predicted in queries.name_match_classifier(
            spark, odd
        ).collect():
            assert 0 <= probability <= 1 and predicted == (probability >= 0.5)
            assert (
                probability_by_pair.setdefault(
                    remaining_pairs.pop(pair_id), probability
                )
                == probability
            )
        assert not remaining_pairs

    @pytest.mark.parametrize(
        "judged", [[("A", 1)], [("A", 1), ("Z", 0)], [("A", 1), ("A", 0)]]
    )
    def test_trains_on_very_few_labeled_pairs(self, spark, frame, tmp_path, judged):
        rows = [
            (pair_id, "A", name, label, False)
            for pair_id, (name, label) in enumerate(judged)
        ]
        pairs = frame(schemas.NAME_PAIRS, [*rows, (9, "A", "A", None, False)])
        matcher = name_matcher.NameMatcher(spark, str(tmp_path))
        scores, _ = name_matcher.score_candidate_pairs(pairs, matcher)
        assert 0.49 < scores.first().probability <= 1


class TestAnomalies:
    def test_injected_anomalies_rank_first_with_correct_reason(self, frame):
        rng = random.Random(2)

        def make_record(
            agency: str,
            size: float,
            liquidation_rate: float = 0.9,
            payment_rate: float = 0.9,
        ):
            committed = round(size * rng.uniform(0.8, 1.2), 2)
            liquidated = round(
                committed * liquidation_rate * rng.uniform(0.98, 1.02), 2
            )
            paid = round(liquidated * payment_rate * rng.uniform(0.98, 1.02), 2)
            return make_silver_row(
                agency, paid, empenhado=committed, liquidado=liquidated
            )

        sizes = {"SMALL": 1e2, "MIDDLE": 1e3, "LARGE": 1e4}
        inliers = [
            make_record(agency, size)
            for agency, size in sizes.items()
            for _ in range(60)
        ]
        # The first outlier would be a normal record for the large agency.
        outliers = [
            make_record("SMALL", 1e4),
            make_record("MIDDLE", 1e3, 0.1),
            make_record("LARGE", 1e4, 0.9, 90),
        ]
        ranked_df = anomalies.rank_by_score(
            anomalies.compute_anomaly_scores(frame(schemas.SILVER, inliers + outliers))
        )
        assert_rows_equal(
            ranked_df.filter(F.col("rnk") <= 3).select("orgao", "main_reason"),
            [("SMALL", "size"), ("MIDDLE", "liquidation"), ("LARGE", "payment")],
        )

    def test_scores_are_independent_of_partitioning(self, spark, medium_tables):
        silver = tables.read(spark, medium_tables, tables.SILVER)
        expected = anomalies.compute_anomaly_scores(silver).collect()
        assert_rows_equal(
            anomalies.compute_anomaly_scores(silver.repartition(7)), expected
        )

    def test_scores_and_ranks_every_edge_case_row(self, spark, odd, as_if_large):
        ranked_df = queries.payment_anomaly_scores(spark, odd)
        silver = tables.read(spark, odd, tables.SILVER)
        assert_rows_equal(ranked_df.select(*silver.columns), silver.collect())
        ranks, scores = zip(*sorted(ranked_df.select("rnk", "score").collect()))
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
