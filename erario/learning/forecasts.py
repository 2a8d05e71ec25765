"""Payment forecasts, each evaluated on a held-out year."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.money import money_sum
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import materialize

log = logging.getLogger(__name__)

# Weight of the global rate prior, in years of an agency's own history.
PRIOR_YEARS = 0.25
RATE_BIN_WIDTH = 0.001
# Weights of the no-seasonality prior (in observed months) and the zero-growth prior (in parents).
PRIOR_MONTHS = 4
PRIOR_PARENTS = 20
# Weight of a year's level relative to that of the following year.
YEARLY_DECAY = 0.5
MONTHS = list(range(1, 13))


@dataclass(frozen=True)
class ErrorMetrics:
    """Errors of a model and a naive baseline; both are None if there was nothing to score."""

    model: float | None
    baseline: float | None


def _log_error(forecast: Column | str, actual: str) -> Column:
    return F.abs(F.log(forecast) - F.log(actual))


def aggregate_commitments(silver: DataFrame) -> DataFrame:
    """Sum committed and paid amounts by agency code and year, over rows where both are positive."""
    return (
        silver.filter((F.col("empenhado") > 0) & (F.col("pago") > 0))
        .dropna(subset=["codigo_orgao", "ano"])
        .groupBy("codigo_orgao", "ano")
        .agg(money_sum("empenhado").alias("empenhado"), money_sum("pago").alias("pago"))
    )


def _global_median_rate(rates: DataFrame) -> DataFrame:
    """Compute the median ``log_rate`` from a histogram, which unlike a sketch is deterministic."""
    bins = rates.groupBy(F.floor(F.col("log_rate") / RATE_BIN_WIDTH)).agg(
        F.min("log_rate").alias("least"), F.count("*").alias("n")
    )
    return bins.agg(
        F.zeroifnull(F.percentile("least", 0.5, F.col("n"))).alias("log_rate")
    )


@dataclass(frozen=True)
class PaymentRateModel:
    """A model of each agency's paid-to-committed ratio, persisted in a folder.

    An agency's rate is the median of its past years, which is robust to a misparsed amount, shrunk
    towards the global median when its history is short. The global rate is stored under a null code
    and is the fallback for agencies with no history.
    """

    spark: SparkSession
    folder: str

    def fit(self, commitments: DataFrame) -> None:
        """Fit the rates on the output of ``aggregate_commitments`` and save them."""
        rates = commitments.withColumn("log_rate", F.log("pago") - F.log("empenhado"))
        global_rate = _global_median_rate(rates)
        agency_rates = rates.groupBy("codigo_orgao").agg(
            F.median("log_rate").alias("own"), F.count("*").alias("n_years")
        )
        agency_weight = F.col("n_years") / (F.col("n_years") + PRIOR_YEARS)
        smoothed_rate = (
            agency_weight * F.col("own") + (1 - agency_weight) * global_rate.scalar()
        )
        model = agency_rates.select("codigo_orgao", smoothed_rate.alias("log_rate"))
        VersionedDataset(self.spark, self.folder).replace(
            model.unionByName(global_rate, True)
        )

    def predict(self, commitments: DataFrame) -> DataFrame:
        """Add ``predicted_pago`` and ``baseline_pago``, based on each agency's ``empenhado``."""
        model = VersionedDataset(self.spark, self.folder).read()
        global_rate = F.lit(
            model.filter(F.col("codigo_orgao").isNull()).first().log_rate
        )
        return commitments.join(model, "codigo_orgao", "left").select(
            *commitments.columns,
            (F.col("empenhado") * F.exp(F.coalesce("log_rate", global_rate))).alias(
                "predicted_pago"
            ),
            (F.col("empenhado") * F.exp(global_rate)).alias("baseline_pago"),
        )


def predict_newest_year(
    silver: DataFrame, model: PaymentRateModel
) -> tuple[DataFrame, ErrorMetrics]:
    """Fit on all earlier years and predict the latest. The metric is median absolute log error."""
    commitments = materialize(aggregate_commitments(silver))
    latest_year = F.lit(commitments.agg(F.max("ano")).first()[0])
    model.fit(commitments.filter(F.col("ano") < latest_year))
    predictions = model.predict(commitments.filter(F.col("ano") == latest_year))
    median_errors = (
        F.percentile_approx(_log_error(name, "pago"), 0.5)
        for name in ("predicted_pago", "baseline_pago")
    )
    errors = ErrorMetrics(*predictions.agg(*median_errors).first())
    log.info(
        "paid amounts: error %s against a baseline of %s", errors.model, errors.baseline
    )
    return predictions.drop("baseline_pago"), errors


def forecast_months(entries: DataFrame, year: int) -> tuple[DataFrame, ErrorMetrics]:
    """Forecast a year's monthly payments for each parent with payments in the previous year.

    The model is fitted on earlier years as log(total) = parent level + seasonal effect. A single
    parent's series is too noisy to estimate seasonality or growth, so both are pooled across
    parents. The metric is mean absolute log error; the baseline spreads the previous year's total
    evenly over the months.
    """
    ref_date = F.col("data_referencia")
    monthly_totals = materialize(
        entries.filter(F.col("orgao_superior").isNotNull() & (F.year(ref_date) <= year))
        .groupBy(
            "orgao_superior",
            (year - F.year(ref_date)).alias("age"),
            F.month(ref_date).alias("mes"),
        )
        .agg(money_sum("pago").alias("total"))
    )
    history = monthly_totals.filter(F.col("age") > 0)
    seasonal_effect = F.element_at(
        F.lit(_estimate_seasonal_effects(history)), F.col("mes")
    )
    actuals = monthly_totals.filter(F.col("age") == 0).select(
        "orgao_superior", "mes", "total"
    )
    forecasts = materialize(
        _forecast_levels(history, seasonal_effect)
        .withColumn("mes", F.explode(F.lit(MONTHS)))
        .join(actuals, ["orgao_superior", "mes"], "left")
        .select(
            "orgao_superior",
            "mes",
            F.zeroifnull("total").alias("actual_pago"),
            F.exp(F.col("level") + seasonal_effect).alias("forecast_pago"),
            (F.col("last_total") / len(MONTHS)).alias("baseline_pago"),
        )
    )
    mean_errors = (
        F.avg(_log_error(name, "actual_pago"))
        for name in ("forecast_pago", "baseline_pago")
    )
    errors = ErrorMetrics(
        *forecasts.filter(F.col("actual_pago") > 0).agg(*mean_errors).first()
    )
    log.info(
        "monthly payments: error %s against a baseline of %s",
        errors.model,
        errors.baseline,
    )
    return forecasts.drop("baseline_pago"), errors


def _estimate_seasonal_effects(history: DataFrame) -> list[float]:
    log_total = F.log("total")
    deviation = log_total - F.avg(log_total).over(
        Window.partitionBy("orgao_superior", "age")
    )
    effect = F.sum("deviation") / (F.count("*") + PRIOR_MONTHS)
    effects = dict(
        history.withColumn("deviation", deviation).groupBy("mes").agg(effect).collect()
    )
    return [effects.get(month, 0.0) for month in MONTHS]


def _forecast_levels(history: DataFrame, seasonal_effect: Column) -> DataFrame:
    """Return each parent's forecast ``level`` and its previous-year total as ``last_total``."""
    age, level = F.col("age"), F.col("level")
    levels = history.groupBy("orgao_superior", "age").agg(
        F.avg(F.log("total") - seasonal_effect).alias("level"),
        F.count("*").alias("n_months"),
        money_sum("total").alias("total"),
    )
    yoy_change = F.max(F.when(age == 1, level)) - F.max(F.when(age == 2, level))
    yoy_changes = levels.groupBy("orgao_superior").agg(yoy_change.alias("step"))
    growth = (
        yoy_changes.agg(F.sum("step") / (F.count("step") + PRIOR_PARENTS)).first()[0]
        or 0.0
    )

    weight = F.col("n_months") * F.pow(F.lit(YEARLY_DECAY), age)
    parent_levels = levels.groupBy("orgao_superior").agg(
        F.try_divide(F.sum(weight * (level + growth * age)), F.sum(weight)).alias(
            "level"
        ),
        F.max(F.when(age == 1, F.col("total"))).alias("last_total"),
    )
    return parent_levels.filter(F.col("last_total").isNotNull())
