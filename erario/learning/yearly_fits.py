"""Least-squares fits on yearly totals, solved from sufficient statistics aggregated in Spark."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from erario.functions import money
from erario.sources.workspace import materialize

MIN_TREND_YEARS = 3


def fit_trend_lines(yearly_totals: DataFrame) -> DataFrame:
    """Fit a linear trend to each agency's yearly totals and forecast the year after its last."""
    year = F.col("ano").cast("decimal(10,0)")
    paid = money.get_exact_column(yearly_totals)
    sums = yearly_totals.groupBy("orgao").agg(
        F.count("*").alias("n_years"),
        F.sum(year).alias("years"),
        F.sum(year * year).alias("squares"),
        money.total(paid).alias("paid"),
        money.total(paid, "ano").alias("products"),
        (F.max("ano") + 1).alias("forecast_ano"),
    )
    n, sum_years = F.col("n_years"), F.col("years")
    numerator = money.exact_subtract(
        money.exact_multiply("products", n), money.exact_multiply("paid", sum_years)
    )
    slope = F.try_divide(
        money.as_double(numerator), n * F.col("squares") - sum_years * sum_years
    )
    forecast = (
        money.as_double("paid") + slope * (n * F.col("forecast_ano") - sum_years)
    ) / n
    return sums.filter(n >= MIN_TREND_YEARS).select(
        "orgao",
        n,
        slope.alias("slope"),
        "forecast_ano",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_total"),
    )


def like_for_like_index(silver: DataFrame) -> DataFrame:
    """Fit log(total) = agency effect + year effect and return the year effects as an index.

    Demeaning by agency removes the agency fixed effects and leaves one normal equation per year.
    Spark aggregates those equations; only the years-by-years system is solved on the driver.
    """
    terms = materialize(_build_normal_equations(silver))
    index = _YearSystem.of(terms.collect()).index()
    index_by_year = F.map_from_arrays(
        F.lit(list(index)).cast("array<int>"),
        F.lit(list(index.values())).cast("array<double>"),
    )
    return terms.filter(F.col("ano") == F.col("other")).select(
        "ano", "n_agencies", index_by_year[F.col("ano")].alias("year_index")
    )


def _build_normal_equations(silver: DataFrame) -> DataFrame:
    """Sum ``weight`` and ``deviation`` over the agencies common to each pair of years."""
    agency_window = Window.partitionBy("codigo_orgao")
    agency_years = (
        silver.filter(F.col("pago") > 0)
        .dropna(subset=["codigo_orgao", "ano"])
        .groupBy("codigo_orgao", "ano")
        .agg(F.log(money.money_sum("pago")).alias("level"))
        .withColumns(
            {
                "years": F.array_sort(F.collect_list("ano").over(agency_window)),
                "deviation": F.col("level") - F.avg("level").over(agency_window),
            }
        )
    )
    # Agencies with the same set of years have equal weights, so pre-aggregate before the explode.
    by_year_set = agency_years.groupBy("years", "ano").agg(
        F.count("*").alias("n"), F.sum("deviation").alias("deviation")
    )
    return (
        by_year_set.withColumn("other", F.explode("years"))
        .groupBy("ano", "other")
        .agg(
            F.sum("n").alias("n_agencies"),
            F.sum(F.col("n") / F.size("years")).alias("weight"),
            F.sum("deviation").alias("deviation"),
        )
    )


@dataclass(frozen=True)
class _YearSystem:
    years: list[int]
    matrix: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, terms: list[Row]) -> "_YearSystem":
        years = sorted({term.ano for term in terms})
        year_to_idx = {year: i for i, year in enumerate(years)}
        matrix = np.zeros((len(years), len(years)))
        deviations = np.zeros(len(years))
        for term in terms:
            row = year_to_idx[term.ano]
            column = year_to_idx[term.other]
            matrix[row, column] = -term.weight
            if row == column:
                matrix[row, row] += term.n_agencies
                deviations[row] = term.deviation
        return cls(years, matrix, deviations)

    def index(self) -> dict[int, float]:
        """Return the index of each year connected to the earliest (base 100) by shared agencies."""
        if not self.years:
            return {}
        non_base = self._connected()[1:]
        effects = np.linalg.solve(
            self.matrix[np.ix_(non_base, non_base)], self.deviations[non_base]
        )
        index = {
            self.years[i]: float(100 * np.exp(effect))
            for i, effect in zip(non_base, effects)
        }
        return {self.years[0]: 100.0, **index}

    def _connected(self) -> np.ndarray:
        visited = np.array([0])
        while True:
            expanded = np.union1d(
                visited, np.flatnonzero(self.matrix[visited].any(axis=0))
            )
            if len(expanded) == len(visited):
                return visited
            visited = expanded
