"""Yearly history of each agency code's name and parent.

Rows are first aggregated to one per code and year, so the size of a code's window partition or
collected array is bounded by the number of years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.skew import lookup_join


def _most_frequent_values(silver: DataFrame, *columns: str) -> DataFrame:
    """Return the most frequent value combination per code and year, taking the lowest on ties."""
    most_frequent = F.min(
        F.struct((-F.col("count")).alias("fewer_rows"), *columns)
    ).alias("winner")
    return (
        silver.dropna(subset=["codigo_orgao", "ano", "orgao_superior"])
        .groupBy("codigo_orgao", "ano", *columns)
        .count()
        .groupBy("codigo_orgao", "ano")
        .agg(most_frequent)
        .select("codigo_orgao", "ano", *(f"winner.{name}" for name in columns))
    )


def build_agency_versions(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each code's most frequent name and parent, numbered from 1."""
    agency_window = Window.partitionBy("codigo_orgao").orderBy("ano")
    attributes = F.struct("orgao", "orgao_superior")
    return (
        _most_frequent_values(silver, "orgao", "orgao_superior")
        .withColumns(
            {
                "is_change": ~attributes.eqNullSafe(
                    F.lag(attributes).over(agency_window)
                ),
                "is_last_year": F.lead("ano").over(agency_window).isNull(),
            }
        )
        .withColumn(
            "version_no", F.count_if("is_change").over(agency_window).cast("int")
        )
        .groupBy("codigo_orgao", "version_no", "orgao", "orgao_superior")
        .agg(
            F.min("ano").alias("valid_from"),
            F.max("ano").alias("valid_to"),
            F.some("is_last_year").alias("is_current"),
        )
    )


def impute_missing_parents(silver: DataFrame) -> DataFrame:
    """Return rows with a null parent, imputing it from the same code's nearest year with one."""
    donor = F.struct(F.col("ano").alias("donor_ano"), "orgao_superior")
    donors = (
        _most_frequent_values(silver, "orgao_superior")
        .groupBy("codigo_orgao")
        .agg(F.collect_list(donor).alias("donors"))
    )

    def with_distance(candidate: Column) -> Column:
        year = candidate["donor_ano"].cast("bigint")
        distance = F.coalesce(F.abs(year - F.col("ano")), -year)
        return F.struct(distance.alias("distance"), candidate.alias("donor"))

    columns = ["ano", "orgao", "codigo_orgao", "pago"]
    missing_parent_rows = silver.filter(F.col("orgao_superior").isNull()).select(
        *columns
    )
    return (
        lookup_join(missing_parent_rows, donors, ["codigo_orgao"])
        .withColumn(
            "nearest", F.array_min(F.transform("donors", with_distance))["donor"]
        )
        .select(*columns, "nearest.orgao_superior", "nearest.donor_ano")
    )
