"""Approximate aggregations that scan the data once and shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.sketches import distinct_sketch
from erario.reports.totals import rollup_depth

GROUP_KEYS = ("ano", "orgao_superior")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000

# Tracking 2,000 agencies bounds the count error at 0.1% of the parent's rows. A 0.75% threshold
# therefore reports every agency at or above 1%, none below 0.5%, and never more than 200.
TRACKED_AGENCIES = 2000
HEAVY_HITTER_MIN_SHARE = 0.0075
MAX_HEAVY_HITTERS = 200


def agency_sketches(fact_df: DataFrame) -> DataFrame:
    """Return the payment count and a mergeable agency ``sketch`` per year and parent."""
    return fact_df.groupBy(*GROUP_KEYS).agg(
        F.sum("qtd_pagamentos").alias("qtd_pagamentos"),
        distinct_sketch("orgao").alias("sketch"),
    )


def estimate_agency_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge any set of sketches to estimate distinct agencies overall, per year and per parent."""
    counts_df = sketches_df.rollup(*GROUP_KEYS).agg(
        rollup_depth(len(GROUP_KEYS)),
        F.sum("qtd_pagamentos").alias("qtd_pagamentos"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orgaos"),
    )
    counts_df = counts_df.select("depth_no", *GROUP_KEYS, "qtd_pagamentos", "orgaos")
    return counts_df.filter(F.col("qtd_pagamentos") > 0)


def estimate_payment_quantiles(staging_df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts, within 0.05% rank error."""
    quantiles = F.percentile_approx("pago", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return staging_df.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("qtd_pagamentos"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_agencies(bronze_df: DataFrame) -> DataFrame:
    """Return the agency codes that account for about 1% or more of their parent's raw rows."""
    top_k = F.expr(
        f"approx_top_k(codigoorgao, {MAX_HEAVY_HITTERS}, {TRACKED_AGENCIES})"
    )
    return (
        bronze_df.dropna(subset=["codigoorgaosuperior", "codigoorgao"])
        .groupBy("codigoorgaosuperior")
        .agg(top_k.alias("frequent"), F.count("*").alias("parent_rows"))
        .select(
            "codigoorgaosuperior",
            F.inline("frequent").alias("codigoorgao", "estimated_rows"),
            "parent_rows",
        )
        .filter(
            F.col("estimated_rows") >= HEAVY_HITTER_MIN_SHARE * F.col("parent_rows")
        )
    )
