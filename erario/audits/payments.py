"""Payment-level audit checks and sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.money import exact_sum, rounded_cents, to_cents
from erario.operators.medians import with_median_and_mad
from erario.operators.ordering import with_running_totals, with_predecessor
from erario.operators.skew import lookup_join

DUPLICATE_PAYMENT_WINDOW_DAYS = 7
OUTLIER_MIN_PAYMENTS = 10
OUTLIER_SCORE_THRESHOLD = 20
FIRST_DIGIT_MIN_AMOUNT = 10
SAMPLE_SIZE = 200


def find_stage_order_violations(silver: DataFrame) -> DataFrame:
    """Return one row per record and violation: a stage exceeds the previous one or is negative."""
    committed, liquidated, paid = schemas.AMOUNTS
    excess_by_rule = {
        "liquidado_over_empenhado": to_cents(liquidated, less=committed),
        "pago_over_liquidado": to_cents(paid, less=liquidated),
        "negative_amount": -to_cents(F.least(committed, liquidated, paid)),
    }
    return (
        silver.withColumns(excess_by_rule)
        .unpivot(
            ["ano", "orgao", "codigo_orgao"],
            list(excess_by_rule),
            "rule_name",
            "excess",
        )
        .filter(F.col("excess") > 0)
        .withColumn("excess", F.col("excess") / 100)
    )


def find_duplicate_payments(
    entries: DataFrame, within_days: int = DUPLICATE_PAYMENT_WINDOW_DAYS
) -> DataFrame:
    """Find entries that follow another with the same agency and amount within ``within_days``.

    Redelivered entries are counted once.
    """
    partition_cols = ["orgao", "pago"]
    order_cols = ["data_referencia", "record_id"]
    with_previous = with_predecessor(
        entries.select(*partition_cols, *order_cols), partition_cols, order_cols, "last"
    )
    return with_previous.select(
        "record_id",
        F.col("last.record_id").alias("previous_record_id"),
        "orgao",
        "pago",
        "data_referencia",
        F.date_diff("data_referencia", "last.data_referencia").alias("days_apart"),
    ).filter(F.col("days_apart") <= within_days)


def find_outliers(
    silver: DataFrame, min_score: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Find payments more than ``min_score`` median absolute deviations above their agency's median.

    Medians are computed on whole cents so that halving and subtraction are exact.
    """
    payments = silver.filter(
        (F.col("pago") > 0) & F.col("codigo_orgao").isNotNull()
    ).select(
        "codigo_orgao", "ano", "pago", to_cents("pago").cast("double").alias("paid")
    )
    score = F.try_divide(F.col("paid") - F.col("median"), F.col("spread"))
    return (
        with_median_and_mad(payments, "codigo_orgao", "paid")
        .filter((F.col("n_values") >= OUTLIER_MIN_PAYMENTS) & (score > min_score))
        .withColumns({"median_pago": F.col("median") / 100, "score": score})
        .select("codigo_orgao", "ano", "pago", "median_pago", "score")
    )


def compute_first_digit_distribution(silver: DataFrame) -> DataFrame:
    """Compare the first-digit distribution of each parent's payments with Benford's law."""
    paid = F.col("pago")
    # Integers cast to string much faster than doubles; scientific notation keeps the first digit.
    amount_str = F.coalesce(paid.try_cast("bigint").cast("string"), paid.cast("string"))
    payments = silver.filter(
        (paid >= FIRST_DIGIT_MIN_AMOUNT) & F.col("orgao_superior").isNotNull()
    )
    payments = payments.withColumn("leading", F.ascii(amount_str) - ord("0"))

    digit_stats, chi_square = [], F.lit(0.0)
    for digit in range(1, 10):
        observed = F.count_if(F.col("leading") == digit)
        expected = F.count("*") * math.log10(1 + 1 / digit)
        digit_stats.append(F.struct(F.lit(digit), observed, expected))
        chi_square += (observed - expected) ** 2 / expected
    return (
        payments.groupBy("orgao_superior")
        .agg(F.array(*digit_stats).alias("digits"), chi_square.alias("chi_square"))
        .select(
            "orgao_superior",
            F.inline("digits").alias("digit", "observed", "expected"),
            "chi_square",
        )
    )


def monetary_unit_sample(staged: DataFrame, n_hits: int = SAMPLE_SIZE) -> DataFrame:
    """Sample each year's payments at ``n_hits`` evenly spaced points in the cumulative amount.

    Agency totals identify which agencies contain a sampling point, so only their payments are
    sorted. Equal payments within an agency are interchangeable and are merged into one interval.
    """
    payments = staged.filter(F.col("ano").isNotNull()).select("ano", "orgao", "pago")
    invalid_amount_error = F.raise_error(
        "no sample can be laid over a payment that is NaN or above 1e24"
    )
    interval_cents = F.coalesce(
        rounded_cents(exact_sum("pago")), invalid_amount_error
    ).alias("stretch")

    def filter_sampled_intervals(df: DataFrame, end: Column) -> DataFrame:
        start = end - F.col("stretch")
        hit_bounds = {
            "first_hit": _cumulative_sample_hits(start, n_hits) + 1,
            "last_hit": _cumulative_sample_hits(end, n_hits),
        }
        return df.withColumns({"start": start, **hit_bounds}).filter(
            "first_hit <= last_hit"
        )

    agencies = payments.groupBy("ano", "orgao").agg(interval_cents)
    agencies = with_running_totals(agencies, ["ano"], ["orgao"], year=F.col("stretch"))
    agencies = filter_sampled_intervals(agencies, F.col("year_running")).select(
        "ano", "orgao", "year_total", F.col("start").alias("agency_start")
    )
    amounts = lookup_join(payments, agencies, ["ano", "orgao"], "inner")
    amounts = amounts.groupBy(*amounts.columns).agg(interval_cents)
    amounts = with_running_totals(
        amounts, ["ano", "orgao"], ["pago"], agency=F.col("stretch")
    )
    hit_no = F.explode(F.sequence("first_hit", "last_hit")).alias("hit_no")
    sampled = filter_sampled_intervals(
        amounts, F.col("agency_start") + F.col("agency_running")
    )
    return sampled.select("ano", hit_no, "orgao", "pago")


def _cumulative_sample_hits(position: Column, n_hits: int) -> Column:
    """Return the exact count of points (2k - 1) * total / (2 * n_hits) at or before a position."""
    total = F.col("year_total")
    return F.call_function("div", 2 * n_hits * position + total, 2 * total).cast("int")
