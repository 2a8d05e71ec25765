"""Parse Brazilian currency strings and sum amounts without floating-point drift.

Amounts are stored as doubles, but floating-point sums are order-dependent and lose cent precision
at large magnitudes. Totals are therefore represented as *exact values* and converted to doubles
only for output. An exact value is a struct of integer ``cents`` and a floating-point remainder,
``rest``, which holds fractions of a cent, NaN, infinities and individual amounts above 1e24. No
amount is ever excluded from a total.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from erario.schemas import EXACT_TOTAL

WELL_FORMED_MONEY_PATTERN = r"\A-?[0-9]{1,3}(?:\.[0-9]{3})*+,[0-9]{2}\z"
PLAIN_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
CENTS_TYPE = "decimal(38,0)"
# A double retains cent precision for magnitudes up to half of this value.
LARGE = 2**47
# At this magnitude, summing a trillion amounts in cents overflows any decimal, so they go in `rest`.
FLOAT_FALLBACK_THRESHOLD = 2.0**80
LOW_BITS = 22


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _with_decimal_point(text: Column | str) -> Column:
    return F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))


def lenient_amount(text: Column | str) -> Column:
    """Parse a string like ``1.234,56`` as a double; null if parsing fails.

    Every dot is treated as a thousands separator, so ``1234.56`` becomes 123456. Adding zero
    normalizes -0.0 to 0.0 so that both are stored identically.
    """
    return _with_decimal_point(text).try_cast("double") + 0.0


def normalize_money_text(text: Column | str) -> Column:
    """Normalize an amount string to ``1234.56`` format; null unless it is a plain decimal."""
    number = _with_decimal_point(F.trim(text))
    return F.when(number.rlike(PLAIN_NUMBER_PATTERN), number)


def is_well_formed(text: Column | str) -> Column:
    """Check whether the text matches the format ``-1.234.567,89`` (minus sign optional)."""
    return _to_column(text).rlike(WELL_FORMED_MONEY_PATTERN)


def strict_amount(text: Column | str) -> Column:
    """Parse an amount string as a double; malformed input gives null instead of a wrong value."""
    return F.when(is_well_formed(text), lenient_amount(text))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_cents(amount: Column | str, less: Column | str | None = None) -> Column:
    """Convert an amount to rounded cents as a double, minus the cents of ``less`` if given."""
    units, cents = _split_units_and_cents(_to_column(amount))
    if less is not None:
        units_to_subtract, cents_to_subtract = _split_units_and_cents(_to_column(less))
        units = units - units_to_subtract
        cents = cents - cents_to_subtract
    return units * 100 + F.nanvl(cents, F.lit(0.0))


def _split_units_and_cents(amount: Column) -> tuple[Column, Column]:
    units = F.rint(amount)
    return units, F.rint((amount - units) * 100)


def _split_amount(amount: Column | str) -> tuple[Column, Column, Column]:
    """Split an amount into integer multiples of ``LARGE``, remaining cents and a remainder."""
    amount = _to_column(amount)
    is_fixed_point = F.abs(amount) < FLOAT_FALLBACK_THRESHOLD
    multiples = F.rint(amount * (1 / LARGE))
    residual = amount - multiples * LARGE
    units, cents = _split_units_and_cents(residual)
    cents = units * 100 + cents
    return (
        F.when(is_fixed_point, multiples).cast("bigint"),
        F.when(is_fixed_point, cents).cast("bigint"),
        F.when(is_fixed_point, residual - cents / 100).otherwise(amount),
    )


def exact_value(cents: Column | str, remainder: Column | str) -> Column:
    """Build an exact value struct from cents and a remainder."""
    return F.struct(
        _to_column(cents).cast(CENTS_TYPE).alias("cents"),
        _to_column(remainder).alias("rest"),
    )


def exact(amount: Column | str) -> Column:
    """Convert a double amount to an exact value, treating null as 0."""
    multiples, cents, remainder = map(F.zeroifnull, _split_amount(amount))
    return exact_value(multiples.cast(CENTS_TYPE) * (100 * LARGE) + cents, remainder)


def _sum_components(
    amount: Column | str, copies: Column | str | None
) -> tuple[Column, Column]:
    """Return aggregate expressions for the total cents and remainder.

    Spark is slow to sum wide decimals, so cents are summed as three bigints and combined per group.
    """
    multiples, cents, remainder = _split_amount(amount)
    terms = (
        multiples,
        F.shiftright(cents, LOW_BITS),
        cents.bitwiseAND(2**LOW_BITS - 1),
        remainder,
    )
    multiples, high, low, remainder = (
        sum_or_zero(_apply_weight(term, copies)) for term in terms
    )
    return (
        multiples.cast(CENTS_TYPE) * (100 * LARGE)
        + high.cast(CENTS_TYPE) * 2**LOW_BITS
        + low,
        remainder,
    )


def exact_sum(amount: Column | str, copies: Column | str | None = None) -> Column:
    """Sum double amounts into an exact value, weighted by ``copies``; 0 for empty input."""
    return exact_value(*_sum_components(amount, copies))


def money_sum(amount: Column | str, copies: Column | str | None = None) -> Column:
    """Compute the ``exact_sum`` aggregate as a double."""
    cents, remainder = _sum_components(amount, copies)
    return cents.cast("double") / 100 + remainder


def total(
    value: Column | str,
    copies: Column | str | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Sum exact values over a group or window, weighted by ``copies``; 0 for empty input."""
    sums = [
        F.sum(_apply_weight(_to_column(value)[field], copies))
        for field in ("cents", "rest")
    ]
    return exact_value(
        *(F.zeroifnull(part.over(over) if over else part) for part in sums)
    )


def exact_multiply(value: Column | str, factor: Column | int) -> Column:
    """Multiply an exact value by an integer."""
    return exact_value(
        _to_column(value).cents * factor, _to_column(value).rest * factor
    )


def exact_subtract(value: Column | str, *others: Column | str) -> Column:
    """Subtract the exact values in ``others`` from ``value``."""
    cents = _to_column(value).cents
    remainder = _to_column(value).rest
    for other in map(_to_column, others):
        cents = cents - other.cents
        remainder = remainder - other.rest
    return exact_value(cents, remainder)


def as_double(value: Column | str) -> Column:
    """Convert an exact value to a double amount."""
    return _to_column(value).cents.cast("double") / 100 + _to_column(value).rest


def get_exact_column(df: DataFrame, fallback_col: str = "total_gastos") -> Column:
    """Return the exact total column if present; otherwise approximate it from the double column."""
    return F.col(EXACT_TOTAL) if EXACT_TOTAL in df.columns else exact(fallback_col)


def rounded_cents(value: Column | str) -> Column:
    """Round an exact value to whole cents as a decimal; null if the remainder is out of range."""
    cents = _to_column(value).cents
    remainder = _to_column(value).rest
    return cents + F.when(F.abs(remainder) < LARGE, F.rint(remainder * 100)).cast(
        "bigint"
    )


def cents_sort_key(value: Column | str) -> Column:
    """Build a key to sort and compare exact values to the cent. NaN equals NaN and sorts last."""
    value, cents = _to_column(value), rounded_cents(value)
    approx_amount = F.coalesce(cents.cast("double") / 100, as_double(value))
    tiebreaker = F.coalesce(
        cents, F.when(~F.isnan(value.rest * 0), value.cents), F.lit(0)
    )
    return F.struct(approx_amount.alias("size"), tiebreaker.alias("cents"))


def _apply_weight(value: Column, copies: Column | str | None) -> Column:
    return value if copies is None else value * _to_column(copies)


def format_currency(value: Column | str) -> Column:
    """Format an exact value for display, e.g. ``R$ 1,234,567.80``."""
    candidates = rounded_cents(value) * F.lit("0.01").cast("decimal(2,2)"), as_double(
        value
    )
    return F.concat(
        F.lit("R$ "), F.coalesce(*(F.format_number(number, 2) for number in candidates))
    )


def percent_change(value: Column, previous: Column) -> Column:
    """Compute the percentage change, rounded half to even to two decimal places."""
    return F.rint((F.try_divide(value, previous) - 1) * 100 * 100) / 100
