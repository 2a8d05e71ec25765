"""Three levels of agency name normalization, from least to most aggressive."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[ \t\r\n\f]+"

# Accented Portuguese uppercase letters and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
UNACCENTED_LETTERS = "AAAAEEIOOOUUC"

NORMALIZE_SQL_FUNCTION = "normalizar_orgao"


def clean_name(name: Column | str) -> Column:
    """Trim and uppercase a name. This is the form stored in silver."""
    return F.upper(F.trim(name))


def normalize_name(name: Column | str) -> Column:
    """Collapse whitespace, trim and uppercase a name. This is the form used in the dimension."""
    return clean_name(F.regexp_replace(name, WHITESPACE_PATTERN, " "))


def fold_name(name: Column | str) -> Column:
    """Normalize a name and strip its accents. This is the form used to compare spellings."""
    return F.translate(normalize_name(name), ACCENTED_LETTERS, UNACCENTED_LETTERS)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``normalize_name`` in SQL as ``normalizar_orgao(text)``; Spark inlines the call."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {NORMALIZE_SQL_FUNCTION}(name STRING) "
        f"RETURNS STRING RETURN upper(trim(regexp_replace(name, r'{WHITESPACE_PATTERN}', ' ')))"
    )
