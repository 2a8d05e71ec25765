"""Build and parse bronze batch file names: ``gastos_<year>_<yyyyMMdd_HHmmss>.csv``.

Names sort by year and then by timestamp, so the latest batch sorts last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.dates import parse_compact_timestamp, format_compact_timestamp

PREFIX = "gastos_"
SUFFIX = ".csv"
BATCH_NAME_PATTERN = r"(?s)\Agastos_(\d{4})_(.*)\.csv\z"


def batch_name(year: Column, run_at: Column, suffix: str = SUFFIX) -> Column:
    """Build the batch file name for a year and run timestamp."""
    timestamp = format_compact_timestamp(run_at)
    return F.concat(
        F.lit(PREFIX), year.cast("string"), F.lit("_"), timestamp, F.lit(suffix)
    )


def is_batch(column: str = "file_name") -> Column:
    """Check whether a file name identifies a batch rather than an unrelated or incomplete file."""
    return F.col(column).startswith(PREFIX) & F.col(column).endswith(SUFFIX)


def batch_year(column: str = "file_name") -> Column:
    """Extract the year from a batch file name; null if it is missing."""
    return F.nullif(F.regexp_extract(column, BATCH_NAME_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def saved_at(column: str = "file_name") -> Column:
    """Extract the timestamp from a batch file name; null without a year and a valid timestamp."""
    return parse_compact_timestamp(F.regexp_extract(column, BATCH_NAME_PATTERN, 2))
