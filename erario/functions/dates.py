"""Strict date and timestamp parsers, independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"
COMPACT_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"


def _parse_datetime(
    text: Column, pattern: str, iso_replacement: str, data_type: str
) -> Column:
    iso_text = F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, iso_replacement)
    )
    return iso_text.try_cast(data_type)


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy`` date; null for other formats or invalid dates."""
    return _parse_datetime(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1", "date")


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a ``yyyyMMdd_HHmmss`` timestamp; null for other formats or invalid timestamps."""
    return _parse_datetime(
        text, COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6", "timestamp_ntz"
    )


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp without time zone as ``yyyyMMdd_HHmmss``."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
