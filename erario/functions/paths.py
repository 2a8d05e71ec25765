"""Column functions for parsing the source file paths reported by Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI or partition directory name, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def top_level_entry_name(folder_uri: str, file_uri: Column) -> Column:
    """Return the first path segment of ``file_uri`` below ``folder_uri``, decoded."""
    depth = sum(1 for segment in folder_uri.split("/") if segment)
    return percent_decode(F.split(file_uri, "/+")[depth])
