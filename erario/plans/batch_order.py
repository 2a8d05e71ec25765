"""Determine the batch order within each year using only the distinct file names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.batch_names import batch_year
from erario.operators.projection import with_columns_once


def get_yearly_batches(bronze_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``batch_year`` of each batch whose name contains a year."""
    file_names_df = bronze_df.select("file_name").distinct()
    return with_columns_once(file_names_df, {"batch_year": batch_year()}).dropna()


def get_latest_batch_names(bronze_df: DataFrame) -> dict[int, str]:
    """Collect the maximum file name per batch year. Four-digit years cap this at 10,000 rows."""
    return dict(
        get_yearly_batches(bronze_df)
        .groupBy("batch_year")
        .agg(F.max("file_name"))
        .collect()
    )


def with_adjacent_batches(batches_df: DataFrame) -> DataFrame:
    """Add the same year's ``previous_file`` and ``next_file`` to ``get_yearly_batches`` output."""
    year_window = Window.partitionBy("batch_year").orderBy("file_name")
    previous_file = F.lag("file_name").over(year_window)
    next_file = F.lead("file_name").over(year_window)
    return batches_df.withColumns(
        {"previous_file": previous_file, "next_file": next_file}
    )
