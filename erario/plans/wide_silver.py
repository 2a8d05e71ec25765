"""A silver table of all batches, with schema evolution for new source fields.

Each batch is stored in its own directory with its own schema, so new columns require no rewrite.
"""

import logging
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.field_names import field_of, get_extra_columns
from erario.plans import cleaning
from erario.sources import csv_batches, files
from erario.sources.datasets import create_empty_df

log = logging.getLogger(__name__)

BASE_SCHEMA = schemas.layout(
    file_name=schemas.TEXT, **{f.name: f.dataType for f in schemas.SILVER}
)


@dataclass(frozen=True)
class WideSilver:
    """A silver table with an evolving schema, stored under ``folder``."""

    spark: SparkSession
    folder: str

    def add_batches(self, bronze_dir: str) -> list[str]:
        """Clean and atomically append each batch not yet loaded; return the added batch names.

        Extra fields pass through unchanged and are included in the deduplication key.
        """
        existing = set(files.list_names(self.spark, self.folder))
        added = []
        for name, path in csv_batches.list_batches(self.spark, bronze_dir).items():
            if quote(name) not in existing:
                raw_df = csv_batches.read_batch(
                    self.spark, path, with_further_fields=True
                )
                extra_cols = get_extra_columns(raw_df.columns)
                df = cleaning.clean(raw_df, by=extra_cols).withColumn(
                    "file_name", F.lit(name)
                )
                writer = df.select(*BASE_SCHEMA.names, *extra_cols).write
                files.publish(
                    self.spark, f"{self.folder}/{quote(name)}", writer.parquet
                )
                log.info("added %s with %d further fields", name, len(extra_cols))
                added.append(name)
        return added

    def read(self) -> DataFrame:
        """Read all batches with a merged schema; fields missing from a batch are null."""
        if not files.has_data(self.spark, self.folder):
            return create_empty_df(self.spark, BASE_SCHEMA)
        return self.spark.read.parquet(
            self.folder, mergeSchema=True, recursiveFileLookup=True
        )


def unpivot_extra_fields(wide_df: DataFrame) -> DataFrame:
    """Unpivot non-null extra fields to name/value rows; a row with none appears once with nulls."""
    extra_cols = get_extra_columns(wide_df.columns)
    map_args = (
        expr
        for column in extra_cols
        for expr in (F.lit(field_of(column)), F.col(column))
    )
    field_map = F.create_map(*map_args).cast("map<string,string>")
    non_null_fields = F.map_filter(field_map, lambda _, value: value.isNotNull())
    return wide_df.select(
        *BASE_SCHEMA.names,
        F.explode_outer(non_null_fields).alias("field_name", "field_value"),
    )
