"""Read and write immutable bronze CSV batches and the CSV seed for the name lookup.

A batch is either a single CSV file or, when written by Spark, a directory of the same name holding
part files with headers, so that no single task has to write an entire download.
"""

import logging
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import batch_names
from erario.functions.field_names import get_extra_columns
from erario.functions.paths import top_level_entry_name, percent_decode
from erario.sources import files
from erario.sources.datasets import create_empty_df

log = logging.getLogger(__name__)

CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
VERBATIM_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
# Match a line that any CSV parser reads as one record: correctly quoted and not whitespace-only.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]+\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
)


class NoBatchError(FileNotFoundError):
    """Raised when the bronze directory contains no matching batch."""


def list_batches(
    spark: SparkSession, folder: str, year: int | None = None
) -> dict[str, str]:
    """Map batch names to paths, optionally filtered by year. Other files are ignored."""
    return {
        unquote(entry): f"{folder}/{entry}"
        for entry in files.list_names(spark, folder)
        if entry.startswith(_batch_prefix(year)) and entry.endswith(batch_names.SUFFIX)
    }


def _batch_prefix(year: int | None) -> str:
    return batch_names.PREFIX if year is None else f"{batch_names.PREFIX}{year}_"


def get_latest_batch(
    spark: SparkSession, folder: str, year: int | None = None
) -> tuple[str, str]:
    """Return the name and path of the batch whose name sorts last, optionally for a given year."""
    if not (batches := list_batches(spark, folder, year)):
        raise NoBatchError(
            f"no batch named {_batch_prefix(year)}*{batch_names.SUFFIX} in {folder}"
        )
    return max(batches.items())


def write_batches(bronze: DataFrame, folder: str) -> list[str]:
    """Write one batch per ``file_name`` and return the names of the new batches.

    All batches are written in one pass without a shuffle and then renamed into place one by one.
    Existing batches are left unchanged.
    """
    spark = bronze.sparkSession
    fields = [F.col(field.lower()).alias(field) for field in schemas.RECORD_FIELDS]
    fields += get_extra_columns(bronze.columns)
    writer = (
        bronze.select("file_name", *fields)
        .write.options(**VERBATIM_OPTIONS)
        .partitionBy("file_name")
    )
    with files.scratch_folder(spark, folder, files.STAGING_NAME) as staging_dir:
        writer.csv(f"{staging_dir}/batches")
        return _move_into_place(spark, f"{staging_dir}/batches", folder)


def _move_into_place(
    spark: SparkSession, staging_dir: str, target_dir: str
) -> list[str]:
    existing = set(files.list_names(spark, target_dir))
    moved = []
    for partition in files.list_names(spark, staging_dir):
        column, _, entry = partition.partition("=")
        if column != "file_name":
            continue
        if entry in existing:
            log.warning("batch %s exists and is kept as it is", entry)
        else:
            files.move(spark, f"{staging_dir}/{partition}", f"{target_dir}/{entry}")
            moved.append(unquote(entry))
    return moved


def _requires_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether to read in ``multiLine`` mode, which records spanning lines require.

    This mode is correct for any CSV and is always used for a directory of part files. A single file
    may be too large for one task, so it stays splittable if every line is a complete record.
    """
    if files.is_folder(spark, path):
        return True
    lines_df = spark.read.text(files.escape_glob(path))
    return not lines_df.filter(~F.col("value").rlike(COMPLETE_RECORD_PATTERN)).isEmpty()


def read_batch(
    spark: SparkSession, path: str, with_further_fields: bool = False
) -> DataFrame:
    """Read a batch's eight raw columns, and optionally extra fields, as strings by header name."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=_requires_multiline(spark, path)
    )
    df = reader.csv(files.escape_glob(path))
    cols_by_name = {
        name.lower(): F.col(name) for name in df.columns if name.isidentifier()
    }
    missing_cols = [
        name for name in schemas.CRITICAL_COLUMNS if name not in cols_by_name
    ]
    if missing_cols:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_cols)}")
    null_col = F.lit(None).cast("string")
    names = [
        *schemas.RAW_COLUMNS,
        *get_extra_columns(list(cols_by_name) if with_further_fields else []),
    ]
    return df.select(*(cols_by_name.get(name, null_col).alias(name) for name in names))


def read_written_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches written by ``write_batches`` in one scan, adding ``file_name``.

    A mismatched header fails the read; use ``csv_archive`` for files with differing headers.
    """
    paths = [files.escape_glob(path) for path in list_batches(spark, folder).values()]
    if not paths:
        return create_empty_df(spark, schemas.BRONZE)
    schema = schemas.layout(**dict.fromkeys(schemas.RECORD_FIELDS, schemas.TEXT))
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    file_name = percent_decode(
        top_level_entry_name(
            files.qualify_path(spark, folder), F.col("_metadata.file_path")
        )
    )
    return (
        reader.csv(paths).select(file_name, *schema.names).toDF(*schemas.BRONZE.names)
    )


def append_new_batches(spark: SparkSession, folder: str, table_dir: str) -> list[str]:
    """Append batches not yet loaded to a bronze Parquet table and return their names.

    Each batch is published atomically as a subdirectory, so the table can be a streaming source.
    """
    existing = set(files.list_names(spark, table_dir))
    added = []
    for name, path in list_batches(spark, folder).items():
        entry = quote(name)
        if entry not in existing:
            batch_df = read_batch(spark, path).select(
                F.lit(name).alias("file_name"), "*"
            )
            files.publish(spark, f"{table_dir}/{entry}", batch_df.write.parquet)
            log.info("added %s to %s", name, table_dir)
            added.append(name)
    return added


def write_seed(lookup_df: DataFrame, path: str) -> None:
    """Export the name lookup as a CSV seed. The path must not already exist."""
    lookup_df.select(*schemas.LOOKUP.names).write.options(**VERBATIM_OPTIONS).csv(path)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV seed, leaving values unchanged except that empty strings become null.

    A mismatched header or field count fails the read: in a manually maintained file this usually
    indicates an unquoted comma, which would otherwise load as an incorrect mapping.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    reader = reader.option("multiLine", _requires_multiline(spark, path))
    return reader.schema(schemas.LOOKUP).csv(files.escape_glob(path))
