"""Read a directory of archived CSV files with schema drift between their headers.

Spark's CSV reader applies one header to all files. This module reads fields by position instead,
then maps them to columns using each file's own header.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.paths import top_level_entry_name, percent_decode
from erario.operators.skew import lookup_join
from erario.sources import files
from erario.sources.csv_batches import CSV_OPTIONS
from erario.sources.workspace import materialize

log = logging.getLogger(__name__)

LINES_PER_PART_FILE = 100_000
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
BLANK_LINE = r"\A[\x00-\x20]*\z"


@dataclass(frozen=True)
class ArchiveScan:
    """The rows from all files, and a report of files with missing or extra columns."""

    rows: DataFrame
    header_drift: DataFrame


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART_FILE
) -> None:
    """Reconstruct UTF-8 files from numbered lines in a new directory.

    Each file is partitioned as ``file_name=<name>/part=<n>/``, with the header repeated in every
    part, so large files can be processed in parallel. Files missing line 1 are skipped.
    """
    part = F.floor(F.col("line_no") / lines_per_part).alias("part")
    numbered_df = lines_df.select("file_name", part, "line_no", "line_text")
    headers_df = lines_df.filter(F.col("line_no") == 1)
    part_headers_df = (
        numbered_df.select("file_name", "part").distinct().join(headers_df, "file_name")
    )
    part_window = Window.partitionBy("file_name", "part").orderBy("line_no")
    parts_df = (
        numbered_df.filter(F.col("line_no") > 1)
        .unionByName(part_headers_df)
        .withColumn("first_line", F.min("line_no").over(part_window))
        .filter(F.col("first_line") == 1)
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
    )
    writer = parts_df.write.partitionBy("file_name", "part")
    files.publish_if_absent(lines_df.sparkSession, folder, writer.text)


def scan_files(spark: SparkSession, folder: str) -> ArchiveScan:
    """Read every file under ``folder`` into the bronze schema, without trimming or casting."""
    skipped_df = materialize(_read_skipped_lines(spark, folder))
    headers_df = skipped_df.filter("is_header").select(
        "path",
        _source_file_name(spark, folder).alias("file_name"),
        _split_csv_line(F.lower("text")).alias("names"),
    )
    drift_df = _detect_header_drift(headers_df)
    max_fields = _summarize_headers(drift_df)

    n_rows = F.col("copies") - F.col("is_header").cast("int")
    recovered_df = skipped_df.filter(F.col("text") != "").select(
        "path",
        F.explode(F.array_repeat(_split_csv_line(F.col("text")), n_rows)).alias(
            "fields"
        ),
    )
    fields_df = _read_fields_by_position(spark, folder, max_fields).unionByName(
        recovered_df
    )
    positions_df = headers_df.select(
        "path",
        "file_name",
        *(
            F.array_position("names", name).cast("int").alias(name)
            for name in schemas.RAW_COLUMNS
        ),
    )
    bronze_df = lookup_join(fields_df, positions_df, ["path"], "inner").select(
        "file_name",
        *(F.get("fields", F.col(name) - 1).alias(name) for name in schemas.RAW_COLUMNS),
    )
    drifted_files_df = (
        drift_df.filter("drifts").select("file_name", "lacking", "added").distinct()
    )
    return ArchiveScan(bronze_df, drifted_files_df)


def _read_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines the CSV reader skips: blank lines and each file's first non-blank line.

    ``is_header`` flags line 1 of each file, whether or not it is blank.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").rlike(BLANK_LINE).alias("is_blank"),
        "value",
    )
    first_position = F.min("position").over(Window.partitionBy("path"))
    return (
        lines_df.filter(F.col("in_first_split") | F.col("is_blank"))
        .groupBy(
            "path",
            "is_blank",
            F.when(F.col("is_blank"), F.col("value")).alias("spaces"),
        )
        .agg(
            F.min_by("value", "position").alias("text"),
            F.min(F.when(F.col("in_first_split"), F.col("position"))).alias("position"),
            F.when(F.col("is_blank"), F.count("*"))
            .otherwise(1)
            .cast("int")
            .alias("copies"),
        )
        .withColumn("is_header", F.col("position").eqNullSafe(first_position))
    )


def _read_fields_by_position(
    spark: SparkSession, folder: str, n_fields: int
) -> DataFrame:
    schema = schemas.layout(
        **{f"field_{index}": schemas.TEXT for index in range(n_fields)}
    )
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, recursiveFileLookup=True)
        .csv(folder)
    )
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.array(*schema.names).alias("fields"),
    )


def _source_file_name(spark: SparkSession, folder: str) -> Column:
    """Extract the source file name from the path of a file or one of its restored parts."""
    entry = top_level_entry_name(files.qualify_path(spark, folder), F.col("path"))
    decoded_name = percent_decode(F.regexp_replace(entry, r"\Afile_name=", ""))
    return F.when(entry.startswith("file_name="), decoded_name).otherwise(entry)


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, converting empty fields to null."""

    def unquote_field(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(field.startswith('"'), inner).otherwise(field)
        return F.when(text != "", text)

    return F.transform(F.split(line, COMMA_OUTSIDE_QUOTES), unquote_field)


def _detect_header_drift(headers_df: DataFrame) -> DataFrame:
    expected = F.lit(list(schemas.RAW_COLUMNS))
    return headers_df.withColumns(
        {
            "lacking": F.array_except(expected, "names"),
            "added": F.array_except("names", expected),
        }
    ).withColumn("drifts", F.size("lacking") + F.size("added") > 0)


def _summarize_headers(drift_df: DataFrame) -> int:
    """Log a warning per distinct drift pattern and return the field count of the widest header."""
    patterns_df = drift_df.groupBy("drifts", "lacking", "added").agg(
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.max(F.size("names")).alias("width"),
    )
    max_fields = 1
    for pattern in patterns_df.toLocalIterator():
        max_fields = max(max_fields, pattern.width)
        if pattern.drifts:
            log.warning(
                "headers lack %s and add %s, first in %s and last in %s",
                pattern.lacking,
                pattern.added,
                pattern.first_file,
                pattern.last_file,
            )
    return max_fields
