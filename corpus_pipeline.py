"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns and keep ``n_chars`` in sync with the text.
The first stage drops null and empty texts and the second drops duplicate rows, but every stage
accepts them, as well as null ids, extra columns with any name and empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import decontamination, packing, quality, queries, simhash, substrings
from erario.llm.token_counts import count_tokens
from erario.sources import files
from erario.sources.workspace import new_output_path

# Columns that the stages read or update.
RESERVED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def _apply_filter(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    condition: Column,
    text_col: str = "text",
) -> DataFrame:
    """Apply an operator and filter its output, aliasing extra columns to avoid name collisions."""
    safe_names = [
        name if name in RESERVED_COLUMNS else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    filtered = operator(docs.toDF(*safe_names)).filter(condition)
    if text_col != "text":
        filtered = filtered.withColumns(
            {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
        )
    return filtered.select(safe_names).toDF(*docs.columns)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that fail the quality rules."""
    return _apply_filter(docs, quality.apply_rules, F.col("kept"), "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and drop documents with no words left."""
    has_words_left = F.col("n_removed") < F.col("n_words")
    return _apply_filter(docs, substrings.remove_repeats, has_words_left, "clean_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    benchmark_items = queries.benchmark_items(spark, sf_dir)
    is_clean = ~F.col("contaminated")
    return _apply_filter(
        docs, lambda df: decontamination.mark_leaks(df, benchmark_items), is_clean
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a length bucket and a batch."""
    return packing.pack(count_tokens(docs), queries.CONTEXT_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batches.

    Each stage's result is published as Parquet to ``<output>/<stage name>``, where ``output``
    defaults to a new shared directory. The batches reference the texts of the second-to-last stage.
    Stages with existing output are skipped, so reusing ``output`` resumes an interrupted run.
    """
    docs = queries.read(spark, sf_dir, "documents")
    output = output or new_output_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not files.exists(spark, path):
            files.publish(spark, path, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus").getOrCreate(),
        arguments.tables,
        arguments.output,
    )
