"""Queries that run each operator with default settings on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import (
    decontamination,
    language_id,
    language_model,
    packing,
    quality,
    simhash,
    style_tree,
    substrings,
    suffixes,
)
from erario.llm.token_counts import count_tokens
from erario.sources import tables

CONTEXT_TOKENS = 4096
IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``sf_dir``."""
    return spark.read.parquet(tables.path(sf_dir, table_name))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return decontamination.split_question_answer(read(spark, sf_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    flagged = decontamination.mark_leaks(
        _read_documents(spark, sf_dir), benchmark_items(spark, sf_dir)
    )
    return flagged.drop("text")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 6/7 of the documents and return every document's log10 probability and baseline."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _is_held_out(7))
    scored = language_model.fit(docs.filter(~F.col("held_out"))).score(
        docs, baseline=True
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", perplexity
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the remainder."""
    normalized_text = F.trim(F.regexp_replace("clean_text", IRREGULAR_SPACE, " "))
    return substrings.remove_repeats(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return byte counts and a hash of the remainder."""
    return suffixes.remove_repeats(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("clean_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url", "html")
    return style_tree.extract_text(pages).drop("html")


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to length buckets and batches, minimizing padding."""
    return packing.pack(count_tokens(_read_documents(spark, sf_dir)), CONTEXT_TOKENS)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 3/4 of the corpus."""
    docs = read(spark, sf_dir, "documents").withColumn("held_out", _is_held_out(4))
    filters = language_id.fit(docs.filter(~F.col("held_out")))
    return language_id.predict(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and ``kept`` flag."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return quality.apply_rules(docs).drop("text", "source", "clean_text")


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID among its near duplicates."""
    clusters = simhash.near_duplicate_classes(_read_documents(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    return count_tokens(_read_documents(spark, sf_dir)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
