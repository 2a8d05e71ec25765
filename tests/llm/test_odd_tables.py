"""Test that operators and pipeline stages handle empty tables and conflicting column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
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
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal

INPUT_SCHEMA = (
    "doc_id long, text string, lang string, source string, url string, html string"
)
ROWS = [
    (n, generate_text(n % 2, 70), "xx", "s", "//h", f"<p>{generate_text(n, 9)}")
    for n in range(3)
]
ROWS += [(None,) * 6]
CONFLICTING_COLUMNS = """
    _result _key _KEY_ _salt _frequent _stays _leaks _template _is_copy id key class count digest
    shard stop host line bucket piece column_0 other_1 n_words n_tokens kept score spans clean_text
    fingerprint contaminated a.b
""".split()


def decontaminate(docs):
    benchmark_df = docs.sparkSession.sql(
        f"SELECT 1 item_id, '{generate_text(0, 20)}' question, '' answer"
    )
    return decontamination.mark_leaks(docs, benchmark_df)


OPERATORS = {
    "decontamination": decontaminate,
    "language_model": lambda docs: language_model.fit(docs).score(docs, baseline=True),
    "substrings": substrings.remove_repeats,
    "packing": lambda docs: packing.pack(count_tokens(docs)),
    "suffixes": suffixes.remove_repeats,
    "language_id": lambda docs: language_id.predict(docs, language_id.fit(docs)),
    "quality": quality.apply_rules,
    "simhash": simhash.near_duplicate_classes,
    "style_tree": style_tree.extract_text,
    "token_counts": count_tokens,
}


def add_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_and_empty_input(frame, as_if_large, name):
    operator = OPERATORS[name]
    docs = frame(INPUT_SCHEMA, ROWS)
    baseline = operator(docs)
    result = operator(add_conflicting_columns(docs))
    empty = operator(frame(INPUT_SCHEMA, []))
    rows = result.collect()
    extra_columns = [
        column for column in CONFLICTING_COLUMNS if column not in baseline.columns
    ]
    assert_rows_equal(
        baseline, [[row[column] for column in baseline.columns] for row in rows]
    )
    assert len(rows) == len(ROWS) and len(set(result.columns)) == len(result.columns)
    if name not in ("packing", "simhash"):
        assert {row[column] for row in rows for column in extra_columns} == {"mine"}
    assert empty.dtypes == baseline.dtypes and empty.collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_handles_conflicting_columns_and_empty_input(
    spark, frame, small_tables, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = add_conflicting_columns(frame(INPUT_SCHEMA, ROWS * 2))
    result = stage(spark, docs, small_tables)
    empty = stage(spark, docs.limit(0), small_tables)
    assert result.dtypes == empty.dtypes == docs.dtypes and empty.collect() == []
    assert {
        row[column] for row in result.collect() for column in CONFLICTING_COLUMNS
    } == {"mine"}
