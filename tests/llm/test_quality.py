"""Test quality metrics and boilerplate removal against brute-force and hand-computed results."""

import re
from collections import Counter, defaultdict

from erario.llm import quality, queries
from erario.llm.quality import QualityRules
from tests.llm.corpus import make_edge_case_documents, generate_text, words_of
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def normalize_line(line):
    return tuple(words_of(re.sub("[0-9]", "0", line.lower())))


def brute_force(rows, rules):
    rows = [(doc_id, text or "", host) for doc_id, text, host in rows]
    texts_by_line = defaultdict(set)
    for _, text, host in rows:
        for line in text.split("\n"):
            texts_by_line[host, normalize_line(line)].add(text)
    for doc_id, text, host in rows:
        words, lines = words_of(text), text.split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        nonblank = [line for line in lines if words_of(line)]
        failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
        removed = [
            line
            for line in nonblank
            if len(texts_by_line[host, normalize_line(line)]) > rules.max_documents
        ]
        n_removed_words = len(words_of(" ".join(removed)))
        yield (
            *(
                doc_id,
                len(words),
                len("".join(words)),
                len(re.findall("[#*$%&|<>]", text)),
            ),
            *(len(nonblank) - len(set(nonblank)), len(repeated_positions), failed),
            *(
                not failed and 2 * n_removed_words <= len(words),
                len(removed),
                n_removed_words,
            ),
            "\n".join(line for line in lines if line not in removed),
        )


def test_edge_case_documents_match_brute_force(frame, any_size):
    rows = [
        (*row, ["a", None][i % 5 == 0])
        for i, row in enumerate(make_edge_case_documents())
    ]
    rules = QualityRules(max_documents=1)
    result = quality.apply_rules(frame(DOCUMENT_SCHEMA, rows), rules)
    assert_rows_equal(result.drop("text", "source"), brute_force(rows, rules))


def test_removes_boilerplate_only_on_host_that_repeats_it(frame, any_size):
    boilerplate = generate_text(99, 70)
    variants = [f"{boilerplate} {n}" for n in range(4)] + [
        f" {boilerplate.upper()}\t9\r"
    ]
    rows = [
        (n, f"{generate_text(n, 100)}\n{line}\n", "a")
        for n, line in enumerate(variants)
    ]
    rows += [(5, f"{variants[0]}\n{generate_text(5, 60)}", "a"), (6, rows[0][1], "b")]
    result = quality.apply_rules(frame(DOCUMENT_SCHEMA, rows)).select(
        "doc_id", "kept", "clean_text"
    )
    expected = [(n, True, f"{generate_text(n, 100)}\n") for n in range(5)]
    assert_rows_equal(
        result, [*expected, (5, False, generate_text(5, 60)), (6, True, rows[0][1])]
    )


def test_duplicate_documents_do_not_trigger_line_removal(frame):
    result = quality.apply_rules(
        frame(DOCUMENT_SCHEMA, [(n, generate_text(0, 60), "a") for n in range(30)])
    )
    assert_rows_equal(result.select("kept", "n_removed_lines").distinct(), [(True, 0)])


def test_boilerplate_threshold_is_independent_of_host_size(frame, any_size):
    line_counts = {"few": 4, "rare": 6, "usual": 7, generate_text(-1000, 60): 5}
    doc_lines = [
        [generate_text(n, 9), *(line for line in line_counts if n < line_counts[line])]
        for n in range(600)
    ]
    rows = [(n, "\n".join(lines), "a") for n, lines in enumerate(doc_lines)]
    result = quality.apply_rules(frame(DOCUMENT_SCHEMA, rows)).filter(
        "kept or n_removed_lines > 0"
    )
    expected = [(n, False, 3) for n in range(5)] + [(5, False, 2), (6, False, 1)]
    assert_rows_equal(result.select("doc_id", "kept", "n_removed_lines"), expected)


def test_query_on_sample_documents(spark, medium_tables):
    docs = queries.read(spark, medium_tables, "documents").select(
        "doc_id", "text", "source"
    )
    expected = [row[:-1] for row in brute_force(docs.collect(), QualityRules())]
    assert_rows_equal(queries.quality_verdicts(spark, medium_tables), expected)
    assert any(row[-1] for row in expected)
