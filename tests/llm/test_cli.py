"""Tests for the corpus CLI commands, using synthetic documents with Parquet input and output."""

import pytest

from erario.llm.cli import main
from tests.llm.corpus import generate_text

INPUT_SCHEMA = (
    "doc_id long, text string, lang string, site string, url string, html string"
)
FIRST = generate_text(1, 60)
OTHER = generate_text(2, 60, ["sch", "ei", "rn"])
TEXTS = [(FIRST, "aa"), (FIRST, "aa"), (OTHER, "bb"), (None, None)]


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("commands")
    rows = [
        (n, text, lang, "s", None, f"<nav>n</nav>{n}")
        for n, (text, lang) in enumerate(TEXTS)
    ]
    frame(INPUT_SCHEMA, rows).write.parquet(f"{path}/docs")
    frame("item_id long, text string", [(7, OTHER)]).write.parquet(f"{path}/items")
    return path


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("extract-html", "text", ["0", "1", "2", "3"]),
        ("identify-languages --train {}/docs", "lang_pred", ["aa", "aa", "bb", "und"]),
        ("quality-rules --host site", "kept", [True, True, True, False]),
        ("score --train {}/docs", "n_tokens", [61, 61, 61, 1]),
        ("drop-near-duplicates --max-distance 2", "doc_id", [0, 2, 3]),
        ("cut-repeated-words --window 61", "n_removed", [0, 0, 0, 0]),
        ("cut-repeated-bytes", "n_removed", [0, len(FIRST.encode()), 0, 0]),
        ("mark-leaks --benchmark {}/items", "leaked_items", [[], [], [7], []]),
    ],
)
def test_command_writes_expected_output(
    spark, folder, tmp_path, command, column, expected
):
    main([*command.format(folder).split(), f"{folder}/docs", f"{tmp_path}/out/"])
    output_df = spark.read.parquet(f"{tmp_path}/out").orderBy("doc_id")
    assert [row[column] for row in output_df.collect()] == expected


def test_pack_preserves_token_count_and_respects_max_length(spark, folder, tmp_path):
    main(["count-tokens", f"{folder}/docs", f"{tmp_path}/counts"])
    main(["pack", "--max-length", "32", f"{tmp_path}/counts", f"{tmp_path}/batches"])
    token_counts, packed_counts = (
        [row.n_tokens for row in spark.read.parquet(f"{tmp_path}/{name}").collect()]
        for name in ("counts", "batches")
    )
    assert sum(packed_counts) == sum(token_counts) and max(packed_counts) == 32


def test_does_not_overwrite_existing_output(folder):
    paths_before = set(folder.rglob("*"))
    with pytest.raises(SystemExit):
        main(["count-tokens", f"{folder}/docs", f"{folder}/items"])
    assert set(folder.rglob("*")) == paths_before
