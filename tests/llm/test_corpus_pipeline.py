"""End-to-end pipeline test on a synthetic corpus that exercises every stage."""

import corpus_pipeline
from erario.llm.token_counts import count_tokens
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_chains_stages_and_is_idempotent(spark, frame, tmp_path):
    passage = generate_text(101, 60)
    item = generate_text(102, 30)
    boilerplate = "Subscribe to our letter"
    texts = {n: generate_text(n, 80) for n in range(6)} | {6: generate_text(6, 100_000)}
    texts |= {
        7: f"{generate_text(7, 50)} {passage}",
        8: f"{generate_text(8, 50)}\n{passage} end",
    }
    texts |= {
        9: texts[0].replace("a", "A"),
        10: f"{generate_text(10, 50)} {item}",
        11: passage,
    }
    rejected = {20: None, 21: "", 22: "too short", 23: "again " * 80}
    raw = texts | {n: f"{texts[n]}\n{boilerplate}" for n in range(6)} | rejected

    def make_rows(texts_by_id):
        return [
            (n, text, None, "site", text and len(text) or 0)
            for n, text in texts_by_id.items()
        ]

    docs = frame(DOCUMENT_SCHEMA, make_rows(raw) + make_rows({1: raw[1]}))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = frame("item_id long, text string", [(0, item), (1, None)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    deduplicated = {n: text for n, text in texts.items() if n != 9}
    trimmed = {n: text for n, text in deduplicated.items() if n != 11} | {
        8: f"{generate_text(8, 50)} end"
    }
    expected_by_stage = [
        make_rows(texts) + make_rows({1: texts[1]}),
        make_rows(deduplicated),
        make_rows(trimmed),
        make_rows({n: text for n, text in trimmed.items() if n != 10}),
    ]
    plan = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert_rows_equal(docs, expected)
    expected = count_tokens(docs).select("doc_id", "n_tokens").collect()
    assert_rows_equal(
        plan.filter("batch_id >= 0").groupBy("doc_id").sum("n_tokens"), expected
    )

    paths_before = set(tmp_path.rglob("*"))
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), plan.collect()
    )
    assert set(tmp_path.rglob("*")) == paths_before
