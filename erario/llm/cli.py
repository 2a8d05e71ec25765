"""Run a single corpus operator on Parquet input and write its full output as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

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
    token_counts,
)
from erario.sources import files


def mark_leaks(docs: DataFrame, benchmark: str) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaked_items``, the benchmark items found in each text."""
    items = docs.sparkSession.read.parquet(benchmark)
    if not {"question", "answer"} <= set(items.columns):
        items = decontamination.split_question_answer(items)
    return decontamination.mark_leaks(docs, items)


def score_texts(docs: DataFrame, train: str) -> DataFrame:
    """Add ``n_tokens`` and ``score``, each text's log10 probability under an n-gram model."""
    return language_model.fit(docs.sparkSession.read.parquet(train)).score(docs)


def identify_languages(docs: DataFrame, train: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` using a model trained on documents labelled with ``lang``."""
    return language_id.predict(
        docs, language_id.fit(docs.sparkSession.read.parquet(train))
    )


COMMANDS = {
    "extract-html": style_tree.extract_text,
    "identify-languages": identify_languages,
    "quality-rules": quality.apply_rules,
    "score": score_texts,
    "drop-near-duplicates": simhash.drop_near_duplicates,
    "cut-repeated-words": substrings.remove_repeats,
    "cut-repeated-bytes": suffixes.remove_repeats,
    "mark-leaks": mark_leaks,
    "count-tokens": token_counts.count_tokens,
    "pack": packing.pack,
}
# Operator parameters exposed as CLI options. Defaults come from the operator's signature.
OPTIONS = {
    "benchmark": (str, "Parquet items: item_id, and question and answer or else text"),
    "train": (str, "Parquet documents to learn from"),
    "host": (str, "the column that names a document's site"),
    "shingle_words": (int, "words in a shingle"),
    "max_distance": (int, "most bits in which linked fingerprints differ"),
    "window": (int, "fewest words in a repeat"),
    "length": (int, "fewest bytes in a repeat"),
    "shard_bytes": (int, "bytes of text that a task holds at a time"),
    "tokenizer": (
        str,
        "a .model or .json file, instead of the default in TOKENIZER_DIR",
    ),
    "max_length": (int, "most tokens in a sequence"),
    "n_buckets": (int, "most length buckets"),
    "token_budget": (int, "most tokens in a padded batch"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m erario.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, operator in COMMANDS.items():
        summary = inspect.getdoc(operator).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument(
            "output", help="a new folder, which appears only once it is complete"
        )
        for parameter in inspect.signature(operator).parameters.values():
            if parameter.name in OPTIONS:
                arg_type, help_text = OPTIONS[parameter.name]
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    help=help_text,
                    default=parameter.default,
                    required=parameter.default is parameter.empty,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Fail fast if the output already exists."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    operator = COMMANDS[options.pop("command")]
    spark = SparkSession.builder.getOrCreate()
    output_path = files.qualify_path(spark, options.pop("output"))
    if files.exists(spark, output_path):
        parser.error(f"{output_path} exists already")
    input_df = spark.read.parquet(options.pop("input"))
    files.publish(spark, output_path, operator(input_df, **options).write.parquet)
