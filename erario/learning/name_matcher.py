"""A classifier, trained on labeled pairs, for whether two names refer to the same agency.

Different agencies can share most of their words, while an acronym shares almost none with its full
name. The features therefore count the words in each name that have no match in the other, allowing
for typos, abbreviations and initials. A logistic regression is fitted on those features.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import sum_or_zero
from erario.functions.names import fold_name
from erario.sources.datasets import VersionedDataset
from erario.sources.workspace import materialize

log = logging.getLogger(__name__)

# The Portuguese connectives that abbreviations and acronyms leave out.
STOP_WORDS = ["DA", "DAS", "DE", "DO", "DOS", "E"]
MAX_ABBREVIATION_LETTERS = 6
REGULARIZATION = 1e-3
TOLERANCE = 1e-3


def _tokenize(col_name: str) -> Column:
    normalized = F.regexp_replace(fold_name(col_name), r"[\p{M}']", "")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _is_abbreviation(short: Column, full: Column) -> Column:
    """Check whether a short word is a subsequence of ``full`` with the same first letter."""
    subsequence_pattern = F.concat(
        F.lit("^"), F.regexp_replace(short, "(.)", "[^$1]*+$1")
    )
    return (
        (F.ascii(short) == F.ascii(full))
        & (F.length(short) <= MAX_ABBREVIATION_LETTERS)
        & F.regexp_like(full, subsequence_pattern)
    )


def _is_fuzzy_match(left: Column, right: Column) -> Column:
    """Check whether two words match, allowing one edit, a transposition or an abbreviation."""
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    is_typo = (F.levenshtein(left, right, 2) >= 0) & (
        (F.levenshtein(left, right, 1) >= 0) | is_anagram
    )
    return (
        (left == right)
        | is_typo
        | _is_abbreviation(left, right)
        | _is_abbreviation(right, left)
    )


def _acronym_length(words: Column, other_words: Column) -> Column:
    """Return the first word's length if it is a prefix of the other name's initials, else 0."""
    initials = F.array_join(
        F.transform(other_words, lambda word: word.substr(1, 1)), ""
    )
    first_word = F.get(words, 0)
    return F.when(initials.startswith(first_word), F.length(first_word)).otherwise(0)


def _flag_unmatched_words(side: str, other: str) -> Column:
    """Flag each word on one side of the pair that has no match on the other side."""

    def is_unmatched(word: Column, position: Column) -> Column:
        is_acronym = (position == 0) & (F.col(f"acronym_{side}") > 0)
        is_initial = position < F.col(f"acronym_{other}")
        has_match = F.exists(
            f"words_{other}", lambda candidate: _is_fuzzy_match(word, candidate)
        )
        return ~(is_acronym | is_initial | has_match)

    return F.transform(f"words_{side}", is_unmatched)


def with_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` array column, derived only from ``nome_a`` and ``nome_b``."""
    sides = (("a", "b"), ("b", "a"))
    df = pairs.withColumns(
        {f"all_{side}": _tokenize(f"nome_{side}") for side, _ in sides}
    )
    for side, _ in sides:
        content_words = F.filter(f"all_{side}", lambda word: ~word.isin(STOP_WORDS))
        df = df.withColumn(f"words_{side}", content_words)
    for side, other in sides:
        acronym_length = _acronym_length(
            F.col(f"words_{side}"), F.col(f"words_{other}")
        )
        df = df.withColumn(f"acronym_{side}", acronym_length)
    df = df.withColumns(
        {f"open_{side}": _flag_unmatched_words(side, other) for side, other in sides}
    )

    is_near_match = (
        F.levenshtein(F.array_join("all_a", ""), F.array_join("all_b", ""), 2) >= 0
    )
    features = [is_near_match, F.col("acronym_a") + F.col("acronym_b") > 0]
    for side, _ in sides:
        flags = F.col(f"open_{side}")
        n_unmatched = F.size(F.array_remove(flags, False))
        reciprocal_rank = F.try_divide(F.lit(1), F.array_position(flags, True))
        features += [
            n_unmatched > 0,
            F.try_divide(n_unmatched, F.size(flags)),
            reciprocal_rank,
        ]
    values = (F.zeroifnull(feature.cast("double")) for feature in features)
    return df.select(*pairs.columns, F.array(*values).alias("features"))


@dataclass(frozen=True)
class NameMatcher:
    """A logistic regression over ``with_features``, with its weights persisted in a folder."""

    spark: SparkSession
    folder: str

    def fit(self, labeled_pairs: DataFrame) -> None:
        """Train on pairs whose ``same_agency`` label is 0 or 1, and save the model.

        Pairs with the same features and label are aggregated into one weighted example, so the cost
        per iteration does not grow with the number of pairs. If either class is missing, the model
        is intercept-only and predicts the smoothed match rate.
        """
        examples = (
            with_features(labeled_pairs).groupBy("features", "same_agency").count()
        )
        examples = materialize(examples).withColumn(
            "features", array_to_vector("features")
        )
        class_counts = (
            F.when(F.col("same_agency") == label, F.col("count")) for label in (1, 0)
        )
        n_positive, n_negative = examples.agg(*map(sum_or_zero, class_counts)).first()
        weights = []
        intercept = math.log((n_positive + 1) / (n_negative + 1))
        if n_positive and n_negative:
            fitted = GeneralizedLinearRegression(
                family="binomial",
                labelCol="same_agency",
                weightCol="count",
                regParam=REGULARIZATION,
                tol=TOLERANCE,
            ).fit(examples)
            weights = fitted.coefficients.toArray().tolist()
            intercept = fitted.intercept
        model = self.spark.range(1, numPartitions=1).select(
            F.lit(weights).cast("array<double>").alias("weights"),
            F.lit(intercept).alias("intercept"),
        )
        VersionedDataset(self.spark, self.folder).replace(model)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the match ``probability`` and the ``predicted`` label, 0 or 1."""
        weights, intercept = VersionedDataset(self.spark, self.folder).read().first()
        terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
        scored = with_features(pairs).select(
            *pairs.columns, probability.alias("probability")
        )
        return scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def score_candidate_pairs(
    pairs: DataFrame, matcher: NameMatcher
) -> tuple[DataFrame, float | None]:
    """Train on labeled non-holdout pairs; return scores for the rest and the holdout accuracy."""
    is_training = ~F.col("holdout") & F.col("same_agency").isNotNull()
    matcher.fit(pairs.filter(is_training))
    scored = materialize(
        matcher.score(pairs.filter(~is_training)).drop("nome_a", "nome_b")
    )
    is_correct = F.col("predicted") == F.col("same_agency")
    accuracy = scored.agg(F.avg(is_correct.cast("int"))).first()[0]
    log.info("name matching: accuracy %s on the held-out pairs", accuracy)
    return scored.select("pair_id", "probability", "predicted"), accuracy
